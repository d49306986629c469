import os

import duckdb
import pandas as pd
import pytest

from featureworks.plans import flats
from tests.oracle import assert_same_rows

TABLES = ["flats", "price_index"]

CASES = [
    ("flat_repairs", flats.FLAT_REPAIRS_SQL_SELECT),
    ("flat_training_rows", flats.FLAT_TRAINING_ROWS_SQL),
    ("calendar_features", flats.CALENDAR_FEATURES_SQL),
    ("frequency_encode", flats.FREQUENCY_ENCODE_SQL),
    ("label_encode", flats.LABEL_ENCODE_SQL),
    ("target_rank_encode", flats.TARGET_RANK_ENCODE_SQL),
    ("target_stat_encode", flats.TARGET_STAT_ENCODE_SQL),
    ("oof_target_encode", flats.OOF_TARGET_ENCODE_SQL),
    ("period_effect_encode", flats.PERIOD_EFFECT_ENCODE_SQL),
    ("impute_median", flats.IMPUTE_MEDIAN_SQL),
    ("row_null_count", flats.ROW_NULL_COUNT_SQL),
    ("price_histogram", flats.PRICE_HISTOGRAM_SQL),
    ("time_split", flats.TIME_SPLIT_SQL),
    ("assign_folds", flats.ASSIGN_FOLDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(getattr(flats, name)(spark, root), sql, root, TABLES)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_column_profile_brute_force(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    pdf = duckdb.sql(f"SELECT * FROM read_parquet('{root}/flats.parquet')").df()
    cols = [c for c in pdf.columns if c != "id"]
    got = {r["column"]: r for r in flats.column_profile(spark, root).collect()}
    assert list(got) == cols
    for i, c in enumerate(cols):
        s = pdf[c]
        miss = float(s.isna().mean())
        nd = int(s.dropna().nunique())
        assert abs(got[c]["missing_share"] - miss) < 1e-12
        assert got[c]["n_distinct"] == nd
        assert got[c]["constant"] == (nd <= 1)
        assert got[c]["sparse"] == (miss > 0.98)
        dup = None
        for b in cols[:i]:
            o = pdf[b]
            same_kind = (s.dtype.kind in "iuf") == (o.dtype.kind in "iuf") and \
                (s.dtype.kind in "iuf" or s.dtype == o.dtype)
            if same_kind and all((pd.isna(x) and pd.isna(y)) or
                                 (not pd.isna(x) and not pd.isna(y) and x == y)
                                 for x, y in zip(s.tolist(), o.tolist())):
                dup = b
                break
        assert got[c]["duplicate_of"] == dup, c
