"""Cleaning and encoding jobs over the ``flats`` sales table and the daily
``price_index``.

Each job takes ``(spark, root)`` and returns a DataFrame; the SQL constants
state the same results over views named after the tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.calendar import calendar_columns
from featureworks.operators import cleaning as C
from featureworks.operators import encoding as E
from featureworks.operators.folds import assign_folds as _assign_folds
from featureworks.operators.folds import hash_fold
from featureworks.operators.folds import time_split as _time_split
from featureworks.operators.shrinkage import nested_means
from featureworks.operators.stats import equal_width_histogram, exact_median_by
from featureworks.sources import read_table, scratch_dir

CPI_BASE = 407.0
CPI_POWER = 0.25
IMPUTED_COLUMNS = ["life_sq", "kitch_sq", "floor", "max_floor", "build_year", "num_room", "state"]
LABEL_COLUMNS = ["product_type", "sub_area", "ecology"]


def _flats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flats")


def _train(flats: DataFrame) -> DataFrame:
    return flats.where(F.col("dataset") == "train")


def _sale_date(df: DataFrame):
    return F.to_date(F.col("timestamp"))


def price_index_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily index with a DATE key (``day``) and ``cpi``."""
    return (read_table(spark, root, "price_index")
            .select(F.to_date("timestamp", "yyyy/MM/dd").alias("day"), "cpi"))


def flat_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Flats after the ordered repair rules (train and test alike)."""
    return C.repair_flats(_flats(spark, root)).select("id", *C.REPAIRED_COLUMNS)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repaired train rows with a plausible price per square metre, the
    index-deflated price, calendar counts and ratio features."""
    rep = C.repair_flats(_train(_flats(spark, root)))
    rep = rep.withColumn("full_sq", F.when(F.col("full_sq") == 0, F.lit(50.0))
                         .otherwise(F.col("full_sq")))
    per_sq = F.try_divide(F.col("price_doc"), F.col("full_sq"))
    kept = rep.where((per_sq >= 8000) & (per_sq <= 500000)).withColumn("day", _sale_date(rep))
    cpi = price_index_by_day(spark, root)
    priced = kept.join(cpi, "day", "left")  # the index is one row per day
    counted = E.count_encode(
        priced.withColumn("_week", F.weekofyear("day")).withColumn("_year", F.year("day"))
        .withColumn("_month", F.month("day")),
        "id", {"month_year_cnt": [F.col("_year"), F.col("_month")],
               "week_year_cnt": [F.col("_year"), F.col("_week")]})

    def ratio(a: str, b: str):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    return (priced.join(counted, "id")
            .select("id", "price_doc",
                    (F.col("price_doc") / F.pow(F.col("cpi") / CPI_BASE, CPI_POWER)).alias("price_fixed"),
                    "month_year_cnt", "week_year_cnt",
                    ratio("floor", "max_floor").alias("rel_floor"),
                    ratio("kitch_sq", "full_sq").alias("rel_kitch_sq"),
                    ratio("life_sq", "num_room").alias("room_size")))


def flat_training_rows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The cleaned training table, written as Parquet and read back."""
    path = output or scratch_dir(spark, "flat_training_rows")
    training_rows(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and period indices of each sale date."""
    flats = _flats(spark, root)
    return flats.select("id", *calendar_columns(_sale_date(flats)))


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sales counts per month, ISO week and district within each dataset."""
    flats = _flats(spark, root)
    d = _sale_date(flats)
    return E.count_encode(flats, "id", {
        "month_cnt": [F.year(d), F.month(d)],
        "week_cnt": [F.year(d), F.weekofyear(d)],
        "area_cnt": [F.col("sub_area")],
    }, within=["dataset"])


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sorted integer codes of the string columns, fitted on all rows."""
    return E.label_encode(_flats(spark, root), "id", LABEL_COLUMNS)


def target_rank_encode(spark: SparkSession, root: str) -> DataFrame:
    """District code by the rank of its mean training price."""
    flats = _flats(spark, root)
    return E.target_rank_encode(flats, _train(flats), "id", "sub_area", "price_doc",
                                "sub_area_rank")


def target_stat_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per-district training price median, mean, min and max with fallbacks."""
    flats = _flats(spark, root)
    train = _train(flats)
    stats = E.target_stats(train, "sub_area", "price_doc")
    overall = (exact_median_by(train, [], "price_doc", "g_median")
               .crossJoin(train.agg(F.avg("price_doc").alias("g_mean"))))
    rows = flats.select("id", "sub_area").join(stats, "sub_area", "left")
    return (rows.crossJoin(F.broadcast(overall))  # one row: the global fallbacks
            .select("id",
                    F.when(F.col("t_mean").isNull(), F.col("g_median"))
                    .otherwise(F.col("t_median")).alias("area_median"),
                    F.coalesce("t_mean", "g_mean").alias("area_mean"),
                    F.coalesce("t_min", F.lit(-1.0)).alias("area_min"),
                    F.coalesce("t_max", F.lit(-1.0)).alias("area_max")))


def oof_target_encode(spark: SparkSession, root: str, folds: int = 20, seed: int = 0) -> DataFrame:
    """Out-of-fold district median price for train rows; all-train median for
    test rows."""
    flats = _flats(spark, root).withColumn("fold", hash_fold(seed, F.col("id"), folds))
    train = _train(flats)
    oof = E.oof_medians(train, "sub_area", "price_doc", "fold", folds) \
        .withColumnRenamed("_held", "fold")
    full = exact_median_by(train, ["sub_area"], "price_doc", "all_median")
    rows = flats.select("id", "dataset", "sub_area", "fold")
    rows = rows.join(oof, ["sub_area", "fold"], "left")
    rows = rows.join(full, "sub_area", "left")
    return rows.select("id", "fold", F.when(F.col("dataset") == "train", F.col("oof_median"))
                       .otherwise(F.col("all_median")).alias("area_oof_median"))


def period_effect_encode(spark: SparkSession, root: str, holdout_month: str | None = None
                         ) -> DataFrame:
    """Month mean training price minus the overall training mean; test rows
    take the effect of ``holdout_month`` (yyyy-MM; default the last month
    with train rows)."""
    flats = _flats(spark, root)
    d = _sale_date(flats)
    keyed = flats.withColumn("_period", F.trunc(d, "month"))
    train = _train(keyed)
    overall = train.agg(F.avg("price_doc").alias("_all"))
    effects = (train.groupBy("_period").agg(F.avg("price_doc").alias("_m"))
               .crossJoin(F.broadcast(overall))
               .select("_period", (F.col("_m") - F.col("_all")).alias("effect")))
    if holdout_month is None:
        chosen = effects.agg(F.max_by("effect", "_period").alias("_test_effect"))
    else:
        chosen = (effects.where(F.col("_period") == F.lit(holdout_month + "-01").cast("date"))
                  .agg(F.first("effect").alias("_test_effect")))
    rows = keyed.select("id", "dataset", "_period").join(effects, "_period", "left")
    return (rows.crossJoin(F.broadcast(chosen))  # one row: the chosen month's effect
            .select("id", F.when(F.col("dataset") == "train", F.col("effect"))
                    .otherwise(F.col("_test_effect")).alias("period_effect")))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Numeric gaps of both datasets filled with the training medians."""
    flats = _flats(spark, root)
    return C.impute_median(flats.select("id", "dataset", *IMPUTED_COLUMNS), _train(flats),
                           IMPUTED_COLUMNS).select("id", *IMPUTED_COLUMNS)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing share, distinct count and screening flags per flat column."""
    return C.column_profile(_flats(spark, root), "id")


def row_null_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing fields per flat row."""
    return C.row_null_count(_flats(spark, root), "id")


def price_histogram(spark: SparkSession, root: str, lo: float = 8.0, hi: float = 14.0,
                    bins: int = 40) -> DataFrame:
    """Counts of log price per square metre in equal bins."""
    train = _train(_flats(spark, root)).where(F.col("full_sq") > 0)
    x = F.log(F.col("price_doc") / F.col("full_sq"))
    return equal_width_histogram(train, x, lo, hi, bins)


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Seeded hash folds of flats."""
    return _assign_folds(_flats(spark, root).select("id"), "id", k, seed)


def time_split(spark: SparkSession, root: str, cutoff: str = "2014-07-14") -> DataFrame:
    """Train flats split into training and validation parts by sale date."""
    train = _train(_flats(spark, root))
    return train.select("id", _time_split(train, _sale_date(train), cutoff).alias("part"))


def cross_categories(spark: SparkSession, root: str) -> DataFrame:
    """Mean log price per district and product type; cells with few sales lean on their district, small
    districts on the whole market."""
    price = F.col("price_doc")
    sold = (read_table(spark, root, "flats")
            .where((F.col("dataset") == "train") & (price > 0) & (price < float("inf"))))
    return nested_means(sold.select("sub_area", "product_type", F.ln(price).alias("y")), "sub_area", "product_type", "y")


FLAT_REPAIRS_SQL = """
WITH r1 AS (SELECT * REPLACE (CASE WHEN life_sq > full_sq THEN full_sq ELSE life_sq END AS life_sq) FROM flats),
r2 AS (SELECT * REPLACE (CASE WHEN life_sq < 3.31 THEN 3.31 ELSE life_sq END AS life_sq) FROM r1),
r3 AS (SELECT * REPLACE (CASE WHEN full_sq < 3.31 THEN 3.31 ELSE full_sq END AS full_sq) FROM r2),
r4 AS (SELECT * REPLACE (CASE WHEN kitch_sq >= life_sq THEN NULL ELSE kitch_sq END AS kitch_sq) FROM r3),
r5 AS (SELECT * REPLACE (CASE WHEN build_year < 1900 THEN 1900 WHEN build_year > 2015 THEN 2015
                              ELSE build_year END AS build_year) FROM r4),
r6 AS (SELECT * REPLACE (CASE WHEN num_room = 0 AND life_sq IS NOT NULL THEN floor(life_sq / 20)
                              ELSE num_room END AS num_room) FROM r5),
r7 AS (SELECT * REPLACE (CASE WHEN life_sq IS NOT NULL AND num_room > life_sq / 3.31
                              THEN floor(life_sq / 3.31) ELSE num_room END AS num_room) FROM r6),
r8 AS (SELECT * REPLACE (CASE WHEN floor > max_floor THEN max_floor ELSE floor END AS floor) FROM r7),
r9 AS (SELECT * REPLACE (CASE WHEN floor = 0 OR max_floor = 0 THEN NULL ELSE floor END AS floor,
                         CASE WHEN floor = 0 OR max_floor = 0 THEN NULL ELSE max_floor END AS max_floor) FROM r8)
"""

FLAT_REPAIRS_SQL_SELECT = FLAT_REPAIRS_SQL + """
SELECT id, full_sq, life_sq, kitch_sq, build_year, num_room, floor, max_floor FROM r9
"""

FLAT_TRAINING_ROWS_SQL = FLAT_REPAIRS_SQL + """,
t AS (SELECT * REPLACE (CASE WHEN full_sq = 0 THEN 50 ELSE full_sq END AS full_sq),
             CAST(timestamp AS DATE) AS day FROM r9 WHERE dataset = 'train'),
k AS (SELECT * FROM t WHERE price_doc / full_sq BETWEEN 8000 AND 500000),
p AS (SELECT CAST(strptime(timestamp, '%Y/%m/%d') AS DATE) AS day, cpi FROM price_index)
SELECT id, price_doc, price_doc / pow(p.cpi / 407, 0.25) AS price_fixed,
  count(*) OVER (PARTITION BY year(k.day), month(k.day)) AS month_year_cnt,
  count(*) OVER (PARTITION BY year(k.day), week(k.day)) AS week_year_cnt,
  CASE WHEN max_floor <> 0 THEN floor / max_floor END AS rel_floor,
  CASE WHEN full_sq <> 0 THEN kitch_sq / full_sq END AS rel_kitch_sq,
  CASE WHEN num_room <> 0 THEN life_sq / num_room END AS room_size
FROM k LEFT JOIN p USING (day)
"""

CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT id, CAST(timestamp AS DATE) AS d FROM flats)
SELECT id, year(d) AS year, month(d) AS month, day(d) AS day, week(d) AS iso_week,
  year(d) * 100 + week(d) AS week_key, isodow(d) - 1 AS weekday,
  CASE WHEN isodow(d) - 1 >= 5 THEN 1 ELSE 0 END AS weekend,
  (year(d) - 2011) * 12 + month(d) AS month_index, (year(d) - 2011) * 4 + quarter(d) AS quarter_index
FROM d
"""

FREQUENCY_ENCODE_SQL = """
WITH d AS (SELECT *, CAST(timestamp AS DATE) AS d FROM flats)
SELECT id,
  count(*) OVER (PARTITION BY dataset, year(d), month(d)) AS month_cnt,
  count(*) OVER (PARTITION BY dataset, year(d), week(d)) AS week_cnt,
  count(*) OVER (PARTITION BY dataset, sub_area) AS area_cnt
FROM d
"""

LABEL_ENCODE_SQL = """
WITH pt AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS c
            FROM (SELECT DISTINCT product_type AS v FROM flats WHERE product_type IS NOT NULL)),
sa AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS c
       FROM (SELECT DISTINCT sub_area AS v FROM flats WHERE sub_area IS NOT NULL)),
ec AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS c
       FROM (SELECT DISTINCT ecology AS v FROM flats WHERE ecology IS NOT NULL))
SELECT f.id, coalesce(pt.c, -1) AS product_type_code, coalesce(sa.c, -1) AS sub_area_code,
       coalesce(ec.c, -1) AS ecology_code
FROM flats f LEFT JOIN pt ON f.product_type = pt.v LEFT JOIN sa ON f.sub_area = sa.v
LEFT JOIN ec ON f.ecology = ec.v
"""

TARGET_RANK_ENCODE_SQL = """
WITH m AS (SELECT sub_area, avg(price_doc) AS m FROM flats WHERE dataset = 'train' AND sub_area IS NOT NULL
           GROUP BY sub_area HAVING avg(price_doc) IS NOT NULL),
c AS (SELECT sub_area, (row_number() OVER (ORDER BY m, sub_area) - 1)::INTEGER AS code FROM m)
SELECT f.id, coalesce(c.code, (SELECT floor(count(*) / 2) FROM c)::INTEGER) AS sub_area_rank
FROM flats f LEFT JOIN c USING (sub_area)
"""

TARGET_STAT_ENCODE_SQL = """
WITH t AS (SELECT * FROM flats WHERE dataset = 'train'),
s AS (SELECT sub_area, median(price_doc) AS md, avg(price_doc) AS mn, min(price_doc) AS lo,
             max(price_doc) AS hi FROM t GROUP BY sub_area),
g AS (SELECT median(price_doc) AS gmd, avg(price_doc) AS gmn FROM t)
SELECT f.id, CASE WHEN s.mn IS NULL THEN g.gmd ELSE s.md END AS area_median,
  coalesce(s.mn, g.gmn) AS area_mean, coalesce(s.lo, -1) AS area_min, coalesce(s.hi, -1) AS area_max
FROM flats f LEFT JOIN s USING (sub_area) CROSS JOIN g
"""

OOF_TARGET_ENCODE_SQL = """
WITH f AS (SELECT *, (('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 20)::INTEGER AS fold
           FROM flats),
t AS (SELECT * FROM f WHERE dataset = 'train')
SELECT f.id, f.fold,
  CASE WHEN f.dataset = 'train'
       THEN (SELECT median(t.price_doc) FROM t WHERE t.sub_area = f.sub_area AND t.fold <> f.fold)
       ELSE (SELECT median(t.price_doc) FROM t WHERE t.sub_area = f.sub_area) END AS area_oof_median
FROM f
"""

PERIOD_EFFECT_ENCODE_SQL = """
WITH f AS (SELECT *, date_trunc('month', CAST(timestamp AS DATE)) AS p FROM flats),
t AS (SELECT * FROM f WHERE dataset = 'train'),
e AS (SELECT p, avg(price_doc) - (SELECT avg(price_doc) FROM t) AS effect FROM t GROUP BY p)
SELECT f.id, CASE WHEN f.dataset = 'train' THEN e.effect
                  ELSE (SELECT arg_max(effect, p) FROM e) END AS period_effect
FROM f LEFT JOIN e USING (p)
"""

IMPUTE_MEDIAN_SQL = """
WITH t AS (SELECT * FROM flats WHERE dataset = 'train'),
m AS (SELECT median(life_sq) FILTER (WHERE NOT isnan(life_sq)) AS life_sq,
             median(kitch_sq) FILTER (WHERE NOT isnan(kitch_sq)) AS kitch_sq,
             median(floor) FILTER (WHERE NOT isnan(floor)) AS floor,
             median(max_floor) FILTER (WHERE NOT isnan(max_floor)) AS max_floor,
             median(build_year) FILTER (WHERE NOT isnan(build_year)) AS build_year,
             median(num_room) FILTER (WHERE NOT isnan(num_room)) AS num_room,
             median(state) FILTER (WHERE NOT isnan(state)) AS state FROM t)
SELECT f.id,
  coalesce(CASE WHEN isnan(f.life_sq) THEN NULL ELSE f.life_sq END, m.life_sq) AS life_sq,
  coalesce(CASE WHEN isnan(f.kitch_sq) THEN NULL ELSE f.kitch_sq END, m.kitch_sq) AS kitch_sq,
  coalesce(CASE WHEN isnan(f.floor) THEN NULL ELSE f.floor END, m.floor) AS floor,
  coalesce(CASE WHEN isnan(f.max_floor) THEN NULL ELSE f.max_floor END, m.max_floor) AS max_floor,
  coalesce(CASE WHEN isnan(f.build_year) THEN NULL ELSE f.build_year END, m.build_year) AS build_year,
  coalesce(CASE WHEN isnan(f.num_room) THEN NULL ELSE f.num_room END, m.num_room) AS num_room,
  coalesce(CASE WHEN isnan(f.state) THEN NULL ELSE f.state END, m.state) AS state
FROM flats f CROSS JOIN m
"""

ROW_NULL_COUNT_SQL = """
SELECT id, ((timestamp IS NULL)::INT + (dataset IS NULL)::INT + (full_sq IS NULL)::INT
  + (life_sq IS NULL)::INT + (kitch_sq IS NULL)::INT + (floor IS NULL)::INT + (max_floor IS NULL)::INT
  + (build_year IS NULL)::INT + (num_room IS NULL)::INT + (state IS NULL)::INT
  + (product_type IS NULL)::INT + (sub_area IS NULL)::INT + (metro_km_avto IS NULL)::INT
  + (raion_popul IS NULL)::INT + (full_all IS NULL)::INT + (ecology IS NULL)::INT
  + (cafe_count_500 IS NULL)::INT + (mosque_count_500 IS NULL)::INT
  + (hospital_beds_raion IS NULL)::INT + (build_count_foam IS NULL)::INT
  + (price_doc IS NULL)::INT)::INTEGER AS n_null
FROM flats
"""

PRICE_HISTOGRAM_SQL = """
WITH x AS (SELECT ln(price_doc / full_sq) AS x FROM flats WHERE dataset = 'train' AND full_sq > 0),
b AS (SELECT least(floor((x - 8.0) / 0.15), 39)::INTEGER AS bin, count(*) AS c FROM x
      WHERE x >= 8.0 AND x <= 14.0 GROUP BY 1),
s AS (SELECT range::INTEGER AS bin FROM range(40))
SELECT s.bin, 8.0 + s.bin * 0.15 AS lo, 8.0 + (s.bin + 1) * 0.15 AS hi, coalesce(b.c, 0) AS count
FROM s LEFT JOIN b USING (bin)
"""

TIME_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(timestamp AS DATE) < DATE '2014-07-14' THEN 'train' ELSE 'valid' END AS part
FROM flats WHERE dataset = 'train'
"""

ASSIGN_FOLDS_SQL = """
SELECT id, (('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold FROM flats
"""
