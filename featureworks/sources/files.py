"""File sources and sinks: delimited text with declared schemas, a folder of
per-model prediction files, token-pair files, word-vector text files, image
folders, formatted prediction CSVs and month-partitioned tables.

Every reader is a Spark reader (splittable, column-pruned where the format
allows); nothing is parsed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_csv(spark: SparkSession, path: str, schema: str | None = None,
             columns: Sequence[str] | None = None, date_cols: dict[str, str] | None = None,
             sep: str = ",") -> DataFrame:
    """Headered delimited text with a declared schema (or inferred types),
    an optional column subset and date columns parsed with their formats."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    for col, fmt in (date_cols or {}).items():
        df = df.withColumn(col, F.try_to_date(F.col(col).cast("string"), fmt))
    return df.select(*columns) if columns else df


def scan_tsv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Headered tab-separated text."""
    return scan_csv(spark, path, schema, sep="\t")


def scan_prediction_dir(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every CSV file in a folder is one model's predictions; the file name
    without its extension becomes the ``model`` column."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.select("*", name.alias("model"))


def scan_token_pairs(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """(sentence_id, token_id, class, before, after) rows from quoted
    delimited files; end markers dropped and '<self>' / 'sil' resolved to the
    written form."""
    df = scan_csv(spark, path, "sentence_id long, token_id int, class string, before string, "
                               "after string", sep=sep)
    df = df.where(F.col("before") != "<eos>")
    return df.withColumn("after", F.when(F.col("after").isin("<self>", "sil") | F.col("after").isNull(),
                                         F.col("before")).otherwise(F.col("after")))


def scan_word_vectors(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Lines of a token followed by ``dim`` numbers separated by spaces; lines
    with another number of fields are skipped."""
    parts = F.split(F.col("value"), " ")
    lines = spark.read.text(path).select(parts.alias("p"))
    return (lines.where(F.size("p") == dim + 1)
            .select(F.element_at("p", 1).alias("token"),
                    F.transform(F.slice("p", 2, dim), lambda v: v.cast("float")).alias("vector")))


def scan_images(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Images of a folder decoded by Spark's image source: file name, height,
    width, channels and the pixel bytes (BGR order)."""
    df = spark.read.format("image").option("pathGlobFilter", glob).load(path)
    return df.select(F.regexp_extract("image.origin", r"([^/]+)$", 1).alias("file_name"),
                     "image.height", "image.width", "image.nChannels", "image.data")


def write_predictions(df: DataFrame, path: str, columns: Sequence[str], decimals: int | None = None,
                      single_file: bool = False) -> None:
    """Headered CSV with a fixed column order; floating columns formatted
    with ``decimals`` digits (half-even) when given.  ``single_file`` writes
    one file (one writing task) for small outputs that must be one file."""
    out = df.select(*columns)
    if decimals is not None:
        out = out.select(*[
            F.format_string(f"%.{decimals}f", F.bround(F.col(c), decimals)).alias(c)
            if dict(out.dtypes)[c] in ("double", "float") else F.col(c) for c in columns])
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_by_month(df: DataFrame, path: str, date_col: str) -> None:
    """Write a table partitioned by the first day of each row's month, so
    readers prune to the months they need; reruns replace the output."""
    (df.withColumn("month", F.trunc(F.col(date_col), "month"))
     .write.mode("overwrite").partitionBy("month").parquet(path))
