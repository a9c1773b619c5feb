"""Readers for the raw feeds and writers for delimited-text outputs.

Feeds are Parquet files named after the table inside a data folder. Readers
declare the schema instead of inferring it, so a drifted file fails loudly and
no job pays for an inference pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutkit.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def csv_table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.csv")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


# Headed delimited-text input: NaN cells read as NaN (later NULL), empty cells as NULL.
CSV_INPUT_OPTIONS = {"header": "true", "nanValue": "NaN", "mode": "FAILFAST"}


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """The table ``name`` of a data folder: ``<name>.parquet``, or else the headed
    text file (or folder of files) ``<name>.csv``.

    With a schema, both formats are read with it, so text input gets the same
    types and no inference pass; without one, Parquet keeps its own schema and
    text is inferred in one extra pass.
    """
    parquet = table_path(data_dir, name)
    csv = csv_table_path(data_dir, name)
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        reader = spark.read.options(**CSV_INPUT_OPTIONS)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
        return reader.csv(csv)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(parquet)


def read_with_added_columns(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A feed with its declared columns in their declared types, and after them whatever else its files hold."""
    feed = read_table(spark, data_dir, name)
    if feed.schema == schema:
        return feed
    held = {f.name for f in feed.schema.fields}
    known = [(F.col(f"`{f.name}`") if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return feed.select(*known, *[F.col(f"`{c}`") for c in feed.columns if c not in schema.names])


def read_box_scores(spark: SparkSession, data_dir: str, feeds=("regular", "tourney")) -> DataFrame:
    """Both box-score feeds as one DataFrame with a ``source`` column naming the feed."""
    frames = [read_table(spark, data_dir, f"{feed}_results", schemas.BOX_SCORE)
              .withColumn("source", F.lit(feed)) for feed in feeds]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tourney_seeds", schemas.TOURNEY_SEEDS)


def read_matchup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matchup_requests", schemas.MATCHUP_REQUESTS)


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings", schemas.SENSOR_READINGS)


def read_series_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_surfaces", schemas.SERIES_SURFACES)


def read_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_requests", schemas.SERIES_REQUESTS)


def nan_to_null(df: DataFrame, exclude=()) -> DataFrame:
    """Turn NaN into NULL in every floating column (Spark treats NaN as the largest value)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name not in exclude and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_keyed_wide(spark: SparkSession, data_dir: str, name: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """A wide numeric table keyed by its first column, NaN read as NULL.

    With no schema the file's own columns pass through, so extra measure columns
    are kept in their order.
    """
    df = read_table(spark, data_dir, name, schema)
    key = df.columns[0]
    return nan_to_null(df, exclude=(key,))


def read_water_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyed_wide(spark, data_dir, "water_samples")


# Options that make delimited text round-trip exactly: no trimming of blanks,
# nulls and empty strings written apart, doubles in full precision,
# timestamps to the microsecond.
TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_text_table(df: DataFrame, path: str, single_file: bool = False,
                     sort_by: list[str] | None = None) -> str:
    """Write ``df`` as headed CSV with no row index. ``path`` must not exist yet.

    With ``sort_by`` the rows are range-partitioned and sorted in parallel, so
    the part files, read in name order, hold the rows in key order - the whole
    table is never funnelled through one task. ``single_file`` additionally
    gathers the rows into one file; it is meant for small outputs only, and the
    work upstream of the write still runs in parallel (a shuffle to one
    partition, not a coalesce that would collapse the upstream stages).
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    out.write.mode("errorifexists").options(**TEXT_OPTIONS).csv(path)
    return path


def read_text_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV written by ``write_text_table`` with a declared schema."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS).option("mode", "FAILFAST").csv(path)
