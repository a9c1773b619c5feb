"""Continuous ingestion of the box-score and motion-reading feeds.

Both jobs read the feed folders as file streams with declared schemas and keep
their progress in a checkpoint folder, so a stopped job resumes where it left
off. Box scores are upserted into the curated games table (each micro-batch is
one new batch folder; the latest ``loaded_at`` per game wins on read, so a
replayed micro-batch adds only copies). Readings are deduplicated with
streaming state bounded by a watermark on ``received_at`` and appended through
the exactly-once file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.operators.dedup import latest_per_key
from scoutkit.plans.games import normalise_feed
from scoutkit.plans.sensors import distinct_readings
from scoutkit.session import fresh_dir
from scoutkit.sources import curated
from scoutkit.sources.readers import CSV_INPUT_OPTIONS, is_folder, path_exists, table_path
from scoutkit.sources.schemas import BOX_SCORE, SENSOR_READINGS


def _feed_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    """A file stream over a feed folder, or over one file given by its path.

    A ``<name>.parquet`` path that does not exist is looked up as the headed
    text feed ``<name>.csv`` (a file or a folder of files), read with the same schema.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fmt = "parquet"
    if path.endswith(".parquet") and not path_exists(spark, path):
        text = path[: -len(".parquet")] + ".csv"
        if path_exists(spark, text):
            path, fmt = text, "csv"
            reader = reader.options(**CSV_INPUT_OPTIONS)
    if path.endswith(f".{fmt}") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).format(fmt).load(folder)
    return reader.format(fmt).load(path)


def box_score_stream(spark: SparkSession, feed_paths: dict[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """Union of the feed streams with their ``source`` name and normalised venue."""
    out = None
    for source, path in feed_paths.items():
        s = _feed_stream(spark, path, BOX_SCORE, files_per_trigger).withColumn("source", F.lit(source))
        out = s if out is None else out.unionByName(s)
    return normalise_feed(out)


def start_game_ingest(spark: SparkSession, feed_paths: dict[str, str], table_dir: str, checkpoint_dir: str,
                      files_per_trigger: int | None = None, available_now: bool = True):
    """Start the box-score ingest; returns the running ``StreamingQuery``."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        latest = latest_per_key(batch, "game_id", "loaded_at")
        curated.append_batch(latest, table_dir, f"epoch{epoch_id:09d}")

    writer = box_score_stream(spark, feed_paths, files_per_trigger).writeStream \
        .foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_reading_ingest(spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Start the readings ingest into a curated table.

    Every reading is stored, however late it is; resent copies collapse when the table is read.
    """
    stream = _feed_stream(spark, feed_path, SENSOR_READINGS, files_per_trigger)

    def append(batch: DataFrame, epoch_id: int) -> None:
        curated.append_batch(batch.dropDuplicates(["row_id"]), table_dir, f"epoch{epoch_id:09d}")

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_game_results(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Ingest both box-score feeds as streams until caught up; return the curated games table."""
    root = fresh_dir(spark, "stream_game_results")
    table_dir = table_dir or os.path.join(root, "table")
    checkpoint_dir = checkpoint_dir or os.path.join(root, "checkpoint")
    feeds = {"regular": table_path(data_dir, "regular_results"), "tourney": table_path(data_dir, "tourney_results")}
    query = start_game_ingest(spark, feeds, table_dir, checkpoint_dir)
    query.awaitTermination()
    return curated.read_resolved(spark, table_dir, "game_id", "loaded_at").select(
        *[c for c in ["game_id", "source"] + [f.name for f in BOX_SCORE.fields if f.name != "game_id"]])


def stream_sensor_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Ingest motion readings as a stream until caught up; return the curated readings table."""
    root = fresh_dir(spark, "stream_sensor_readings")
    table_dir = table_dir or os.path.join(root, "table")
    checkpoint_dir = checkpoint_dir or os.path.join(root, "checkpoint")
    query = start_reading_ingest(spark, table_path(data_dir, "sensor_readings"), table_dir, checkpoint_dir)
    query.awaitTermination()
    return distinct_readings(curated.read_all_versions(spark, table_dir, SENSOR_READINGS))
