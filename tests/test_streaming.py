"""Streaming ingestion: the final tables equal the batch jobs, across restarts."""

import os

import pyarrow.parquet as pq

from scoutkit.plans import games, sensors
from scoutkit.sources.curated import read_resolved
from scoutkit.sources import curated
from scoutkit.streaming import feeds


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Cut one feed file into ``parts`` files in arrival order."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], feed_dir: str, upto: int) -> None:
    os.makedirs(feed_dir, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(feed_dir, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def test_game_stream_survives_restart(spark, sf001, tmp_path):
    reg = _split(os.path.join(sf001, "regular_results.parquet"), str(tmp_path / "cut_r"), 5)
    tou = _split(os.path.join(sf001, "tourney_results.parquet"), str(tmp_path / "cut_t"), 2)
    feed = {"regular": str(tmp_path / "feed_r"), "tourney": str(tmp_path / "feed_t")}
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # first run sees part of each feed, then stops; the second resumes from the checkpoint
    _stage(reg, feed["regular"], 2)
    _stage(tou, feed["tourney"], 1)
    feeds.start_game_ingest(spark, feed, table, ckpt, files_per_trigger=1).awaitTermination()
    _stage(reg, feed["regular"], 5)
    _stage(tou, feed["tourney"], 2)
    feeds.start_game_ingest(spark, feed, table, ckpt, files_per_trigger=1).awaitTermination()
    # a rerun over the same input adds nothing new
    feeds.start_game_ingest(spark, feed, table, ckpt, files_per_trigger=1).awaitTermination()
    got = read_resolved(spark, table, "game_id", "loaded_at").select(*games.GAME_COLUMNS)
    want = games.curated_games(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reading_stream_survives_restart(spark, sf001, tmp_path):
    cut = _split(os.path.join(sf001, "sensor_readings.parquet"), str(tmp_path / "cut"), 4)
    feed, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _stage(cut, feed, 2)
    feeds.start_reading_ingest(spark, feed, table, ckpt, files_per_trigger=1).awaitTermination()
    _stage(cut, feed, 4)
    feeds.start_reading_ingest(spark, feed, table, ckpt, files_per_trigger=1).awaitTermination()
    got = sensors.distinct_readings(curated.read_all_versions(spark, table)).persist()
    want = sensors.distinct_readings(spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_upsert_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "curated")
    first = games.upsert_game_corrections(spark, sf001, table).collect()
    again = games.upsert_game_corrections(spark, sf001, table).collect()
    assert sorted(first) == sorted(again)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.dropDuplicates(["game_id", "loaded_at"]).count()


def test_reading_stream_reads_text_feeds(spark, sf0001, tmp_path):
    from scoutkit.sources.readers import write_text_table

    text_dir = str(tmp_path / "text_feeds")
    os.makedirs(text_dir)
    write_text_table(spark.read.parquet(os.path.join(sf0001, "sensor_readings.parquet")),
                     os.path.join(text_dir, "sensor_readings.csv"))
    from_text = feeds.stream_sensor_readings(spark, text_dir).persist()
    from_parquet = feeds.stream_sensor_readings(spark, sf0001).persist()
    assert from_text.count() == from_parquet.count() > 0
    assert from_text.exceptAll(from_parquet).isEmpty()
    assert from_parquet.exceptAll(from_text).isEmpty()
