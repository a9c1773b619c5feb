"""Curated box scores: one trusted row per game from two raw feeds.

The feeds resend games (exact repeats) and send corrections later; the row with
the latest ``loaded_at`` is the game. Every downstream matchup job starts from
``curated_games``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions.labels import normalise_venue
from scoutkit.functions.numeric import col
from scoutkit.operators.dedup import latest_per_key
from scoutkit.session import fresh_dir
from scoutkit.sources import curated
from scoutkit.sources.readers import read_box_scores
from scoutkit.sources.schemas import BOX_SCORE, SIDE_COUNTS

GAME_COLUMNS = (["game_id", "source"] + [f.name for f in BOX_SCORE.fields if f.name != "game_id"])
COUNT_COLUMNS = [p + c for p in "WL" for c in SIDE_COUNTS]


def normalise_feed(raw: DataFrame) -> DataFrame:
    """Raw feed rows in curated column order with the venue code normalised."""
    return raw.withColumn("WLoc", normalise_venue(F.col("WLoc"))).select(*[col(c) for c in GAME_COLUMNS])


def curate(raw: DataFrame) -> DataFrame:
    """Latest version per ``game_id``; exact repeats collapse."""
    return latest_per_key(normalise_feed(raw), "game_id", "loaded_at")


def curated_games(spark: SparkSession, data_dir: str, feeds=("regular", "tourney")) -> DataFrame:
    return curate(read_box_scores(spark, data_dir, feeds))


def load_game_results(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Read both feeds with the declared schema, resolve versions, write the curated table.

    Returns the curated table as read back from storage.
    """
    table_dir = table_dir or fresh_dir(spark, "curated_games")
    existing = curated.committed_batches(spark, table_dir)
    batch = curated.append_batch(curated_games(spark, data_dir), table_dir, "initial")
    if not existing:
        # the only batch is already one row per game
        return spark.read.schema(curated_games(spark, data_dir).schema).parquet(batch)
    return curated.read_resolved(spark, table_dir, "game_id", "loaded_at")


def quarantine_reasons(games: DataFrame) -> DataFrame:
    """One row per untrustworthy curated game with the first failing check.

    missing_counts: every count of both sides is NULL. zero_counts: all counts of
    one side are 0 while that side scored. score_mismatch: a side's FGM, FGM3 and
    FTM are present and 2*(FGM-FGM3) + 3*FGM3 + FTM differs from its score.
    """
    all_null = None
    for c in COUNT_COLUMNS:
        all_null = col(c).isNull() if all_null is None else all_null & col(c).isNull()

    def zero_side(side: str):
        cond = col(f"{side}Score") > 0
        for c in SIDE_COUNTS:
            cond = cond & F.coalesce(col(side + c) == 0, F.lit(False))
        return cond

    def mismatch(side: str):
        fgm, fgm3, ftm = col(side + "FGM"), col(side + "FGM3"), col(side + "FTM")
        points = F.lit(2) * (fgm - fgm3) + F.lit(3) * fgm3 + ftm
        return fgm.isNotNull() & fgm3.isNotNull() & ftm.isNotNull() & (points != col(f"{side}Score"))

    reason = (F.when(all_null, F.lit("missing_counts"))
               .when(zero_side("W") | zero_side("L"), F.lit("zero_counts"))
               .when(mismatch("W") | mismatch("L"), F.lit("score_mismatch")))
    return (games.select("game_id", "source", "Season", reason.alias("reason"))
                 .filter(F.col("reason").isNotNull()))


def quarantine_game_results(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine list of curated games that fail a check."""
    table_dir = table_dir or fresh_dir(spark, "quarantined_games")
    quarantine_reasons(curated_games(spark, data_dir)).write.mode("errorifexists").parquet(table_dir)
    return spark.read.parquet(table_dir)


def version_report(rows: DataFrame) -> DataFrame:
    """Per game with two or more versions: version count, first/last load time and
    the sorted names of columns whose values differ between the earliest and the
    latest version (two NULLs are equal). Versions are told apart by ``loaded_at``;
    rows equal in ``game_id`` and ``loaded_at`` are copies.
    """
    compared = [c for c in GAME_COLUMNS if c not in ("game_id", "loaded_at")]
    body = F.struct(*[col(c) for c in compared])
    per_game = (rows.groupBy("game_id")
                    .agg(F.count_distinct("loaded_at").cast("int").alias("versions"),
                         F.min("loaded_at").alias("first_loaded_at"),
                         F.max("loaded_at").alias("last_loaded_at"),
                         F.min_by(body, F.col("loaded_at")).alias("_first"),
                         F.max_by(body, F.col("loaded_at")).alias("_last"))
                    .filter(F.col("versions") >= 2))
    diffs = F.array(*[F.when(~F.col("_first").getField(c).eqNullSafe(F.col("_last").getField(c)), F.lit(c))
                      for c in compared])
    return per_game.select("game_id", "versions", "first_loaded_at", "last_loaded_at",
                           F.array_sort(F.filter(diffs, lambda x: x.isNotNull())).alias("changed"))


def upsert_game_corrections(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feeds' rows into the curated games table and report changed games.

    The table keeps every distinct version and resolves the latest on read, so
    merging the same rows again, or in loaded_at-ordered batches, leaves both the
    table and the report unchanged.
    """
    table_dir = table_dir or fresh_dir(spark, "curated_games")
    incoming = normalise_feed(read_box_scores(spark, data_dir))
    curated.upsert(spark, incoming, table_dir, ["game_id", "loaded_at"])
    stored = curated.read_all_versions(spark, table_dir)
    return version_report(stored)
