"""Removing repeated and nearly repeated lines from a corpus, with DataFrame operations only.

A line goes if an earlier line (by document key, then place) is equal, or differs by one word that is put in,
left out or replaced. The longer line of such a pair has five words or more, so that 0.8 of its words agree at
least. Blank lines always stay.

Two lines within one edit give the same sequence when the right word is left out of one or both. So each line
emits a hash for every word left out, and lines meet by equal hashes; the partner's words then prove the edit.
Before that, halves of lines are counted: one edit leaves one half as it is, so a line of which no half stands
in another line has no partner and emits nothing.

NULL texts stay NULL. Rows with equal keys and texts keep the same lines. A NULL key comes before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.session import fresh_dir

LEAST_WORDS = 5


def words_of(line: Column) -> Column:
    return F.filter(F.split(line, "[ \\t\\x0B\\f\\r]+"), lambda w: w != "")


def halves(words: Column) -> Column:
    """Hashes of the halves that stay as they are when one word of this line or of its partner changes."""
    n = F.size(words)
    out = []
    for base in (n, n - 1):  # the length of the shorter line
        half = F.floor(base / 2).cast("int")
        out += [F.xxhash64(F.lit(0), base, F.slice(words, F.lit(1), half)),
                F.xxhash64(F.lit(1), base, F.slice(words, n - (base - half) + 1, base - half))]
    return F.array(*out)


def one_edit(a: Column, b: Column) -> Column:
    """Whether two different word lists become equal by putting in, leaving out or replacing one word."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), F.lit(True)).cast("int")
    rest = lambda x, y: F.slice(x, differs + F.when(F.size(x) >= F.size(y), 1).otherwise(0), F.size(x))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest(a, b) == rest(b, a))


def nearly_repeated(lines: DataFrame) -> DataFrame:
    """The ids of lines with an earlier partner one edit away; ``lines`` has distinct lines: id, first, words."""
    word = lines.select("id", "first", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    here, moved = F.xxhash64("word", "place"), F.xxhash64("word", F.col("place") - 1)
    line = Window.partitionBy("id").orderBy("place")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("id")
    left_out = (word.withColumns({
        "_before": F.bit_xor(here).over(so_far), "_moved": F.bit_xor(moved).over(so_far), "_all_moved": F.bit_xor(moved).over(whole),
    }).select("id", "first", "place", (F.col("n") - 1).alias("length"),
              F.col("_before").bitwiseXOR(here).bitwiseXOR(F.col("_moved")).bitwiseXOR(F.col("_all_moved")).alias("hash")))
    entire = word.groupBy("id", "first", "n").agg(F.bit_xor(here).alias("hash")).select("id", "first", F.lit(-1).alias("place"), F.col("n").alias("length"), "hash")
    keys = left_out.unionByName(entire).filter(F.col("length") >= LEAST_WORDS - 1)  # the longer line of a pair has a word more
    same, same_place = Window.partitionBy("length", "hash"), Window.partitionBy("length", "hash", "place")
    earliest = lambda which, window: F.min(F.when(which, F.struct("first", "id"))).over(window)
    partner = F.when(F.col("place") < 0, earliest(F.col("place") >= 0, same)).otherwise(
        F.least(earliest(F.col("place") < 0, same), earliest(F.col("place") >= 0, same_place)))
    pairs = (keys.withColumn("partner", partner).filter(F.col("partner.first") < F.col("first"))
             .select("id", F.col("partner.id").alias("other")).distinct())
    own, other = lines.select("id", "words"), lines.select(F.col("id").alias("other"), F.col("words").alias("other_words"))
    return pairs.join(own, "id").join(other, "other").filter(one_edit(F.col("words"), F.col("other_words"))).select("id").distinct()


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, with ``text`` less its repeated lines; ``n_dropped`` counts those."""
    spark = documents.sparkSession
    rows = documents.drop("n_dropped").withColumn("_hash", F.xxhash64(text))
    bodies = rows.select(F.col(key).alias("_key"), "_hash", F.col(text).alias("_text"))
    lines = (bodies.select("_key", "_hash", F.posexplode(F.split("_text", "\n")).alias("place", "line"))
             .filter(F.col("line").rlike("[^ \\t\\x0B\\f\\r]")))
    distinct = (lines.withColumn("_words", words_of(F.col("line")))
                .select(F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("id"),
                        F.struct("_key", "_hash", "place").alias("first"),
                        F.when(F.size("_words") >= LEAST_WORDS - 1, halves(F.col("_words"))).alias("halves"))
                .groupBy("id").agg(F.min("first").alias("first"), F.first("halves").alias("halves")))
    path = fresh_dir(spark, "distinct-lines")
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)

    half = distinct.select("id", "first", F.explode("halves").alias("half"))
    paired = half.withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy("half"))).filter("_lines > 1")
    wanted = (paired.select("id", "first").distinct().groupBy("first._key", "first._hash")
              .agg(F.collect_list(F.struct("id", "first")).alias("_wanted")))
    same_text = lambda other: bodies["_key"].eqNullSafe(other["_key"]) & bodies["_hash"].eqNullSafe(other["_hash"])
    path = fresh_dir(spark, "paired-lines")
    (bodies.join(wanted, same_text(wanted)).select(F.split("_text", "\n").alias("_lines"), F.explode("_wanted").alias("_one"))
     .select("_one.id", "_one.first", words_of(F.element_at("_lines", F.col("_one.first.place") + 1)).alias("words"))
     .dropDuplicates(["id"]).write.parquet(path))

    kept = (distinct.join(nearly_repeated(spark.read.parquet(path)), "id", "left_anti")
            .groupBy("first._key", "first._hash").agg(F.collect_list("first.place").alias("_kept")))
    split = rows.join(kept, rows[key].eqNullSafe(kept["_key"]) & rows["_hash"].eqNullSafe(kept["_hash"]), "left").withColumn("_lines", F.split(text, "\n")).drop("_key", kept["_hash"])
    count = F.size("_lines")
    blank = F.filter(F.sequence(F.lit(0), count - 1), lambda i: ~F.get("_lines", i).rlike("[^ \\t\\x0B\\f\\r]"))
    stay = split.withColumn("_stay", F.array_sort(F.array_union(F.coalesce("_kept", F.array().cast("array<int>")), blank)))
    left = F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n")
    return stay.select(*[F.when(F.col(text).isNotNull(), left).alias(c) if c == text else F.col(c) for c in documents.columns if c != "n_dropped"],
                       F.when(F.col(text).isNotNull(), count - F.size("_stay")).otherwise(0).alias("n_dropped"))
