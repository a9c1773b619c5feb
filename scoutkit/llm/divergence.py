"""How far the word frequencies of text sources lie from each other and from their language as a whole.

The frequencies of a language's sources make a sparse matrix of sources by terms. The distance of one source from all
others is built up as in row-by-row sparse multiplication: the source's terms are looked up in an index from term to
sources, and what each shared term adds is scattered into an array with one place per peer. So no pair of postings
becomes a row. A term that a source lacks still has a small frequency there, the source's baseline. Both sides first
count as if the other had its baseline everywhere; shared terms then put that right.

The index is dealt into blocks of terms, and its rows into stripes of sources, so neither a frequent term nor a source
with most of the text rests on one task. What a block adds has one row per pair of sources, like the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.llm.batches import NOT_ALPHANUMERIC
from scoutkit.session import fresh_dir, ship_package

#: Frequencies are in parts of this number.
PARTS = 1_000_000_000
#: Pseudo-occurrences of every kept term in every source.
EXTRA = 5
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 500_000
#: Bytes of a text that are split into words at once.
PIECE = 4 << 20
#: Postings per block of the index to aim at, and sources per stripe.
BLOCK_POSTINGS = 2_000_000
STRIPE = 1024

_DIGITS = np.arange(0x30, 0x3A)
#: Bytes of letters stand for themselves, A-Z in lower case; all others become blanks.
_LETTERS = bytes(0x20 if NOT_ALPHANUMERIC[b + 32 if 0x41 <= b <= 0x5A else b] or b in _DIGITS else b + 32 if 0x41 <= b <= 0x5A else b
                 for b in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    at = 0
    while at < len(text):
        to = at + PIECE
        piece = text[at:to].translate(_LETTERS)
        if to < len(text) and (cut := piece.rfind(b" ")) > 0:
            piece, to = piece[:cut], at + cut
        elif to < len(text):  # one word longer than a piece
            piece, to = text[at:].translate(_LETTERS), len(text)
        yield piece.split()
        at = to


def count_terms(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Occurrences ``n`` of each term in each (lang, source), and the number ``docs`` of documents that hold it.

    Every (lang, source) also has a row with a NULL term.
    """
    ship_package(docs.sparkSession)
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]

    def rows(counts: dict) -> pa.RecordBatch:
        flat = [(l, s, term, n, held[term]) for (l, s), (count, held) in counts.items() for term, n in count.items()]
        flat += [(l, s, None, 0, 0) for l, s in counts]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*flat), kinds)], ["lang", "source", "term", "n", "docs"])

    def count(batches):
        counts, new = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for l, s, t in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                occurrences, held = counts[l, s]
                before, seen = len(occurrences), set()
                for words in words_of(t.as_py() or b""):
                    occurrences.update(words)
                    seen.update(words)
                held.update(seen)
                new += len(occurrences) - before
                if new > COUNTED_TERMS:
                    yield rows(counts)
                    counts.clear()
                    new = 0
        if counts:
            yield rows(counts)

    counted = docs.select(*columns, F.col(text).cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term binary, n bigint, docs bigint")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("term", F.col("term").cast("string")))


def add_block(g: np.ndarray, term: np.ndarray, p: np.ndarray, zero: np.ndarray, stripe: range) -> np.ndarray:
    """What a block of terms adds to the distances between the sources of a stripe and all sources.

    ``g``, ``term`` and ``p`` are source, term and frequency of each posting; ``zero`` is each source's baseline. A row holds
    what its own source's terms add; the distance of two sources is the sum of both their rows' entries.
    """
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(term.max() + 2))
    peers, values = g[by_term], p[by_term]
    by_source = np.argsort(g, kind="stable")
    rows = np.searchsorted(g[by_source], np.arange(len(zero) + 1))
    added = np.zeros((len(stripe), len(zero)), np.int64)
    for at, own in enumerate(stripe):
        mine = by_source[rows[own]: rows[own + 1]]
        if not len(mine):
            continue
        # as if every peer had its baseline for each of these terms
        value = np.sort(p[mine])
        sums = np.concatenate([[0], np.cumsum(value)])
        below = np.searchsorted(value, zero)
        added[at] = zero * below - sums[below] + sums[-1] - sums[below] - zero * (len(value) - below) - len(value) * np.abs(zero[own] - zero)
        # terms that both have, each pair once: by the source with the smaller number
        a, size = starts[term[mine]], np.diff(starts)[term[mine]]
        for i in range(0, len(mine), step := max(1, (1 << 20) // len(zero))):
            n = size[i: i + step]
            posting = np.repeat(a[i: i + step] - np.cumsum(n) + n, n) + np.arange(n.sum())
            peer, theirs, ours = peers[posting], values[posting], np.repeat(p[mine[i: i + step]], n)
            ours, theirs, peer = (x[peer > own] for x in (ours, theirs, peer))
            more = np.abs(ours - theirs) - np.abs(ours - zero[peer]) - np.abs(zero[own] - theirs) + np.abs(zero[own] - zero[peer])
            np.add.at(added[at], peer, more)
    return added


def compare_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """How each source differs from its peers and from its language: lang, source, part, item, value and rank.

    Terms are runs of letters, A-Z in lower case; all non-ASCII characters count as letters. A language keeps the terms
    that at least ``least_docs`` of its documents hold. A source's frequency of a term is
    ``1 + floor(PARTS * (count + 5) / (N + 5 * V))``, where V terms are kept and stand in it N times.

    Rows of part ``pair`` give for each other source of the language the absolute differences summed over all kept terms.
    Rows of part ``term`` give the ``top`` terms that a source has more often than its language, and by how much.
    Both are ranked by falling value, then by item.

    NULL texts, languages and sources are read as empty; a source without terms still has its pairs. A language with one
    source has none. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "source-terms")
    count_terms(docs, text, lang, source).write.parquet(path)
    counts = spark.read.parquet(path)
    same = Window.partitionBy("lang", "term")
    kept = (counts.filter("term is not null").withColumns({"held": F.sum("docs").over(same), "all_n": F.sum("n").over(same)})
            .filter(F.col("held") >= least_docs).select("lang", "source", "term", "n", "all_n"))
    path = fresh_dir(spark, "kept-terms")
    kept.write.parquet(path)
    kept = spark.read.parquet(path)

    # per source: its number within the language, N, and the baseline; per language: V and N
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang", "term").agg(F.first("all_n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("all_total"))
    share = lambda n, total: F.expr(f"1 + (cast({PARTS} as decimal(10,0)) * ({n} + {EXTRA})) div nullif({total} + {EXTRA} * v, 0)")
    path = fresh_dir(spark, "sources")
    (counts.filter("term is null").select("lang", "source").join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
     .fillna(0, ["total", "v", "all_total"])
     .select("lang", "source", "total", "v", "all_total", F.coalesce(share("0", "total"), F.lit(0)).alias("zero"), F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("peers"),
             (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("g")).write.parquet(path))
    sources = spark.read.parquet(path)
    path = fresh_dir(spark, "term-shares")
    (kept.join(sources, ["lang", "source"]).select("lang", "source", "g", "peers", "term", share("n", "total").alias("p"), share("all_n", "all_total").alias("q"))
     .write.parquet(path))
    shares = spark.read.parquet(path)

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))
    pairs = (_distances(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(terms)


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed differences of all ordered pairs of sources with one language."""
    blocks = -(-shares.count() // BLOCK_POSTINGS) or 1
    key = ["lang", "block", "stripe"]
    every = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    stripes = F.floor((F.col("peers") - 1) / STRIPE) + 1
    dealt = (shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).withColumn("stripe", every(stripes))
             .select(*key, "g", "term", "p"))
    baselines = sources.withColumn("block", every(F.lit(blocks))).withColumn("stripe", every(stripes)).select(*key, "g", "zero")

    def scatter(block: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("g")
        zero, first = sources["zero"].to_numpy(), sources["stripe"][0].as_py() * STRIPE
        stripe = range(first, min(first + STRIPE, len(zero)))
        if block.num_rows:
            term = block["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            added = add_block(block["g"].to_numpy(), term, block["p"].to_numpy(), zero, stripe)
        else:
            added = np.zeros((0, 0), np.int64)
        g, h = np.nonzero(added)
        lang = pa.array([sources["lang"][0].as_py()] * len(g), pa.string())
        return pa.table({"lang": lang, "g": (g + first).astype(np.int32), "h": h.astype(np.int32), "added": added[g, h]})

    half = dealt.groupBy(*key).cogroup(baselines.groupBy(*key)).applyInArrow(scatter, "lang string, g int, h int, added bigint")
    both = half.select("lang", F.explode(F.array(F.struct("g", "h", "added"), F.struct(F.col("h").alias("g"), F.col("g").alias("h"), "added"))).alias("s"))
    added = both.select("lang", "s.*").groupBy("lang", "g", "h").agg(F.sum("added").alias("added"))
    peers = sources.select("lang", F.col("source").alias("item"), F.col("g").alias("h"), F.col("zero").alias("their_zero"))
    return (sources.join(peers, "lang").filter("g != h").join(added, ["lang", "g", "h"], "left")
            .withColumn("value", F.coalesce("added", F.lit(0)) + F.col("v") * F.abs(F.col("zero") - F.col("their_zero"))))
