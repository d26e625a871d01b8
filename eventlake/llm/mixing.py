"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of a source are put in a random order, which makes one long stream of
words. The stream is cut into blocks of equal size. A source's target gives its
quota of blocks, counted exactly; a quota above the number of blocks starts the stream
again. A tree splits the quotas among the output shards: at each node, the blocks that
go left are a draw without replacement from all blocks there. Each shard then takes
its own stretch of each stream, disjoint from all others, and shuffles it locally.

Only one row for each source comes to the driver. Documents are cut only where a
stretch ends, so nearly all are taken whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

SHARES = (3, 1, 2)
TOTAL = 1.5
MOST_REPEATS = 2
SHARDS = 16
#: Blocks of all sources together, at least; so a quota misses its target by a trifle.
BLOCKS = 1 << 24
#: Documents that are put in order at a time, on average.
RUN = 1_000
#: Documents of a shard that one task puts in order, on average.
RANGE = 5_000


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: np.ndarray, shares: np.ndarray, total: float, most_repeats: float = MOST_REPEATS) -> np.ndarray:
    """Words wanted from each source: by its share, but at most ``most_repeats`` times its size.

    What a source cannot give is shared among the others by weight, until none is above.
    """
    most = sizes * float(most_repeats)
    wanted, full = np.zeros(len(sizes)), most <= 0
    while not full.all():
        left = max(0.0, total - most[full].sum())
        wanted = np.where(full, most, left * shares / shares[~full].sum())
        over = ~full & (wanted > most)
        if not over.any():
            return wanted
        full |= over
    return most


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, ``shards`` rows that add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split(taken, left, rng), split(quotas - taken, shards - left, rng)])


def _plan(sources: pd.DataFrame, shares: tuple[int, ...], total: float, shards: int, seed: int) -> pd.DataFrame:
    """For each source its target and the stretch of its stream, in words, that each shard takes."""
    sources = sources.sort_values("source", key=lambda s: s.map(lambda x: (not x, x)))  # "" stands for null
    sizes = sources["source_size"].to_numpy("i8")
    weights = np.resize(np.array(shares, "f8"), len(sizes))
    wanted = targets(sizes, weights, total * sizes.sum())
    blocks = np.minimum(sizes, max(1, BLOCKS // max(1, len(sizes))))
    quotas = np.rint(wanted / np.maximum(sizes, 1) * blocks).astype("i8")
    ends = np.cumsum(split(quotas, shards, np.random.default_rng(seed)), axis=0)
    # Block b of a source starts at word b * size / blocks of its stream, rounded down.
    cuts = [[int(b) * int(n) // max(1, int(k)) for b in (0, *col)] for col, n, k in zip(ends.T, sizes, blocks)]
    return sources.assign(target=wanted, cuts=cuts)


def mixed(docs: DataFrame, shares: tuple[int, ...] = SHARES, total: float = TOTAL,
          shards: int = SHARDS, seed: int = 11, carry: list[str] | None = None) -> DataFrame:
    """The stretches of documents that make up the mix.

    Returns one row for each document and time that it is taken, or one with ``taken`` 0
    if it is not: the columns of ``docs``, or those in ``carry``, in a struct ``doc``, ``row``, which tells repeated rows apart, ``size``, ``source_size``,
    ``target``, ``shard``, the ``start`` in words, the words ``taken``, and ``place``, a random
    order within the shard. Sources rank by code point, null last, and weigh ``shares`` in
    turn; all together give ``total`` times their size. Documents without words are never
    taken. Repeated rows count each. Runs over equal rows agree.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # never null, so that it can be joined
    rows = saved(docs.select(F.struct(*(carry or docs.columns)).alias("doc"), source.alias("_source"),
                             key.alias("_key"), word_count(F.col("text")).alias("size")), "sizes")
    sources = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    plan = _plan(sources.toPandas(), shares, total, shards, seed)
    plan = docs.sparkSession.createDataFrame(
        list(plan.itertuples(index=False, name=None)),
        "_source string, source_size bigint, target double, cuts array<bigint>")

    runs = max(1, rows.count() // RUN)
    rows = rows.withColumn("_run", F.pmod("_key", F.lit(runs)))
    before = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_source", "_run").agg(F.sum("size").alias("words")).select(
        "_source", "_run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_run").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_upto", F.sum("size").over(within)).withColumn("_nth", F.row_number().over(within))
    rows = rows.join(starts, ["_source", "_run"]).join(F.broadcast(plan), "_source")

    first = F.col("_before") + F.col("_upto") - F.col("size")
    # The stream runs round after round; a shard's stretch meets the document in each.
    meets = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda time: F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(
            s.alias("shard"), time.alias("time"),
            F.greatest(F.get("cuts", s) - time * F.col("source_size") - first, F.lit(0)).alias("start"),
            F.least(F.get("cuts", s + 1) - time * F.col("source_size") - first, F.col("size")).alias("end")))))
    taken = F.filter(meets, lambda m: m["end"] > m["start"])
    row = F.struct("_source", "_run", "_nth").alias("row")
    rows = rows.select("doc", row, "size", "source_size", "target", "_key", F.explode_outer(taken).alias("m"))
    return rows.select("doc", "row", "size", "source_size", "target", "m.shard", "m.start",
                       F.coalesce(F.col("m.end") - F.col("m.start"), F.lit(0)).alias("taken"),
                       F.xxhash64("_key", "m.shard", "m.time").alias("place"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``, in random order within each shard.

    A document that is taken in part has the words taken, joined by blanks. Each shard is
    written as ranges of its order, one partition each, with as many as the documents need.
    """
    ranges = 1 + docs.count() // (SHARDS * RANGE)
    place = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * ranges)  # hashes are spread evenly
    partition = (F.col("shard") * ranges + F.least(place, F.lit(ranges - 1))).cast("int")
    mix = mixed(docs).filter(F.col("taken") > 0)
    words = F.filter(F.split("doc.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, (F.col("start") + 1).cast("int"), F.col("taken").cast("int")), " ")
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(part)
    columns = {"text": text} | ({"n_chars": F.char_length(text).cast("bigint")} if "n_chars" in docs.columns else {})
    return (mix.repartitionById(SHARDS * ranges, partition).sortWithinPartitions("shard", "place")
            .select(*[columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    docs = read_table(spark, base, "documents")
    mix = mixed(docs, carry=["doc_id"])
    return (mix.groupBy("doc.doc_id", "row", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
