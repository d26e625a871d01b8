"""Shards of near equal size by sampled splitters.

Documents are ordered by a hash of their text, then by id, so that equal texts lie
together. A sample drawn in proportion to size gives the splitters: the quantiles of
the hashes cut the order into many ranges of about equal size. A text with so many
copies that it fills whole ranges is a splitter several times over, and its copies
are subdivided among those ranges. The exact sizes of the ranges then place each row
in the order, and the shards are equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

SHARDS = 8
RANGES = 1024
#: Sampled rows for each range, on average.
DRAWS = 16
#: Ranges that the copies of one text may fill and still stay together: 3% of a shard.
TOGETHER = 4


def _splitters(rows: DataFrame, ranges: int) -> Column:
    """Hashes that cut the rows into ranges, from a sample weighted by size.

    A row counts by its bytes and as a row, each for half, so that a range is neither
    too large nor too long. The sample depends only on the rows' hashes.
    """
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    if not total.rows:
        return F.array().cast("array<bigint>")
    weight = F.col("size") / (2 * total.bytes) + 1 / (2 * total.rows)
    chance = F.least(F.lit(1.0), weight * ranges * DRAWS)
    draw = F.shiftrightunsigned(F.xxhash64("id_hash", F.lit("draw")), 11) / float(1 << 53)
    sample = (rows.filter(draw < chance).select("text_hash", (weight / chance).alias("weight"))
              .toPandas().sort_values("text_hash"))
    upto = sample["weight"].cumsum().to_numpy()
    at = [upto.searchsorted(upto[-1] * k / ranges) for k in range(1, ranges)] if len(upto) else []
    return F.array(*[F.lit(int(sample["text_hash"].iloc[i])) for i in at]).cast("array<bigint>")


def _range(text_hash: Column, id_hash: Column, splitters: Column) -> Column:
    """Range of a row. The copies of a text that is many splitters share the ranges between them."""
    below = F.size(F.filter(splitters, lambda s: s < text_hash))
    equal = F.size(F.filter(splitters, lambda s: s == text_hash))
    return (below + F.when(equal > TOGETHER, 1 + F.pmod(id_hash, equal)).otherwise(equal)).cast("int")


def sharded(docs: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Shard and slot of every document.

    Returns ``doc_id``; ``size``, the text's UTF-8 bytes plus one; ``text_crc32``;
    ``shard`` from 0; and ``slot``, a row's place in its shard without gaps from 0.
    Shards have near equal sums of sizes. Equal texts share a shard, unless they fill
    more than four of the ranges. A null text has no bytes. Repeated rows are all kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.xxhash64("doc_id", F.lit("row")).alias("id_hash")), "sizes")
    splitters = _splitters(rows, ranges)
    rows = saved(rows.withColumn("range", _range(F.col("text_hash"), F.col("id_hash"), splitters)), "ranges")

    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = F.sum("bytes").over(Window.partitionBy())
    starts = starts.select("range", F.coalesce(F.sum("bytes").over(upto), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(upto), F.lit(0)).alias("rows_before"), total.alias("total"))

    order = Window.partitionBy("range").orderBy("text_hash", "doc_id", "id_hash")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.select("*", before.alias("_before"), F.row_number().over(order).alias("_row"))
    copies = Window.partitionBy("range", "text_hash")
    rows = rows.withColumn("_before", F.min("_before").over(copies)).join(F.broadcast(starts), "range")
    shard = F.floor((F.col("bytes_before") + F.col("_before")) * F.lit(shards) / F.col("total"))
    placed = saved(rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                               (F.col("rows_before") + F.col("_row")).alias("place")), "places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return sharded(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
