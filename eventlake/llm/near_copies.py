"""SimHash near-duplicate groups by multi-index hashing.

A document's fingerprint has 64 bits. Bit b is 1 if it is set in more than half of
the hashes of the document's shingles. Documents are linked when their fingerprints
differ in two bits or fewer, and linked documents form groups.

Links are found by table lookups. A fingerprint has two segments of 32 bits, and
around each segment lies a small Hamming ball: the segment itself and the 32 values
that differ from it in one bit. A lookup key is the fingerprint with one segment
replaced by a member of its ball. Two fingerprints have a key in common exactly if
they differ in two bits or fewer. At most 65 different fingerprints share a key, so
no bucket grows with the data, however many near copies there are, and each
fingerprint is linked only to the one before it in its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_SEGMENT_BITS = 32
#: Hashes turned into bits at a time, which bounds the memory for a very long text.
_HASHES = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a text; 0 for a text without words.

    Only A to Z are lower-cased. Words are runs of characters other than blanks,
    tabs and line breaks. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), "<u8")
    votes = np.zeros(64, "int64")
    for at in range(0, len(hashes), _HASHES):
        part = hashes[at:at + _HASHES].view("u1").reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def with_simhash(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` of every row and its ``simhash`` as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(0)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(marks)], names=[*keep, "simhash"])

    rows = docs.select(F.col("text").alias("_text"), *keep)
    return rows.mapInArrow(hashed, docs.select(*keep, F.lit(0).cast("bigint").alias("simhash")).schema)


def _keys(simhash: Column) -> Column:
    """The fingerprint with either segment replaced by each member of its ball."""
    flips = [0] + [1 << b for b in range(2 * _SEGMENT_BITS)]
    flips = [x - (1 << 64) if x >> 63 else x for x in flips]
    return F.explode(F.transform(F.array(*[F.lit(x).cast("bigint") for x in flips]), simhash.bitwiseXOR))


def _links(marks: DataFrame) -> DataFrame:
    """Pairs of fingerprints within two bits, both ways round, that connect all such.

    ``marks`` holds every fingerprint once. Keys with one bit flipped meet for two bits
    and no more, so any other ``MAX_BITS`` raises an error.
    """
    if MAX_BITS != 2:
        raise ValueError(f"links are found for a distance of 2 bits, not {MAX_BITS}")
    bucket = Window.partitionBy("key").orderBy("simhash")
    pairs = (marks.select("simhash", _keys(F.col("simhash")).alias("key"))
             .select(F.col("simhash").alias("a"), F.lag("simhash").over(bucket).alias("b"))
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``, each pair both ways round. Every round
    offers a node, and the root it has so far, the smallest root among its
    neighbours, and then halves the way to the root. So long chains of near
    copies take few rounds. Only a count comes to the driver.
    """
    links = saved(links, "links")
    roots = saved(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        offers = (links.join(roots, links.b == roots.node).groupBy(F.col("a").alias("node"))
                  .agg(F.min("root").alias("offer")))
        offers = saved(offers.join(roots, "node").filter(F.col("offer") < F.col("root")), "offers")
        if offers.isEmpty():
            return roots
        offers = (offers.select("node", "offer").unionByName(offers.select(F.col("root").alias("node"), "offer"))
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        nearer = saved(roots.join(offers, "node", "left").select("node", F.least("root", "offer").alias("root")), "roots")
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = saved(nearer.join(above, "root").select("node", F.col("top").alias("root")), "roots")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row.

    The component is the smallest ``doc_id`` that can be reached over links, the
    row's own included. Rows with equal fingerprints always belong together, also
    those without any word. A row with a null ``doc_id`` takes part like any other;
    the component is null only if no row in it has an id.
    """
    marked = saved(with_simhash(docs, ["doc_id"], shingle_words), "simhashes")
    marks = saved(marked.groupBy("simhash").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(_links(marks)).withColumnRenamed("node", "simhash")
    marks = saved(marks.join(roots, "simhash", "left")
                  .select("simhash", "first", F.coalesce("root", "simhash").alias("root")), "rooted")
    names = saved(marks.groupBy("root").agg(F.min("first").alias("component_id")), "names")
    named = saved(marks.join(names, "root").select("simhash", "component_id"), "components")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")


def first_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: that with the smallest ``doc_id``.

    Of rows that repeat that id one stays, and so it is in a component without any id.
    ``docs`` is read twice and must give its rows in the same partitions, as a stored table does.
    """
    place = F.monotonically_increasing_id()
    marked = near_copies(docs.select("text", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", place.alias("place")).alias("doc_id")))
    kept = marked.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.place").alias("place"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place"))
    return whole.join(kept, "place", "left_semi").select("doc.*")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near copies."""
    groups = near_copies(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
