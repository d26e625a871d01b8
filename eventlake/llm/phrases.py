"""Phrases whose words occur together more often than apart, for each language.

Texts repeat each other, so their n-grams are not counted text by text. Prefix-free
parsing cuts every text into overlapping chunks, which end where certain words stand:
the same passage is cut alike wherever it occurs. The chunks form a dictionary that
holds each distinct one once, with its frequency in the parse. N-grams are then
counted inside distinct chunks and weighted by that frequency. A chunk ends with the
two tokens that the next one starts with, and only counts the n-grams that start
before them, so those in an overlap count once.

A row of the count is the longest n-gram at its place, three words or what is left of
its piece. Counts of its beginnings follow by adding up.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

#: One word in so many ends a chunk.
CHUNK_WORDS = 16
LEAST = 10
TOP = 2000
#: Parts in which the phrases of a language are ranked first.
PARTS = 64
#: A phrase is dropped if a longer one around it has at least this share of its occurrences, in percent.
COVERED = 50

#: Between two pieces of a text. No word holds a full stop.
BREAK = "."
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_TOKENS = {ord(a): b for a, b in zip(string.ascii_uppercase, string.ascii_lowercase)}
_TOKENS |= {ord(c): f" {BREAK} " for c in _BREAKS} | {ord("\t"): " "}
#: Distinct n-grams that a task holds before it passes their counts on, or chunks with as many words.
_HELD = 300_000


class _Ends(dict):
    """Whether a word ends a chunk, worked out once for each word."""

    def __missing__(self, word: str) -> bool:
        if len(self) > _HELD:
            self.clear()
        end = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % CHUNK_WORDS == 0
        return end


def chunks(text: str, ends: dict[str, bool]) -> Iterator[str]:
    """The chunks of a text: tokens joined by blanks, of which the last two belong to the next chunk."""
    tokens = [t for t in text.translate(_TOKENS).split(" ") if t]
    tokens += [BREAK, BREAK]
    start, last = 0, len(tokens) - 2
    for at in [i for i, t in enumerate(tokens) if ends[t]]:
        if start < at < last:
            yield " ".join(tokens[start:at + 2])
            start = at
    if start < last:
        yield " ".join(tokens[start:])


def grams(chunk: str) -> Iterator[str]:
    """The longest n-gram, of at most three words, at each place that the chunk counts."""
    tokens = chunk.split(" ")
    for a, b, c in zip(tokens, tokens[1:], tokens[2:]):
        if a != BREAK:
            yield a if b == BREAK else f"{a} {b}" if c == BREAK else f"{a} {b} {c}"


def _dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of all texts, as ``chunk``, ``lang`` and ``n``, how often the parse holds them."""
    ends = _Ends()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def parsed() -> pa.RecordBatch:
            columns = [[k[0] for k in found], [k[1] for k in found], list(found.values())]
            found.clear()
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names=["chunk", "lang", "n"])

        types = [pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                found.update((chunk, lang) for chunk in chunks(text, ends))
                if len(found) >= _HELD / CHUNK_WORDS:
                    yield parsed()
        yield parsed()

    texts = docs.filter("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("und")))
    found = texts.mapInArrow(cut, "chunk string, lang string, n bigint")
    return found.groupBy("chunk", "lang").agg(F.sum("n").alias("n"))


def _packs(dictionary: DataFrame, buckets: int) -> DataFrame:
    """Longest n-grams with their counts, packed to travel as few long strings.

    A row holds what goes to one ``bucket``, as a pack for each language. A pack's lines are
    an n-gram, and its count after a tab unless that is 1. N-grams that start with the same
    two words share a bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def packed() -> pa.RecordBatch:
            packs: dict[int, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
            for lang, counts in held.items():
                for gram, n in counts.items():
                    pair = gram.rpartition(" ")[0] if gram.count(" ") == 2 else gram
                    bucket = zlib.crc32(pair.encode("utf-8", "surrogatepass")) % buckets
                    packs[bucket][lang].append(gram if n == 1 else f"{gram}\t{n}")
            held.clear()
            joined = [[(lang, "\n".join(lines)) for lang, lines in pack.items()] for pack in packs.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(packs, pa.int32()), pa.array(joined, pa.map_(pa.string(), pa.string()))],
                names=["bucket", "packs"])

        for batch in batches:
            for chunk, lang, n in zip(*(column.to_pylist() for column in batch.columns)):
                counts = held[lang]
                for gram in grams(chunk):
                    counts[gram] += n
            if sum(map(len, held.values())) >= _HELD:
                yield packed()
        yield packed()

    return dictionary.mapInArrow(count, "bucket int, packs map<string, string>")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Occurrences of every phrase of one to three words that has ``least`` or more.

    Columns ``lang``, ``phrase``, ``n``. The phrase ``""`` has the number of all words of
    its language. Overlapping occurrences all count.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packs = _packs(_dictionary(docs), buckets).repartitionById(buckets, "bucket")
    lines = packs.select("bucket", F.explode("packs").alias("lang", "pack")).select(
        "bucket", "lang", F.explode(F.split("pack", "\n")).alias("line"))
    n = F.when(F.contains("line", F.lit("\t")), F.substring_index("line", "\t", -1).cast("bigint")).otherwise(1)
    longest = (lines.select("bucket", "lang", F.substring_index("line", "\t", 1).alias("gram"), n.alias("n"))
               .groupBy("bucket", "lang", "gram").agg(F.sum("n").alias("n")))
    # A bucket has all of a pair's n-grams, so pairs are added up where they lie.
    head = F.substring_index("gram", " ", 2)
    heads = F.array(F.struct(F.lit(True).alias("head"), head.alias("phrase")),
                    F.when((head != F.col("gram")) & (F.col("n") >= least), F.struct(F.lit(False).alias("head"), F.col("gram").alias("phrase"))))
    pairs = (longest.select("bucket", "lang", "n", F.explode(heads).alias("part")).filter("part IS NOT NULL")
             .groupBy("bucket", "lang", "part.head", "part.phrase").agg(F.sum("n").alias("n")))
    longer = F.when((F.col("n") >= least) & F.contains("phrase", F.lit(" ")), F.col("phrase"))
    starts = F.when(F.col("head"), F.array(F.lit(""), F.substring_index("phrase", " ", 1), longer)).otherwise(F.array("phrase"))
    counts = (pairs.select("lang", "n", F.explode(starts).alias("phrase")).filter("phrase IS NOT NULL")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return counts.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def _cuts(phrase: Column) -> Column:
    """The phrase cut after its first word and, if it has three, after its second."""
    two = F.size(F.split(phrase, " ")) == 2
    after = lambda k: F.substring(phrase, F.char_length(F.substring_index(phrase, " ", k)) + 2, F.char_length(phrase))
    one = F.struct(F.lit(1).alias("k"), F.substring_index(phrase, " ", 1).alias("first"), after(1).alias("rest"))
    other = F.struct(F.lit(2).alias("k"), F.substring_index(phrase, " ", 2).alias("first"), after(2).alias("rest"))
    return F.when(two, F.array(one)).otherwise(F.array(one, other))


def _exact(number: str) -> Column:
    return F.col(number).cast("decimal(15,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with the score of their weakest cut.

    Columns ``lang``, ``phrase``; ``a``, the phrase's occurrences; ``l`` and ``r``, those of
    the two parts; and ``score``, a million times a²/(l·r), rounded down without error.
    """
    phrases = counts.filter(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"))
    parts = phrases.select("*", F.explode(_cuts(F.col("phrase"))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = parts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    parts = parts.withColumn("_over", _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
    parts = parts.withColumn("_under", _exact("l") * _exact("r")).withColumn("score", F.expr("_over div _under"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Phrases have two or three words of one piece, a stretch of text without ``.,;:!?`` or
    line break, and occur ``least`` times or more. One that lies in a longer phrase with half
    its occurrences is dropped. Columns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``
    (see ``scored``), ``n``, the language's words, and ``score``. Order is by score, then
    ``a``, both falling, then by the phrase. A null language is ``und``, a null text is empty.
    """
    counts = saved(phrase_counts(docs, least), "phrase-counts")
    phrases = scored(counts)
    longer = counts.filter(F.size(F.split("phrase", " ")) == 3)
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    around = (longer.select("lang", F.col("n").alias("around"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    kept = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))
    # The best of each language are among the best of its parts, so no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for group in (["lang", part], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter(F.col("phrase") == "").select("lang", "n")  # one row for each language
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, base, "documents"))
