"""Text scores from a hashed maximum-entropy language model.

A token's probability has two factors. The first is its class, given the two tokens
before it: a softmax over classes whose features are the class before, the class
before that (a skip) and both together, hashed into a table of weight rows. The
second is the token's share of its class. The most frequent words are classes of
their own, so for them the features are word n-grams; other words are classed by their
ending, which also covers words never seen.

Counts come from all training text. The weights are fitted by gradient updates: each
task adds up the gradient over its share of the observed histories, and the driver,
which holds nothing larger than the weights, takes the step.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

#: Words that are classes of their own, and classes of endings.
OWN, ENDINGS = 40, 88
CLASSES = OWN + ENDINGS
ROWS = 4096
UPDATES = 15
#: A word with more than this share of all tokens is looked up in memory, so there are at most 2^20.
COMMON_SHARE = 2.0 ** -20
#: Different words that a task counts before it passes the counts on.
_COUNTED = 400_000
_STATES = CLASSES + 1  # with the start of a text
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case, then the end, which is an empty word."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDINGS


class _Codes(dict):
    """Number of each common word; other words get a number past them, by their class."""

    def __init__(self, common: list[bytes]):
        super().__init__(zip(common, range(len(common))))
        self.common = len(common)

    def __missing__(self, word: bytes) -> int:
        return self.common + ending_class(word) - OWN


@dataclass
class Vocabulary:
    """Counts of all training tokens, and what tasks need to know of the common words."""
    counts: DataFrame
    total: int
    distinct: int
    common: list[bytes]
    common_counts: np.ndarray
    class_base: np.ndarray
    """log10 of each class's total, smoothed."""

    def classes(self) -> np.ndarray:
        """Class of each code that ``_Codes`` gives."""
        return np.array([*range(min(OWN, len(self.common))), *map(ending_class, self.common[OWN:]),
                         *range(OWN, CLASSES)], "i8")


def count_words(docs: DataFrame) -> Vocabulary:
    """Count every token of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > _COUNTED:
                    yield flush()
                    seen.clear()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint")
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    common = (counts.filter(F.col("n") > size.total * COMMON_SHARE).toPandas()
              .sort_values(["n", "word"], ascending=[False, True]))
    words = [bytes(w) for w in common["word"]]

    own = _Codes(words[:OWN])
    classed = F.pandas_udf(lambda w: w.map(lambda x: own[bytes(x)] if bytes(x) in own else ending_class(bytes(x))), "int")
    sums = counts.groupBy(classed("word").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    base = np.full(CLASSES, 0.5)
    base[sums["c"]] += sums["n"] + 0.5 * sums["v"]
    return Vocabulary(counts, size.total, size.distinct, words, common["n"].to_numpy("i8"), np.log10(base))


def _features(history: np.ndarray) -> np.ndarray:
    """Weight rows of each history: the class before, the one before that, and both."""
    before, skipped = history % _STATES, history // _STATES
    keys = np.stack([before, _STATES + skipped, 2 * _STATES + history], axis=1).astype("u8")
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype("i8") % ROWS


def _log_softmax(weights: np.ndarray, prior: np.ndarray, history: np.ndarray) -> np.ndarray:
    raw = weights[_features(history)].sum(axis=1) + prior
    raw -= raw.max(axis=1, keepdims=True)
    return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))


def _histories(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token, the two classes before it as one number; before a text lies the state ``CLASSES``."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[starts] = two[starts] = CLASSES
    second = starts + 1
    two[second[second < len(two)]] = CLASSES
    two[starts] = CLASSES
    return two * _STATES + one


def fit_classes(docs: DataFrame, words: Vocabulary, updates: int = UPDATES) -> np.ndarray:
    """log10 probability of every class after every history, as a table."""
    common, classes = docs.sparkSession.sparkContext.broadcast(words.common), words.classes()

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = _Codes(common.value), np.zeros(_STATES * _STATES * CLASSES, "i8")
        for batch in batches:
            for text in batch.column(0):
                own = classes[list(map(codes.__getitem__, tokens(text.as_py())))]
                np.add.at(seen, _histories(own, np.zeros(1, "i8")) * CLASSES + own, 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at // CLASSES), pa.array(at % CLASSES), pa.array(seen[at])], names=["history", "class", "n"])

    events = docs.select("text").mapInArrow(observe, "history bigint, class bigint, n bigint")
    events = saved(events.groupBy("history", "class").agg(F.sum("n").alias("n")).repartition(8, "history"), "events")
    sums = events.groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    prior = np.full(CLASSES, 0.5)
    prior[sums["class"]] += sums["n"]
    prior = np.log(prior / prior.sum())

    weights = np.zeros((ROWS, CLASSES), "f4")
    for _ in range(updates):
        def gradient(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            rows = pd.concat([*batches, pd.DataFrame({"history": [], "class": [], "n": []}, dtype="i8")])
            history, at = np.unique(rows["history"], return_inverse=True)
            n = np.zeros((len(history), CLASSES), "f4")
            n[at, rows["class"]] = rows["n"]
            guess = np.exp(_log_softmax(weights, prior, history)) * n.sum(axis=1, keepdims=True)
            touched, at = np.unique(_features(history), return_inverse=True)
            sums = np.zeros((2, len(touched), CLASSES), "f4")
            for feature in at.reshape(-1, 3).T:
                np.add.at(sums[0], feature, n)
                np.add.at(sums[1], feature, guess)
            yield pd.DataFrame({"rows": [touched.tobytes()], "sums": [sums.tobytes()]})

        seen, made = np.zeros_like(weights), np.zeros_like(weights)
        for part in events.mapInPandas(gradient, "rows binary, sums binary").collect():
            touched = np.frombuffer(part.rows, "i8")
            sums = np.frombuffer(part.sums, "f4").reshape(2, len(touched), CLASSES)
            seen[touched] += sums[0]
            made[touched] += sums[1]
        weights = weights + 0.6 * (seen - made) / (seen + made + 1)  # each weight's step is scaled by its counts
    return (_log_softmax(weights, prior, np.arange(_STATES * _STATES)) / np.log(10)).astype("f4")


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model learned from the rows that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model). A null text counts as empty: it is one end token. Without
    any training text every token is equally new, and the scores say so.
    """
    spark = docs.sparkSession
    docs = docs.select("text", "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("row"))
    training = docs.filter(~F.col("held_out"))
    words = count_words(training)
    table = spark.sparkContext.broadcast(fit_classes(training, words))
    common, classes, class_base = spark.sparkContext.broadcast(words.common), words.classes(), words.class_base
    logs = np.concatenate([np.log10(words.common_counts + 0.5), np.zeros(ENDINGS)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, after = _Codes(common.value), table.value
        for batch in batches:
            rows, rare, ends = [], [], [0]
            for text in batch.column(0):
                found = tokens(text.as_py())
                code = np.fromiter(map(codes.__getitem__, found), "i8", len(found))
                own, is_rare = classes[code], code >= codes.common
                chosen = after[_histories(own, np.zeros(1, "i8")), own].sum(dtype="f8") - class_base[own].sum()
                rows.append((len(found), len(found) - int(is_rare.sum()), logs[code].sum(), chosen))
                rare += compress(found, is_rare.tolist())
                ends.append(len(rare))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns, lists], names=names)

    schema = ("doc_id bigint, held_out boolean, row bigint, n_tokens bigint, n_common bigint, logs double, "
              "classes double, rare array<binary>")
    names = [field.split()[0] for field in schema.split(", ")]
    texts = saved(docs.mapInArrow(score, schema), "scores")
    # Rare words are too many to hold in memory; each is in too small a share of the tokens to be a hot key.
    rare = texts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(words.counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    logs_of_all = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    even = float(np.log10(words.total + 0.5 * (words.distinct + 1)))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("bigint").alias("train_tokens"),
        (logs_of_all - F.col("n_tokens") * even).alias("base_score"), (logs_of_all + F.col("classes")).alias("score"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of all documents; one in five is held out by its id."""
    docs = read_table(spark, base, "documents")
    return scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
