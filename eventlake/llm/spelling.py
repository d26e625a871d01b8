"""Spelling variants: words one edit apart, each led to its most frequent form.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. Comparing all words with each other is avoided by asymmetric chunks: one word
gives two disjoint chunks, its first and its last half, and the other word gives every
gram of those lengths with its position. A single edit leaves one of the two halves
whole and moves it by at most one place, so near words always meet at a chunk. Those
that meet are then compared in full.

A chunk that many words share would still bring together every pair of them. So the
half that an edit may have changed is cut in two again: one of its quarters is whole as
well, and words only meet if they also agree in that quarter.

Joins of whole vocabularies are merge joins by hint. Spark judges a table by its size in
Parquet, which says nothing of the many keys of each word, and would broadcast it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.storage import saved

RUN = "[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form must be.
LEAD = 2


def occurrences(docs: DataFrame) -> DataFrame:
    """Every word of every text, as ``doc_id`` and ``word``, with A to Z in lower case.

    Words are the longest runs of Latin letters. A null or empty text has none.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def _part(word: Column, start: Column, end: Column) -> Column:
    return F.substring(word, start + 1, end - start)


def _key(*parts: Column) -> Column:
    """A number for a gram with its place; different grams that share one are told apart later."""
    return F.xxhash64(*parts)


def _chunk_keys() -> Column:
    """Keys of a word's halves, each with either quarter of the other half.

    Places in the first half count from the word's start, those in the second from its
    end. So an edit in the other half, which moves the rest of the word, changes none.
    """
    n = F.char_length("word")
    half, word = F.floor(n / 2).cast("int"), F.col("word")
    low, high = F.floor(half / 2).cast("int"), half + F.floor((n - half) / 2).cast("int")
    first, last = _part(word, F.lit(0), half), _part(word, half, n)
    return F.array(
        _key(F.lit(0), first, F.lit(0), _part(word, half, high)), _key(F.lit(0), first, F.lit(1), _part(word, high, n)),
        _key(F.lit(1), last, F.lit(0), _part(word, F.lit(0), low)), _key(F.lit(1), last, F.lit(1), _part(word, low, half)))


def _gram_keys() -> Column:
    """The same keys for every way in which a word one edit away could have been cut."""
    n, word = F.char_length("word"), F.col("word")

    def cut(other: Column) -> Column:
        half, longer = F.floor(other / 2).cast("int"), n - other
        low, high = F.floor(half / 2).cast("int"), half + F.floor((other - half) / 2).cast("int")
        first, last = _part(word, F.lit(0), half), _part(word, half + longer, n)
        return F.array(
            _key(F.lit(0), first, F.lit(0), _part(word, half, high)),
            _key(F.lit(0), first, F.lit(1), _part(word, high + longer, n)),
            _key(F.lit(1), last, F.lit(0), _part(word, F.lit(0), low)),
            _key(F.lit(1), last, F.lit(1), _part(word, low + longer, half + longer)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(n - 1, n + 1), cut)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words exactly one edit apart, as ``a``, ``a_n``, ``b`` and ``b_n``, each both ways round.

    ``words`` holds every ``word`` once with its count ``n``; a word has at least two code points.
    """
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunk_keys()).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(_gram_keys()).alias("key"))
    # Each of two words meets the other's grams, so one order is enough.
    met = chunks.join(grams.hint("merge"), "key").filter((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    way = F.array(F.struct("a", "a_n", "b", "b_n"),
                  F.struct(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    return pairs.select(F.explode(way).alias("way")).select("way.*")


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, as ``word`` and ``root``.

    ``forms`` has one ``form`` for each ``word``, always a more frequent one, so no
    chain comes back to a word. Every round doubles the steps taken at once.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        above = steps.select(F.col("word").alias("root"), F.col("root").alias("top"))
        longer = saved(steps.join(above.hint("merge"), "root", "left").select("word", F.coalesce("top", "root").alias("root"),
                                                                F.col("top").isNotNull().alias("moved")), "forms")
        if longer.filter("moved").isEmpty():
            return longer.select("word", "root")
        steps = longer.select("word", "root")


def variants(found: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with its more frequent spelling, given all occurrences in column ``word``.

    Returns words of at least ``min_chars`` code points that occur ``min_count`` times:
    ``word``; ``form``, the near word that occurs most (the first in code-point order of
    several), or null unless it occurs twice as often; ``root``, the end of the chain of
    forms, or the word itself; ``n``, the word's count; ``n_near``, its number of near
    words; and ``form_n``. Null words count for nothing.
    """
    if min_chars < 4:
        raise ValueError("words need four code points or more to have quarters")
    words = found.filter(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    words = saved(words.filter(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    rows = saved(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.b")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    ends = roots(rows.filter("form IS NOT NULL"))
    return rows.join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
