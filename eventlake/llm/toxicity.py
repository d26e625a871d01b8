"""Toxicity by a factorization machine over hashed terms.

A text is the set of its lower-cased words and of their first four letters, which
inflected forms share, hashed into 2^18 terms. Its score is a bias, a weight for each term, and for each pair of terms the product of their
factors. So a pair such as an insult and the mention of a group can count for more
than both alone. The model is fitted on a bounded sample of labelled texts and
applied to every text in Arrow batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

TERMS = 1 << 18
FACTORS = 4
#: Most labelled texts of each class that the model is fitted on.
SAMPLE = 6_000
EPOCHS = 12
#: Standard errors by which a term's rates in the two classes must differ.
DEVIATIONS = 4.0
_WORD = re.compile(r"\w+")


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text, in order; none for a null text."""
    words = set(_WORD.findall((text or "").lower()))
    words |= {w[:4] + "*" for w in words}
    digest = xxhash.xxh32_intdigest
    return np.unique(np.fromiter((digest(w.encode("utf-8", "replace")) % TERMS for w in words), "i4", len(words)))


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """Probability that each text, given by its terms, is toxic."""
        raw = np.full(len(found), self.bias)
        for i, at in enumerate(found):
            f = self.factors[at]
            raw[i] += self.weights[at].sum() + 0.5 * ((f.sum(axis=0) ** 2).sum() - (f ** 2).sum())
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _telling(found: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which terms are in clearly more texts of one class than of the other."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    seen = np.stack([_texts_with([at for at, t in zip(found, toxic) if t == c]) for c in (0, 1)])
    rate = seen.sum(axis=0) / n.sum()
    error = np.sqrt(rate * (1 - rate) * (1 / n).sum()) + 1e-9
    return np.abs(seen[1] / n[1] - seen[0] / n[0]) > DEVIATIONS * error


def _texts_with(found: list[np.ndarray]) -> np.ndarray:
    """In how many texts each term is."""
    return np.bincount(np.concatenate(found), minlength=TERMS)


def fit(found: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit by stochastic gradients with a step size for each term.

    Only terms whose rates differ between the classes by more than chance explains
    get a weight and factors; the many other words of a long text then add no
    noise. Both classes weigh alike. With no example of one of the classes, every
    score is the share of toxic texts.
    """
    rng = np.random.default_rng(seed)
    share = float(toxic.mean()) if len(toxic) else 0.0
    model = Model(np.log((share + 1e-6) / (1 - share + 1e-6)), np.zeros(TERMS, "f4"), np.zeros((TERMS, FACTORS), "f4"))
    if not 0 < share < 1:
        return model
    told = _telling(found, toxic)
    found = [at[told[at]] for at in found]
    model.factors[told] = rng.normal(0, 0.01, (told.sum(), FACTORS))
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_f, seen_b = np.full(TERMS, 1e-6, "f4"), np.full((TERMS, FACTORS), 1e-2, "f4"), 1e-6
    for _ in range(EPOCHS):
        for i in rng.permutation(len(found)):
            at = found[i]
            f = model.factors[at]
            total = f.sum(axis=0)
            raw = model.bias + model.weights[at].sum() + 0.5 * ((total ** 2).sum() - (f ** 2).sum())
            error = balance[i] * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[i])
            if abs(error) < 1e-3:
                continue
            slope = error * (total - f)
            seen_b += error ** 2
            seen_w[at] += error ** 2
            seen_f[at] += slope ** 2
            model.bias -= 0.2 * error / np.sqrt(seen_b)
            model.weights[at] -= 0.2 * error / np.sqrt(seen_w[at])
            model.factors[at] -= 0.02 * slope / np.sqrt(seen_f[at])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in five, by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """The model for the labels of ``docs``, from at most ``sample`` texts of each class.

    The texts are those whose ids have the smallest hashes, so that a repeated run
    takes the same. Held-out documents and rows without a label take no part.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    hashed = F.pandas_udf(lambda texts: texts.map(terms), "array<int>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", "toxic", hashed("text").alias("terms")).toPandas().sort_values(["doc_id", "toxic"]))
    return fit([np.asarray(x, "i4") for x in rows["terms"]], rows["toxic"].to_numpy("i8"))


def toxicity(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic. A null text counts as empty."""
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([terms(t) for t in texts]))

    return F.pandas_udf(scores, "double")(text)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents")
    model = fitted(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
