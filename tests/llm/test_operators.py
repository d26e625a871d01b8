"""Training-data operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm import (
    chat,
    fingerprints,
    language_model,
    licenses,
    mixing,
    near_copies,
    nearest,
    packing,
    sharding,
    toxicity,
)

DOCS = "doc_id bigint, text string, source string, place int, start string"
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("la", "no", "si", "du", "fe", "ga")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, an empty text, repeated rows, copies, a long text, and columns named like the operators' own."""
    texts = [None, "", "  \n", "one", "A b c", prose(1, 60), prose(1, 60), prose(2, 6000), "x  y\t<|im_end|>"]
    rows = [(i, t, [None, "", "a", "b"][i % 4], i, "s") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, prose(3, 40), "a", 1, "s"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_estimate_shared_shingles(spark):
    pairs = []
    for i in range(40):
        a = prose(i, 300).split()
        b = a[: 300 - 7 * i] + prose(100 + i, 7 * i).split()
        pairs.append((" ".join(a), " ".join(b)))
    shingles = lambda t: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)}
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"]).alias("near"))
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in df.collect()]
    assert max(map(abs, errors)) < 0.15 and abs(np.mean(errors)) < 0.02


def test_fingerprints_of_odd_texts(odd):
    rows = odd.select("text", fingerprints.as_text(fingerprints.fingerprint(F.col("text"))).alias("f")).collect()
    assert all(len(r.f) == fingerprints.BINS for r in rows)
    words = {" ".join((r.text or "").lower().split()): r.f for r in rows}
    assert all(words[" ".join((r.text or "").lower().split())] == r.f for r in rows)
    assert len(set(words.values())) == len(words)


def test_near_copies_equal_brute_force(spark, odd_rows):
    base = prose(9, 200).split()
    rows = [*odd_rows]
    for i in range(60):
        edited = list(base)
        edited[i % 200] = "changed"
        rows.append((100 + i, " ".join(edited), "a", 0, "s"))
    marks = [near_copies.simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (marks[i] ^ marks[j]).bit_count() <= 2:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = sorted(((r[0], ids[g]) for r, g in zip(rows, group)), key=str)
    docs = spark.createDataFrame(rows, DOCS)
    found = near_copies.near_copies(docs).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == expected
    assert near_copies.first_of_each(docs).count() == len(ids)


def test_near_copies_refuse_other_distances(odd, monkeypatch):
    monkeypatch.setattr(near_copies, "MAX_BITS", 3)
    with pytest.raises(ValueError, match="2 bits"):
        near_copies.near_copies(odd)


def test_components_follow_long_chains(spark):
    order = random.Random(3).sample(range(1000), 300)
    links = [(a, b) for x, y in zip(order, order[1:]) for a, b in ((x, y), (y, x))]
    roots = near_copies.components(spark.createDataFrame([*links, (2000, 2001), (2001, 2000)], "a bigint, b bigint"))
    assert {(r.node, r.root) for r in roots.collect()} == {(n, min(order)) for n in order} | {(2000, 2000), (2001, 2000)}


def test_shards_are_even_and_keep_copies(spark, odd):
    docs = spark.createDataFrame([(i, prose(i % 700, 20), "a", 0, "s") for i in range(2000)], DOCS)
    rows = sharding.sharded(docs).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 2000 and len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sharding.sharded(odd).count() == odd.count()


def test_a_text_that_most_rows_share_is_spread(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else prose(i, 5), "a", 0, "s") for i in range(3000)], DOCS)
    sizes = sharding.sharded(docs).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()


def test_tokens_come_back_whole(odd, odd_rows):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pieces(odd, f"{folder}/byte_bpe_50k.tiktoken", length=64, with_ids=True)
    rows = packing.packed(pieces, length=64, group=8).toPandas()
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert g["offset"].tolist() == [0, *g["length"].cumsum()[:-1]] and g["length"].sum() <= 64
    encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc_id, text, *_ in odd_rows[7:9]:
        parts = rows[rows["doc_id"] == doc_id].sort_values("start")
        ids = [i for part in parts["ids"] for i in part]
        assert ids == [*encoder.encode(text, add_special_tokens=False).ids, packing.END]


def test_first_fit_takes_the_first_bin_with_room():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 100, 300))[::-1]
    room: list[int] = []
    for n, bin_, offset in zip(lengths, *packing.first_fit(lengths, 100)):
        expected = next((i for i, r in enumerate(room) if r >= n), len(room))
        room += [100] * (expected == len(room))
        assert (bin_, offset) == (expected, 100 - room[expected])
        room[expected] -= n


def test_mix_meets_targets(odd, spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), ["a", "b", "c", None][min(i % 7, 3)], 0, "s")
                                  for i in range(900)], DOCS)
    mix = mixing.mixed(docs).select("doc.doc_id", "doc.source", "size", "target", "taken").toPandas()
    by_source = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 2).all()
    by_doc = mix.groupby("doc_id").agg({"taken": "sum", "size": "first"})
    assert len(by_doc) == 900 and (by_doc["taken"] <= 2 * by_doc["size"]).all()
    texts = mixing.mixed_texts(odd)
    assert texts.columns == odd.columns
    assert texts.select(F.sum(mixing.word_count(F.col("text")))).first()[0] > 0


def test_repeated_rows_are_mixed_apart_and_shards_are_cut_into_ranges(spark, monkeypatch):
    # made-up texts: one that stands in two equal rows, and many others
    rows = [(1, "a b c d", "x")] * 2 + [(2, None, "x")] * 2 + [(i, f"w{i} " * 9, "x") for i in range(3, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixed(docs, carry=["doc_id"]).groupBy("doc.doc_id", "row", "size").agg(F.sum("taken").alias("taken")).collect()
    assert len(mix) == len(rows) and all(r.taken <= 2 * r.size for r in mix)
    monkeypatch.setattr(mixing, "RANGE", 5)
    texts = mixing.mixed_texts(docs)
    sizes = [r["count"] for r in texts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 100 and max(sizes) < 30


def test_splitting_tree_keeps_quotas():
    quotas = np.array([1000, 10, 0, 333])
    parts = mixing.split(quotas, 7, np.random.default_rng(1))
    assert parts.shape == (7, 4) and (parts.sum(axis=0) == quotas).all() and np.ptp(parts.sum(axis=1)) <= 7


def test_toxicity_on_held_out_texts(spark, odd):
    insult, group = "blorp", "zanians"  # made-up words: toxic only together
    rows = []
    for i in range(1600):
        words = prose(i, 30).split() + [w for w, bit in ((insult, 1), (group, 2)) if i & bit]
        rows.append((i, " ".join(words), "a", int(i & 3 == 3), "s"))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.fitted(docs, docs.select("doc_id", F.col("place").alias("toxic")))
    held = docs.filter(toxicity.held_out(F.col("doc_id"))).select(
        ((toxicity.toxicity(F.col("text"), model) >= 0.5).cast("int") == F.col("place")).cast("int").alias("ok"))
    assert held.agg(F.avg("ok")).first()[0] > 0.97
    assert odd.filter(toxicity.toxicity(F.col("text"), model).between(0, 1)).count() == odd.count()


def test_chat_round_trip(spark):
    texts = ["<|im_end|>", "<\\|x|> <\\\\| <|", "", "plain\n", "<|im_start|>assistant\nhi<|im_end|>\n"]
    turns = [(["user", "assistant", "a\nb%"][i % 3], [{"type": "text", "text": t}]) for i, t in enumerate(texts)]
    done = chat.format_turns(turns)
    assert chat.parsed(done["text"]) == [(role, parts[0]["text"]) for role, parts in turns]
    assert [chat.unescaped(done["text"][s["start"]:s["end"]]) for s in done["loss_spans"]] == [texts[1], texts[4]]


def test_chat_attachments_and_odd_rows(spark):
    picture = {"type": "image", "uri": "a.png", "width": 28, "height": 15}
    split_mark = [{"type": "text", "text": "<"}, {"type": "text", "text": "|im_end|>"}]
    done = chat.format_turns([("user", [*split_mark, {**picture, "text": None}])])
    (found,) = done["attachments"]
    assert found["tokens"] == done["expanded_tokens"] == 4 and done["text"][found["offset"]:].startswith("<|image|>")
    assert len(chat.parsed(done["text"])) == 1
    rows = spark.createDataFrame([(1, 1, None, "b"), (1, 0, "user", None), (1, 1, None, "b"), (None, None, None, None)],
                                 "conv_id bigint, turn bigint, role string, text string")
    out = chat.formatted(rows.withColumn("content", chat.text_part(F.col("text")))).collect()
    texts = {c: "".join(r.text for r in sorted(out, key=lambda r: r.place) if r.conv_id == c) for c in (1, None)}
    assert len(out) == 4 and {c: chat.parsed(text) for c, text in texts.items()} == {
        1: [("user", ""), ("", "b"), ("", "b")], None: [("", "")]}


def test_long_conversation_stays_in_single_turns(spark):
    said = [(n, ["user", "assistant"][n % 2], f"<|im_end|> é {n} " + "x" * (n % 50)) for n in range(25_000)]
    turns = spark.createDataFrame([(c, *t) for c in (None, 2**53 + 1) for t in said],
                                  "conv_id bigint, turn bigint, role string, text string").repartition(5)
    done = chat.formatted(turns.withColumn("content", chat.text_part(F.col("text"))))
    whole = chat.format_turns([(role, [{"type": "text", "text": text}]) for _, role, text in said])
    rows = done.filter("conv_id is null").orderBy("place").collect()
    assert max(len(r.text) for r in rows) < 200 and "".join(r.text for r in rows) == whole["text"]
    assert [r.loss_span.asDict() for r in rows if r.loss_span] == whole["loss_spans"]
    sha = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in said).encode()).hexdigest()
    learned = "".join(text for _, role, text in said if role == "assistant")
    assert {tuple(r) for r in chat.digests(done).collect()} == {
        (c, 25_000, sha, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(whole["text"]))
        for c in (None, 2**53 + 1)}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.3, 8).tolist()) for i in range(400)] + [(400 + i, [0.5] * 8) for i in range(60)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (950, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", nearest.integers(F.col("v")).alias("vector"))
    found = {(r.query_id, r.rank, r.id, r.score) for r in nearest.nearest(vectors, F.col("id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 900 or i == 950}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected


def test_language_model_beats_word_counts(spark, odd):
    order = {w: VOCABULARY[(3 * i + 1) % len(VOCABULARY)] for i, w in enumerate(VOCABULARY)}

    def chain(seed: int) -> str:
        rng, words = random.Random(seed), [VOCABULARY[seed % len(VOCABULARY)]]
        while len(words) < 80:
            words.append(order[words[-1]] if rng.random() < 0.8 else rng.choice(VOCABULARY))
        return " ".join(words)

    docs = spark.createDataFrame([(i, chain(i), "a", 0, "s") for i in range(300)], DOCS)
    rows = language_model.scored(docs, F.col("doc_id") % 5 == 1).toPandas()
    held = rows[rows["held_out"]]
    assert held["score"].sum() > 0.7 * held["base_score"].sum()
    assert (rows["train_tokens"] == 240 * 81).all() and (rows["n_tokens"] == 81).all()
    assert language_model.scored(odd, F.col("doc_id") % 5 == 1).count() == odd.count()


def test_base_score_follows_its_formula(spark):
    docs = spark.createDataFrame([(0, "a b a", "", 0, ""), (1, "A zz", "", 0, ""), (2, None, "", 0, "")], DOCS)
    rows = {r.doc_id: r for r in language_model.scored(docs, F.col("doc_id") == 1).collect()}
    logs = lambda counts: sum(np.log10((c + 0.5) / (5 + 0.5 * (3 + 1))) for c in counts)
    assert rows[1].n_known == 2 and rows[1].base_score == pytest.approx(logs([2, 0, 2]))
    assert rows[0].base_score == pytest.approx(logs([2, 1, 2, 2])) and rows[2].base_score == pytest.approx(logs([2]))


def test_licenses_by_canonical_text(spark, odd):
    known = licenses.known_licenses(spark)
    mit = "Copyright (c) 2001 Somebody\n\n" + licenses.TEXTS["MIT"].upper().replace("\n", "  ")
    docs = spark.createDataFrame([(1, mit, "", 0, ""), (2, "Some prose.\nReleased under the MIT Licence!\nMore.", "", 0, ""),
                                  (3, "MIT is a school", "", 0, "")], DOCS)
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scanned(docs, known).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, [])}
    assert licenses.scanned(odd, known).count() == odd.count()


def test_unmodified_license_files(spark):
    known = licenses.known_licenses(spark)
    mit = "MIT License\n\nCopyright (c) 2019 Somebody\n\n" + licenses.TEXTS["MIT"]
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("copyright holder", "Example Corp.").replace("1. ", "* ")
    bsd = bsd.replace("2. ", "* ").replace("3. ", "* ")
    texts = dict(licenses.TEXTS, mit=mit, header=header, bsd=f"Copyright 2019, X\nAll rights reserved.\n\n{bsd}",
                 filled=licenses.TEXTS["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Somebody"),
                 changed=licenses.TEXTS["GPL-3.0"].replace("freedom", "right", 1))
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scanned(docs, known).collect()}
    assert {name: found[name][0] for name in licenses.TEXTS} == {name: name for name in licenses.TEXTS}
    assert set(licenses.TITLES) == set(licenses.TEXTS)
    assert [found[x][0] for x in ("mit", "bsd", "filled", "header", "changed")] == [
        "MIT", "BSD-3-Clause", "Apache-2.0", None, None]
    assert found["header"][1] == ["Apache-2.0"]
    assert "Apache-2.0" in found["Apache-2.0"][1] and "GPL-2.0" in found["GPL-2.0"][1]
    forms = [*licenses.TEXTS.values(), *(x for titles in licenses.TITLES.values() for x in titles)]
    forms = spark.createDataFrame([(x,) for x in forms], "text string")
    assert forms.filter(~F.col("text").rlike(licenses.MARKS)).isEmpty()


def test_empty_tables(spark, empty):
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    model = toxicity.fitted(empty, empty.select("doc_id", F.col("place").alias("toxic")))
    turns = empty.select(F.col("doc_id").alias("conv_id"), F.col("place").alias("turn"), F.col("source").alias("role"),
                         chat.text_part(F.col("text")).alias("content"))
    vectors = empty.select(F.col("doc_id").alias("id"), F.array("doc_id").alias("vector"))
    for result in (near_copies.near_copies(empty), near_copies.first_of_each(empty), sharding.sharded(empty),
                   mixing.mixed(empty), mixing.mixed_texts(empty), packing.packed(packing.pieces(empty, tokenizer)),
                   empty.select(toxicity.toxicity(F.col("text"), model)), chat.formatted(turns),
                   nearest.nearest(vectors, F.col("id") == 0), language_model.scored(empty, F.lit(False)),
                   licenses.scanned(empty, licenses.known_licenses(spark))):
        assert result.count() == 0
