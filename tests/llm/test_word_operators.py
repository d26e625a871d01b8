"""Phrases, spelling variants and page texts against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventlake.llm import alignment, pages, phrases, spelling
from eventlake.llm.storage import saved

DOCS = "doc_id bigint, text string, lang string, word string, n int"


def documents(seed: int, count: int = 60) -> list[tuple]:
    """Sentences that repeat within and between texts, with odd white space and separators."""
    r = random.Random(seed)
    words = ["ka", "Lo", "mi", "tu x", "é", "ré!", "so.", "da,", "ne\tne", "fu\x0b", "İs", "日本"]
    passages = [" ".join(r.choices(words, k=r.randrange(1, 40))) for _ in range(8)]
    rows = [(i, r.choice([" ", "\n", "  "]).join(r.choices(passages, k=r.randrange(1, 5))), r.choice(["en", None, "fr"]), "w", 1)
            for i in range(count)]
    return [*rows, rows[0], (None, None, "en", None, None), (1, "", None, "w", 1), (2, " .;\t. ", "de", "w", 1), (None,) * 5]


def phrases_by_loop(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict = {}
    total: Counter = Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {s for p, a in found.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * c[s]}
        rows = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_phrases_equal_a_loop(spark, monkeypatch, seed):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 1 + 3 * seed)
    docs = documents(seed)
    got = phrases.collocations(spark.createDataFrame(docs, DOCS).repartition(3), least=4, top=20)
    assert sorted(map(tuple, got.collect())) == phrases_by_loop(docs, 4, 20) != []


def test_phrases_of_no_text(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 3_000_000_019, 4_000_000_007
    counts = spark.createDataFrame([("en", "a b", a), ("en", "a", left), ("en", "b", right)], "lang string, phrase string, n bigint")
    assert phrases.scored(counts).first().score == 10**6 * a * a // (left * right)


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def variants_by_loop(found: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in found if w).items() if n >= 3 and len(w) >= 5}
    near = {w: edits(w, "aboé") & counts.keys() for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_variants_equal_a_loop(spark):
    r = random.Random(1)
    words = ["".join(r.choices("aboé", k=r.randrange(4, 9))) for _ in range(700)]
    found = [w for w in words for _ in range(r.choice([1, 2, 3, 4, 9, 20, 50]))] + [None, ""]
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in found], "word string, n int").repartition(3)).collect()
    assert {row.word: tuple(row)[1:] for row in got} == variants_by_loop(found)
    assert len(got) == len({row.word for row in got}) > 300


def test_vocabularies_are_never_broadcast(spark, capsys):
    words = saved(spark.createDataFrame([("house", 9), ("mouse", 3)], "word string, n bigint"), "words")
    found = spark.createDataFrame([(w,) for w in ["house"] * 9 + ["mouse"] * 3], "word string")
    for df in (spelling.near_words(words), spelling.variants(found)):
        df.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_occurrences_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Über-ÉTÉ x2y İa", "en", "w", 1), (2, None, "en", "w", 1), (3, "", None, None, None)], DOCS)
    assert [tuple(r) for r in spelling.occurrences(docs).collect()] == [
        (1, w) for w in ("Über", "ÉtÉ", "x", "y", "a")]
    assert spelling.variants(spelling.occurrences(docs)).count() == 0


def length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("trace_bits", [1 << 28, 6])
def test_alignment_is_longest(monkeypatch, trace_bits):
    monkeypatch.setattr(alignment, "_TRACE_BITS", trace_bits)
    r = random.Random(2)
    for _ in range(1000):
        a, b = (r.choices("abcd", k=r.randrange(10)) for _ in range(2))
        places = alignment.common(a, b)
        rest = iter(b)
        assert len(places) == length(a, b) and places == sorted(set(places)) and all(a[i] in rest for i in places)


MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
<form><article class="post no-comments"><header><h1>Head &amp; <i>line</i></h1></header><p>One<br>two&nbsp; three <b>four<p>a &lt; b &#233;
<aside>Aside</aside><ul><li>x<li>y</ul><div id="cookie-notice">Cookies</div><p class="advert">Buy<p>Last 1 < 2
<section class="comment-list"><article>Me too</article></section></article></form><footer>&copy; Site</footer>"""


def test_a_marked_article_is_kept_without_furniture():
    assert pages.own_lines(pages.lines(MARKED), []) == ["Head & line", "One two three four", "a < b é", "x", "y", "Last 1 < 2"]


@pytest.mark.parametrize("page, text", [
    ("", []), ("<", ["<"]), ("<p", []), ("<!--", []), ("</p>", []), ("<script>", []), ("<a href='x>y", ["y"]),
    ("<body></html></body>y</div>", ["y"])])
def test_broken_markup_is_read(page, text):
    assert pages.lines(page) == [(t, pages.OTHER) for t in text]


def test_lines_of_the_site_are_deleted(spark):
    """Pages without marked articles: what the nearest page also says is not theirs."""
    def page(i: int) -> str:
        return f"<div>Welcome to us</div><div>Story {i} of many</div><p>It says {i * i} and nothing else.</p><div>All rights kept</div>"

    table = [(i, f"https://a.example/{i:03d}?x={i}", page(i), "k") for i in range(200)]
    table += [(900, None, page(1), "k"), (901, "https://b.example/1", page(2), "k"), (902, "https://c.example/", None, "k"),
              (None, "https://a.example/050.html", page(50), "k"), table[7]]
    df = spark.createDataFrame(table, "page_id int, url string, html string, key string").repartition(5)
    got = sorted(map(tuple, pages.main_texts(df).collect()), key=repr)
    whole = lambda i: f"Welcome to us\nStory {i} of many\nIt says {i * i} and nothing else.\nAll rights kept"
    own = lambda i: f"Story {i} of many\nIt says {i * i} and nothing else."
    want = [(i, url, own(i)) for i, url, *_ in table[:200]] + [
        (900, None, whole(1)), (901, table[201][1], whole(2)), (902, table[202][1], ""), (None, table[203][1], own(50)), (7, table[7][1], own(7))]
    assert got == sorted(want, key=repr)
    assert pages.main_texts(df.limit(0)).count() == 0
