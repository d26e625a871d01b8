"""Licence texts found by canonical digest.

A text is put into a canonical form: lower case, no copyright lines, no punctuation,
one spelling for words and titles that have several. Two texts with the same form have
the same digest, and a hash join with the digests of known licences finds those that
are a licence word for word. Each whole document is looked up, and each of its lines and
pairs of lines, so that a short notice inside other text is found as well.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

_GRANT_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_NO_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Whole licence texts. The short ones have no title or copyright line, the long ones are files.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": f"""{_GRANT_ISC}, provided that the above copyright notice and this permission notice appear in all copies.
{_NO_WARRANTY_ISC}""",
    "0BSD": f"{_GRANT_ISC}.\n{_NO_WARRANTY_ISC}",
}

#: Titles by which notices name a licence.
TITLES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License, Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License, version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, version 3, 29 June 2007"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License, version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3",
                 "GNU Affero General Public License, version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "CC BY 4.0 International", "CC BY 4.0 International Public License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC BY-SA 4.0 International", "CC BY-SA 4.0 International Public License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC BY-NC 4.0 International", "CC BY-NC 4.0 International Public License"],
}
TEXTS |= {name: files("eventlake.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
          for name in TITLES if name not in TEXTS}
NOTICES = ["{}", "Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}",
           "This software is licensed under {}"]

#: Patterns with one meaning and what the canonical form has for them, applied in this order.
EQUIVALENT = [
    (r"(?m)^[ \t*#/]*(copyright[^\n]{0,9}[0-9]{4}|copyright [\[{<]|copyright \(c\)|\(c\)|©|all rights reserved\.?\s*$).*$", " "),
    (r"licence", "license"),
    (r"\(the\s+[\"“”'`]+license[\"“”'`]+\)", " "),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\b(version|v) ?(?=[0-9])", ""),
    (r"\b(the|terms of|or otherwise known as) ", ""),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bcc by sharealike\b", "cc by sa"),
    (r"\bcc by noncommercial\b", "cc by nc"),
    (r" 0\b", ""),
    (r"\bhttps ", "http "),
    # Holders' names in the BSD licences, and the addresses that the GNU licences have had.
    (r"\bneither name of .{1,100}? nor names of its contributors\b", "neither name of holder nor names of its contributors"),
    (r"\bsoftware is provided by .{1,100}? as is\b", "software is provided by holder as is"),
    (r"\bin no event shall .{1,100}? be liable\b", "in no event shall holder be liable"),
    (r"\b(51 franklin|59 temple) [a-z0-9 ]{1,30}boston ma [0-9]{5} [0-9]{4}( usa)?\b", ""),
]
#: Every known text and notice has one of these, so lines without any need no digest.
MARKS = r"(?i)licen[cs]e|permi|creative|cc"


def canonical(text: Column) -> Column:
    """The text's canonical form; empty for a null text or one without words."""
    form = F.lower(F.coalesce(text, F.lit("")))
    for pattern, instead in EQUIVALENT:
        form = F.regexp_replace(form, pattern, instead)
    return F.trim(F.regexp_replace(form, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _versions(name: str) -> list[str]:
    """A licence as its users write it: with or without title, clause numbers and what is not part of its terms."""
    text = TEXTS[name]
    found = [text, re.sub(r"(?m)^[0-9]\. ", "", text)] if name.startswith("BSD") else [text]
    if "END OF TERMS AND CONDITIONS" in text:
        terms = text[:text.index("END OF TERMS AND CONDITIONS")]
        found += [terms, terms + "END OF TERMS AND CONDITIONS"]
    if name.startswith("CC-"):
        terms = re.search(r"(?ms)^Creative Commons \S+ 4.0 International Public License$.*?(?=^=====)", text)[0]
        found += [terms, text[text.index(terms):]]
    return found + [f"{title}\n{version}" for title in TITLES[name] for version in found]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of every known text and notice, each digest once."""
    rows = [(name, text) for name in TEXTS for text in _versions(name)]
    rows += [(name, notice.format(title)) for name, titles in TITLES.items() for title in titles for notice in NOTICES]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))


def scanned(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, canonical ``digest``, ``license`` and ``notices``.

    ``license`` is the known licence that the whole text is, else null; ``notices`` names
    those that single lines are, or two lines that follow each other but for blank ones, in
    order, and is empty if none is. ``known`` is a list kept by hand, small enough to send to
    every task. Repeated rows are all kept.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), r"\R"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    after = F.slice(lines, F.lit(2), F.size(lines))
    pairs = F.zip_with(lines, after, lambda a, b: F.concat_ws("\n", a, b))
    line = F.explode(F.array_distinct(F.filter(F.concat(lines, pairs), lambda x: x.rlike(MARKS))))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    lines = rows.select("row", line.alias("line")).select("row", digest(F.col("line")).alias("digest"))
    notices = (lines.join(F.broadcast(known), "digest").groupBy("row")
               .agg(F.sort_array(F.collect_set("license")).alias("notices")))
    whole = rows.select("row", "doc_id", digest(F.col("text")).alias("digest")).join(F.broadcast(known), "digest", "left")
    return whole.join(notices, "row", "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Known licences that documents are, or that their lines name."""
    return scanned(read_table(spark, base, "documents"), known_licenses(spark))
