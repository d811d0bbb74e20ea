"""Recognise texts that are known licence texts by a digest of their canonical form.

The canonical form drops who holds the copyright, case, punctuation and spacing
and settles equivalent spellings.  Two texts with the same words then have the
same digest, so recognising is a hash join.  Each text is looked up as a
whole and line by line, since pages often carry a notice as one line.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Full licence texts, one a file; the name up to ``.txt`` or a variant's name is the identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Where the terms end and advice on using the licence begins; many copies stop here.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Headings that copies of a text without one of its own carry.
HEADINGS = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
}

#: Licence identifiers with the short texts and one-line notices that stand for them.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]

#: Spellings that count as one, after lower-casing: pattern and replacement.
SPELLINGS = [
    (r"\blicen[cs](e|ed|es|ing)\b", "licens$1"),
    (r"\bsub-?licen[cs]e", "sublicense"),
    (r"\b(?:version|ver\.?|v\.?)\s*(?=\d)", "version "),
    (r"\bcreative commons\b", "cc"),
    (r"\bnon-?infringement\b", "noninfringement"),
    (r"\b(cc|by|nc|sa|nd)-", "$1 "),
]
_SPELLED = r"licen|ver|v\.|v\d|creative|non-|cc|by-|nc-"
#: Who holds the rights and since when, up to the end of the line or to what else it says.
COPYRIGHT = (r"(?m)^\W*(?:copyright\b(?! notice| holder)|\(c\)\s|©).*?(?:$|(?=\ball rights reserved\b"
             r"|\b(?:this \w+ is )?(?:licen[cs]ed|released) under\b|\bpermission is hereby\b|\bpermission to use\b"
             r"|\bredistribution and use\b))")


def canonical(text: Column) -> Column:
    """The words that make up a licence text, in a form that equal licences share."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.when(text.rlike("copyright|©|\\(c\\)"), F.regexp_replace(text, COPYRIGHT, " ")).otherwise(text)
    spelled = text
    for pattern, replacement in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, replacement)
    text = F.when(text.rlike(_SPELLED), spelled).otherwise(text)
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    # Beside a licence the phrase adds nothing; alone it is a notice.
    reserved = "all rights reserved"
    return F.when(text.contains(reserved) & (text != reserved),
                  F.trim(F.regexp_replace(text, rf"(?:^| ){reserved}(?= |$)", ""))).otherwise(text)


def full_texts() -> list[tuple[str, str]]:
    """(identifier, text) of each text in ``TEXTS``, whole, without its appendix and with its headings."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        name, text = path.stem.removesuffix(".regents"), path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(TERMS_END)
        found += [(name, text), (name, terms), (name, terms + end)]
        found += [(name, f"{heading}\n\n{text}") for heading in HEADINGS.get(name, [])]
    return found


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(``digest``, ``license_id``) of known licence texts, by default ``KNOWN`` and the full texts."""
    rows = spark.createDataFrame(KNOWN + full_texts() if known is None else known, "license_id string, text string")
    return rows.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license_id").groupBy("digest").agg(
        F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(``doc_id``, ``license_id``, ``notices``, ``n_notice_lines``) for each row of ``docs``.

    ``license_id`` is the licence whose text the whole document is, else NULL.
    ``notices`` are the licences that single lines of it state, in order, and
    ``n_notice_lines`` counts those lines.  NULL and empty texts have neither;
    repeated rows each give a row.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), F.coalesce("text", F.lit("")).alias("text"))
    # The whole text has position 0 and its lines follow; one row per document is always left.
    units = rows.select("doc_id", "_row", F.posexplode(F.concat(F.array("text"), F.split("text", r"\R"))).alias("at", "unit"))
    units = units.where("at = 0 or trim(unit) != ''")
    digests = units.select("doc_id", "_row", "at", F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    found = digests.join(stored(known, "known_licenses"), "digest", "left").where("at = 0 or license_id is not null")
    whole, line = F.when(F.col("at") == 0, F.col("license_id")), F.when(F.col("at") > 0, F.col("license_id"))
    return found.groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"), F.max(whole).alias("license_id"),
        F.sort_array(F.collect_set(line)).alias("notices"), F.count(line).alias("n_notice_lines")).drop("_row")
