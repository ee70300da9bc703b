"""Recognise licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, white space, copyright lines or
equivalent spellings have the same canonical form. Whole documents and whole
lines are reduced to it, and the digests are joined with those of known
texts. All steps are SQL expressions.

Whole texts are known of MIT, ISC, 0BSD, BSD-2-Clause, BSD-3-Clause and the
licences in the folder ``licenses``, one file each. A BSD text that names its
owner in the conditions or the disclaimer is not recognised.
"""

from __future__ import annotations

from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

#: Spellings that licences treat as the same word.
SAME_WORDS = {"licence": "license", "licenced": "licensed", "licences": "licenses", "acknowledgement": "acknowledgment",
              "favour": "favor", "organisation": "organization", "merchantibility": "merchantability",
              "noninfringement": "non infringement", "sublicence": "sublicense", "sub license": "sublicense", "https": "http"}
_PERMISSION = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
               "is hereby granted")
_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Public licence texts by SPDX identifier.
KNOWN = [
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", "ISC License\n" + _PERMISSION + """, provided that the above copyright notice and this permission notice
appear in all copies.""" + _DISCLAIMER),
    ("0BSD", "BSD Zero Clause License\n" + _PERMISSION + "." + _DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD + _NO_ENDORSEMENT + _BSD_DISCLAIMER),
]

#: Lines that may stand in place of a text's first line; it may also be missing.
HEADINGS = {
    "MIT": ["", "MIT", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["", "ISC", "The ISC License", "The ISC License (ISC)", "ISC License (ISC)"],
    "0BSD": ["", "Zero-Clause BSD", "BSD Zero-Clause License (0BSD)", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["", "The BSD 2-Clause License", "BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["", "The BSD 3-Clause License", "BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
}
#: How notices name a licence.
NAMES = {
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT"],
    "ISC": ["the ISC License"],
    "0BSD": ["the BSD Zero Clause License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")',
                   "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3", "GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: A notice is a subject, a verb, a name and an ending.
SUBJECTS = ["", "This project is", "This work is", "This software is", "This program is", "This library is",
            "This repository is", "This document is", "This code is"]
VERBS = ["licensed under", "released under", "distributed under", "available under", "published under"]
ENDINGS = ["", "see LICENSE", "see LICENSE for details", "see LICENSE for more information", "see the LICENSE file",
           "see the LICENSE file for details", "see the LICENSE.md file for details",
           "see the [LICENSE](LICENSE) file for details", "see the [LICENSE](LICENSE.md) file for details",
           "see the [LICENSE.md](LICENSE.md) file for details"]
#: Appendices on how to apply a licence follow this line and are often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Known texts up to this number, about 10 MB of digests, are sent to every task.
MAX_BROADCAST = 100_000


def canonical(text: Column) -> Column:
    """The text's words in lower case, without copyright lines."""
    # Without a year, "(c)" alone may be an item of a list and "copyright" the middle of a sentence.
    text = F.regexp_replace(
        F.lower(text), r"(?m)^[^\p{L}\n]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}|copyright[^\p{L}\n]*(?:\(c\)|©)|©)[^\n]*$"
        r"|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))
    # With two blanks between words, a replaced word leaves the next one its own.
    text = F.concat(F.lit(" "), F.replace(text, F.lit(" "), F.lit("  ")), F.lit(" "))
    for spelling, usual in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {usual.replace(' ', '  ')} "))
    return F.trim(F.replace(text, F.lit("  "), F.lit(" ")))


def notices() -> list[tuple[str, str]]:
    """Lines that place a work under a licence: sentences, and SPDX identifiers as
    they stand in source files."""
    lines = [(name, f"{subject} {verb} {called} {ending}") for name, called_so in NAMES.items()
             for subject, verb, called, ending in product(SUBJECTS, VERBS, called_so, ENDINGS)]
    for name in NAMES:
        forms = [name, f"{name}-only", f"{name}-or-later", f"{name}+"] if "GPL" in name else [name]
        lines += [(name, f"SPDX-License-Identifier: {form}") for form in forms]
    return lines


def known_licenses(spark: SparkSession) -> DataFrame:
    """``KNOWN`` under all headings, the texts of the folder ``licenses`` with and
    without appendix, and the ``notices``."""
    rows = KNOWN + notices()
    for name, text in KNOWN:
        rows += [(name, heading + "\n" + text.split("\n", 1)[1]) for heading in HEADINGS[name]]
    for file in (resources.files("starmart.llm") / "licenses").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        rows += [(name, text), (name, terms), (name, terms + end)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: the id, ``text_digest`` (SHA-256 of the
    canonical text), ``license`` (the known text that the whole document is, or
    null) and ``notices`` (sorted licences that whole lines are, often none).

    ``known`` has ``license`` and ``text``; of equal texts the smallest licence
    counts. Null, empty and wordless texts match nothing. Repeated rows are
    judged each, null ids stay, other columns are ignored.
    """
    digests = known.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
    longest = digests.agg(F.max(F.char_length("form"))).first()[0] or 0
    digests = digests.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Only lines whose words are no longer than the longest known text are worth a digest.
    lines = F.filter(F.transform(F.split(text, "\n"), canonical), lambda form: F.char_length(form).between(1, longest))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.sha2(canonical(text), 256).alias("text_digest"),
        F.array_distinct(F.transform(lines, lambda form: F.unhex(F.sha2(form, 256)))).alias("lines")),
        "text-digests")
    if digests.count() <= MAX_BROADCAST:
        digests = F.broadcast(digests)
    notices = rows.select("row", F.explode("lines").alias("line")).join(
        digests, F.col("line") == F.unhex("digest")).groupBy("row").agg(
        F.array_sort(F.collect_set("license")).alias("notices"))
    return rows.join(digests, F.col("text_digest") == F.col("digest"), "left").join(
        materialize(notices, "license-notices"), "row", "left").select(
        F.col("id").alias(id_col), "text_digest", "license",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
