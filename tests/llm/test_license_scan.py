"""Licence texts are found in any spelling, other texts are left alone."""

from pathlib import Path

from starmart.llm import license_scan
from starmart.llm.license_scan import KNOWN, known_licenses, scan_licenses

SCHEMA = "doc_id long, text string, license string, lines int"


def test_finds_texts_and_notices(spark):
    mit, isc = KNOWN[0][1], KNOWN[1][1]
    rows = [(1, mit, "x", 1), (2, mit.upper().replace(",", " ,").replace("\n", "\n\nCopyright (c) 2020 A. Person\n", 1), "x", 1),
            (3, isc.replace("License", "Licence"), None, None), (4, mit + " and more", "x", 1), (5, None, None, None), (6, "", "x", 1),
            (7, "Some prose.\n* RELEASED under the MIT licence *\nLicensed under CC BY-NC 4.0", "x", 1),
            (8, "It was released under the MIT License.", "x", 1), (None, "...", "x", 1), (1, mit, "x", 1),
            (9, "word " * 50000, "x", 1)]
    out = scan_licenses(spark.createDataFrame(rows, SCHEMA), known_licenses(spark)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.license for r in out if r.license} == {1: "MIT", 2: "MIT", 3: "ISC"}
    assert {r.doc_id: r.notices for r in out if r.notices} == {7: ["CC-BY-NC-4.0", "MIT"]}


def test_whole_texts_in_their_usual_forms(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    whole = {f.stem: f.read_text(encoding="utf-8") for f in folder.iterdir()}
    body = KNOWN[0][1].split("\n", 1)[1]
    bsd = next(text for name, text in KNOWN if name == "BSD-3-Clause").split("\n", 1)[1]
    # Made-up copyright lines.
    rows = [*whole.items(), ("Apache-2.0", whole["Apache-2.0"].split("APPENDIX")[0]), ("MIT", body),
            ("MIT", "The MIT License (MIT)\n\nCopyright (c) Example Corporation.\n\n" + body),
            ("BSD-3-Clause", "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n" + bsd),
            (None, whole["Apache-2.0"].replace("(c) You must retain", "(c) You need not retain"))]
    docs = spark.createDataFrame([(i, text, None, 1) for i, (_, text) in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r.license for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(rows)}


def test_padded_notice(spark):
    docs = spark.createDataFrame([(1, "Released under" + " " * 200_000 + "the MIT License.", None, 1)], SCHEMA)
    assert scan_licenses(docs, known_licenses(spark)).first().notices == ["MIT"]


def test_usual_notices(spark):
    lines = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
             "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details": "MIT",
             "This project is licensed under the MIT License.": "MIT",
             "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
             ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "We asked whether it was released under the MIT License.": None}
    docs = spark.createDataFrame([(i, f"import os\n{line}\n", None, 1) for i, line in enumerate(lines)], SCHEMA)
    found = {r.doc_id: r.notices for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert found == {i: [name] if name else [] for i, name in enumerate(lines.values())}


def test_equal_spellings_in_a_row(spark):
    text = spark.createDataFrame([("Licence licence, LICENCE; sub-license",)], "text string")
    assert text.select(license_scan.canonical(text.text)).first()[0] == "license license license sublicense"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1)], SCHEMA)
    assert scan_licenses(docs.limit(0), known_licenses(spark)).count() == 0
    assert scan_licenses(docs, known_licenses(spark).limit(0)).first().license is None
