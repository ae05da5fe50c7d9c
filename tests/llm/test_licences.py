"""Test licence detection on reformatted and reworded texts. All copyright holders are fictitious."""

import textwrap
from pathlib import Path

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
)
from tillflow.llm import plans
from tillflow.llm.licence_texts import known_licence_texts
from tillflow.llm.licences import read_licences, scan_licences


def get_licence_text(licence: str) -> str:
    return next(text for name, text in known_licence_texts() if name == licence).strip()


def rewrap_text(text: str, width: int, prefix: str = "") -> str:
    paragraphs = [
        textwrap.fill(" ".join(paragraph.split()), width)
        for paragraph in text.split("\n\n")
    ]
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda _: True)


def test_identifies_all_known_licence_texts(spark):
    licences, texts = zip(*known_licence_texts())
    assert collect_by_doc_id(scan_licences(documents(spark, texts)), "licence") == dict(
        enumerate(licences)
    )


def test_matching_ignores_formatting_differences(spark):
    mit = get_licence_text("MIT")
    bsd = get_licence_text("BSD-3-Clause")
    variants = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright © 2031 Nobody & Sons\r\n\r\n{mit}": "MIT",
        mit.upper()
        .replace('"', "“")
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace(" AND ", " & "): "MIT",
        "/*\n * (c) 2031 Nobody\n" + rewrap_text(mit, 40, " * ") + "\n */": "MIT",
        "Copyright <year> <owner>\nAll rights reserved.\n"
        + bsd.replace("HOLDER ", "OWNER "): "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "- "): "BSD-3-Clause",
    } | {rewrap_text(bsd, width, "# "): "BSD-3-Clause" for width in range(20, 90, 3)}
    assert collect_by_doc_id(
        scan_licences(documents(spark, variants)), "licence"
    ) == dict(enumerate(variants.values()))


def test_modified_licence_wording_does_not_match(spark):
    mit = get_licence_text("MIT")
    texts = [
        mit.replace("free of charge", "for a fee"),
        "Not licensed under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        scan_licences(documents(spark, [*texts, f"{mit}\n\nNot for military use."])),
        "licence",
        "notices",
    )
    assert actual == dict(enumerate([(None, [])] * len(texts) + [(None, ["MIT"])]))


def test_detects_headers_and_notices_anywhere_in_long_text(spark):
    header = rewrap_text(get_licence_text("GPL-3.0-or-later"), 60, "// ")
    text = f"{generate_text(1, 50_000)}\n\n{header}\n//\n{generate_text(2, 50)}\n  # SPDX-License-Identifier: ISC"
    actual = collect_by_doc_id(
        scan_licences(documents(spark, [text])), "licence", "notices"
    )
    assert actual == {0: (None, ["GPL-3.0-or-later", "ISC"])}


def test_custom_licence_directory_replaces_defaults(spark, tmp_path):
    Path(tmp_path, "House-1.0.txt").write_text(
        "Copyright 2031 Nobody\nUse it at\nhome only.\n"
    )
    docs = documents(spark, ["USE IT AT HOME ONLY", get_licence_text("MIT")])
    assert collect_by_doc_id(
        scan_licences(docs, read_licences(spark, str(tmp_path))), "licence"
    ) == {0: "House-1.0", 1: None}


def test_sample_corpus_notices_match_exact_line_search(spark, small_tables):
    licence_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: ",".join(
            licence
            for line, licence in licence_by_line.items()
            if line in text.split("\n")
        )
        for doc_id, text in load_texts(small_tables).items()
    }
    assert (
        collect_by_doc_id(plans.licence_report(spark, small_tables), "notices")
        == expected
    )
    assert set(licence_by_line.values()) <= set(expected.values())
