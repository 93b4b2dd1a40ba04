"""All copyright holders in these tests are fictional."""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest

from termwatch.llm import licenses, queries
from termwatch.llm.known_licenses import known_digests, known_licenses
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_stored_rows,
    make_df,
)
from tests.support import assert_same_rows, get_physical_plan

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def wording(spark) -> dict[str, str]:
    """Return the longest untitled text of each license, keyed by license ID."""
    rows = sorted(known_licenses(spark).collect(), key=lambda row: len(row.text))
    return {
        row.license_id: row.text.strip() for row in rows if row.text.startswith("\n")
    }


def collect_license_results(spark, texts) -> list[tuple]:
    result_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    return [
        tuple(row)
        for row in result_df.select("licenses", "category", "is_license_text").collect()
    ]


def test_full_license_text_matches_regardless_of_formatting(spark, wording):
    mit, bsd = wording["MIT"], wording["BSD-3-Clause"]
    variants = [
        f"The MIT Licence (MIT)\n\nCopyright (c) 2031 Nobody & Co.\n\n{mit.replace('sublicense', 'sub-licence')}",
        "/* © Nobody\r\n"
        + "".join(f" * {line}\r\n" for line in textwrap.wrap(mit.upper(), 22))
        + " */",
        "Copyright [year] [name]. All rights reserved.\n"
        + mit.replace('"', "”").replace(" and ", " & "),
        "Copyright 2030, Nobody\nAll rights reserved.\n\n"
        + bsd.replace("2. ", "* ").replace("HOLDER", "OWNER"),
    ]
    assert collect_license_results(spark, variants) == [
        (["MIT"], "permissive", True)
    ] * 3 + [(["BSD-3-Clause"], "permissive", True)]


def test_strips_copyright_lines_without_year_but_keeps_wrapped_license_lines(
    spark, wording
):
    copyright_lines = [
        "Copyright Jo Doe and contributors",
        "Copyright: The Andes Authors",
        "# COPYRIGHT Ørn Lawson",
    ]
    texts = [
        f"{copyright_line}\n\n{wording['MIT']}" for copyright_line in copyright_lines
    ]
    texts.append(re.sub(" (?=copyright)", "\n", wording["MIT"], flags=re.IGNORECASE))
    assert collect_license_results(spark, texts) == [(["MIT"], "permissive", True)] * 4


def test_report_matches_brute_force_line_comparison(spark, medium):
    def normalize_line(line: str) -> str:
        return re.sub(r"[\W_]", "", line.lower().replace("licenc", "licens"))

    known_texts = [
        (normalize_line(row.text), row.license_id)
        for row in known_licenses(spark).collect()
    ]
    expected = []
    for doc_id, text in read_stored_rows(medium, "documents", "doc_id", "text"):
        copyright_pattern = r"(?im)^(copyright|©).*?(?=(licensed|released) under|all rights reserved\W*\Z|$)"
        lines = set(
            map(normalize_line, re.sub(copyright_pattern, "", text or "").split("\n"))
        )
        expected.append(
            (
                doc_id,
                ",".join(
                    sorted(
                        {
                            license_id
                            for license_text, license_id in known_texts
                            if license_text in lines
                        }
                    )
                ),
            )
        )
    assert any(license_ids for _, license_ids in expected)
    assert_same_rows(
        queries.document_licenses(spark, medium).select("doc_id", "licenses"), expected
    )


def test_modified_text_or_license_mention_does_not_match(spark, wording):
    texts = [
        wording["MIT"].replace("free of charge", "for a fee"),
        "It is not released under the MIT License.",
    ]
    assert collect_license_results(spark, texts) == [([], None, False)] * 2


def test_detects_notices_and_headers_inside_documents(spark, wording, random):
    texts = [
        f"{generate_text(random, 100_000)}\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        f"A tool.\n\n{textwrap.indent(wording['GPL-3.0'], '# ')}\n#\n{generate_text(random, 30)}",
        "// SPDX-License-Identifier: MPL-2.0\nint main() {}",
        "Notes\nCopyright 2030 Nobody Inc. Licensed under the Apache License, Version 2.0.",
        "Notes\n© 2030 Nobody Inc. All rights reserved.\n",
    ]
    assert collect_license_results(spark, texts) == [
        (["CC-BY-NC-4.0", "MIT"], "restricted", False),
        (["GPL-3.0"], "copyleft", False),
        (["MPL-2.0"], "copyleft", False),
        (["Apache-2.0"], "permissive", False),
        (["LicenseRef-All-Rights-Reserved"], "proprietary", False),
    ]


def test_each_known_text_matches_only_its_own_license(spark):
    known_rows = known_licenses(spark).collect()
    assert collect_license_results(spark, [row.text for row in known_rows]) == [
        ([row.license_id], row.category, True) for row in known_rows
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_handles_edge_case_rows_with_custom_catalog(
    spark, scattered, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_limit)
    entries = [
        ("A", "permissive", "Use it."),
        ("B", "copyleft", "use it"),
        ("C", None, None),
        ("D", None, "..."),
    ]
    catalog_df = make_df(
        spark, "license_id string, category string, text string", entries * 2
    )
    docs_df = make_documents_df(
        spark, [(1, "USE IT"), (1, "USE IT"), (None, None), (None, "?"), (2, "")]
    )
    result_df = licenses.scan_licenses(docs_df, catalog_df)
    expected = [(1, ["A", "B"], "copyleft"), (None, [], None)] * 2 + [(2, [], None)]
    assert_same_rows(result_df.select("doc_id", "licenses", "category"), expected)
    plan = get_physical_plan(
        licenses.match_text_units(docs_df, catalog_df)
    ) + get_physical_plan(result_df)
    assert ("BroadcastHashJoin" in plan) == (broadcast_limit > 0)
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts of a Debian system",
)
def test_long_licenses_are_matched_by_digest(spark):
    license_ids = sorted({row.license_id for row in known_digests(spark).collect()})
    texts = [
        (
            SYSTEM_LICENSES_DIR
            / (license_id.removesuffix(".0") if "GPL" in license_id else license_id)
        ).read_text()
        for license_id in license_ids
    ]
    apache = texts[license_ids.index("Apache-2.0")]
    filled_in = (
        apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody")
        .replace("http:", "https:")
        .upper()
    )
    altered = apache.replace("perpetual", "temporary")
    *results, altered_result = collect_license_results(
        spark, [*texts, filled_in, apache.partition("APPENDIX")[0], altered]
    )
    for license_id, (matched_ids, _, is_license_text) in zip(
        [*license_ids, "Apache-2.0", "Apache-2.0"], results, strict=True
    ):
        assert is_license_text and license_id in matched_ids
    assert not altered_result[2]


def test_rows_with_same_id_and_digest_are_matched_independently(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "It was never\nlicensed under MIT"),
            (1, "It was never licensed under MIT"),
        ],
    )
    rows = licenses.scan_licenses(docs_df).collect()
    assert sorted(row.licenses for row in rows) == [[], ["MIT"]]
    assert rows[0].digest == rows[1].digest


def test_empty_table_returns_no_rows(spark):
    assert collect_license_results(spark, []) == []
