from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from termwatch.llm import queries
from termwatch.llm.lines import drop_common_lines, list_common_lines
from tests.llm.corpora import (
    assert_other_columns_preserved,
    assert_report_matches,
    make_documents_df,
    generate_text,
)
from tests.support import index_by, get_physical_plan

# A synthetic line of exactly 40 characters.
COPYRIGHT_NOTICE = "All rights reserved by their true owners"


def assert_matches_reference_counts(
    result_df, rows, min_documents=5, min_chars=40, keep_once=True
):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id, text or ""))
    keeper_id_by_line = {
        line: (
            max((doc_id for doc_id, _ in docs if doc_id is not None), default=None)
            if keep_once
            else "nobody"
        )
        for line, docs in docs_by_line.items()
        if len(line) >= min_chars and len(docs) >= min_documents
    }
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            keeper_id_by_line.get(normalize_line(line), doc_id) == doc_id
            for line in lines
        ]
        cleaned_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        expected[
            doc_id,
            cleaned_text,
            len(lines),
            tuple(i for i, keep in enumerate(keep_mask) if not keep),
        ] += 1
    actual = result_df.select("doc_id", "text", "n_lines", "dropped_lines").collect()
    assert Counter((*row[:3], tuple(row.dropped_lines)) for row in actual) == expected


def test_thresholds_are_inclusive_and_largest_id_keeps_all_occurrences(spark):
    short_line = COPYRIGHT_NOTICE[1:]
    rare_line = COPYRIGHT_NOTICE + "!"
    rows = [
        (
            doc_id,
            f"own {doc_id}\n{COPYRIGHT_NOTICE}\n{short_line}\n{rare_line}\n{rare_line}\n{COPYRIGHT_NOTICE}",
        )
        for doc_id in (3, 9, 1, 4)
    ]
    rows_by_id = index_by(
        "doc_id",
        drop_common_lines(
            make_documents_df(spark, [*rows, (2, f"{COPYRIGHT_NOTICE}\n{short_line}")])
        ),
    )
    assert rows_by_id[3].text == f"own 3\n{short_line}\n{rare_line}\n{rare_line}"
    assert (rows_by_id[3].n_lines, rows_by_id[3].dropped_lines) == (6, [1, 5])
    assert (rows_by_id[9].text, rows_by_id[9].dropped_lines) == (rows[1][1], [])
    assert rows_by_id[2].text == short_line


def test_ignores_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    line = f"é{COPYRIGHT_NOTICE}𝒜"
    equivalent_lines = [
        line,
        f"é{COPYRIGHT_NOTICE.upper()}𝒜",
        f" \t{line}\r",
        f"\x0b{line}\x0c",
        f"é{COPYRIGHT_NOTICE.lower()}𝒜  ",
    ]
    distinct_lines = [
        f"É{COPYRIGHT_NOTICE}𝒜",
        f"\xa0{line}",
        line.replace(" ", "  "),
        f"\x1c{line}",
    ]
    short_lines = ["   " + "𝒜" * 39] * 5
    rows = list(enumerate([*distinct_lines, *short_lines, *equivalent_lines]))
    result_df = drop_common_lines(make_documents_df(spark, rows))
    assert sorted(row.doc_id for row in result_df.filter("text = ''").collect()) == [
        9,
        10,
        11,
        12,
    ]
    assert_matches_reference_counts(result_df, rows)


@pytest.mark.parametrize(
    "options", [{}, {"min_documents": 2, "min_chars": 0, "keep_once": False}]
)
def test_matches_reference_with_skewed_line_frequencies(
    spark, random, scattered, options
):
    line_pool = (
        [generate_text(random, random.randint(3, 12)) for _ in range(300)]
        + [COPYRIGHT_NOTICE] * 150
        + ["", " "] * 20
    )
    rows = [
        (doc_id, "\n".join(random.choices(line_pool, k=random.randrange(8))))
        for doc_id in range(600)
    ] + [(600, None)]
    assert_matches_reference_counts(
        drop_common_lines(make_documents_df(spark, rows), **options), rows, **options
    )


def test_handles_edge_case_rows(spark):
    repeated_line, null_id_line, tied_id_line = (
        f"{COPYRIGHT_NOTICE} {word}" for word in ("again", "somewhere", "equally")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        *[(4, f"{repeated_line}\n{COPYRIGHT_NOTICE}")] * 6,
    ]
    rows += [(None, f"{COPYRIGHT_NOTICE}\n{null_id_line}\n{i}") for i in range(5)]
    rows += [
        (doc_id, f"{tied_id_line}\n{i}") for i, doc_id in enumerate([5, 6, 7, 8, 8])
    ]
    result_df = drop_common_lines(make_documents_df(spark, rows))
    assert_matches_reference_counts(result_df, rows)
    assert_other_columns_preserved(result_df, "n_lines", "dropped_lines")


def test_handles_document_with_many_lines(spark):
    rows = [(0, "\n".join(f"{COPYRIGHT_NOTICE}\nline {i}" for i in range(150_000)))]
    rows += [(doc_id, COPYRIGHT_NOTICE) for doc_id in range(1, 5)]
    assert_matches_reference_counts(
        drop_common_lines(make_documents_df(spark, rows)), rows
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_common_lines(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, medium):
    report_df = queries.common_lines(spark, medium)
    assert_report_matches(report_df, queries.COMMON_LINES_SQL, medium, "documents")
    assert not report_df.filter("n_dropped > 0").isEmpty()
    assert "Python" not in get_physical_plan(report_df)


def test_lists_distinct_common_lines_with_counts(spark):
    accented_line = "É" + COPYRIGHT_NOTICE
    rows = [
        (1, f" {COPYRIGHT_NOTICE.upper()}\r\n{accented_line}\n{COPYRIGHT_NOTICE}")
    ] * 2 + [(7, f"short\n{COPYRIGHT_NOTICE}\nonly here: {COPYRIGHT_NOTICE}")]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (None, f"short\n{accented_line}\n{COPYRIGHT_NOTICE}"),
            (8, None),
            (9, ""),
        ],
    )
    common_lines_df = list_common_lines(
        docs_df.selectExpr("*", "1 AS key", "2 AS wanted", "3 AS line"), min_documents=2
    )
    assert common_lines_df.columns == ["line", "documents", "occurrences", "keeper_id"]
    assert sorted(map(tuple, common_lines_df.collect())) == [
        (COPYRIGHT_NOTICE.lower(), 3, 6, 7),
        ("É" + COPYRIGHT_NOTICE.lower(), 2, 3, 1),
    ]
    assert list_common_lines(docs_df.limit(0)).collect() == []
