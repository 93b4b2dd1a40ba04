"""Test the de-identified release against a reference that suppresses attributes level by level. All secrets are fake."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from termwatch import DEFAULTS, cli
from termwatch.analytics import release
from termwatch.errors import PrivacyError
from termwatch.jobs.exports import deidentified_release
from termwatch.operators import anonymity
from termwatch.plain_sql import build_sql
from termwatch.sources import tables
from termwatch.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql,
    make_student,
    write_delivery,
)


def reference_release(delivery, secret):
    remaining_rows = run_sql(
        delivery,
        f"""SELECT student_id, {", ".join(release.QUASI_IDENTIFIERS)}, dropped_out, engagement_segment, f.risk_score >= 0.62
        FROM ({build_sql("student_features")}) f JOIN ({build_sql("student_segments")}) USING (student_id)""",
    ).fetchall()
    for num_suppressed in range(7):
        groups = defaultdict(list)
        for row in remaining_rows:
            groups[(None,) * num_suppressed + row[1 + num_suppressed : 7]].append(row)
        remaining_rows = [
            row for group in groups.values() if len(group) < 25 for row in group
        ]
        for group_key, group in groups.items():
            for row in group if len(group) >= 25 else []:
                yield sha256(
                    f"{secret}:{row[0]}".encode()
                ).hexdigest(), num_suppressed, *group_key, len(group), *row[7:]


def test_release_matches_reference_implementation(spark, medium):
    assert_same_rows(
        deidentified_release(spark, medium), reference_release(medium, "term-2025")
    )


def test_cli_reads_secret_from_file_and_reports_withheld_count(
    spark, awkward, tmp_path
):
    (tmp_path / "secret").write_text("für-später\n", encoding="utf-8")
    path_args = ["--input", str(awkward), "--output", str(tmp_path / "out")]
    assert (
        cli.main(
            [
                "deidentified_release",
                *path_args,
                "--secret",
                str(tmp_path / "secret"),
                "--show",
                "0",
            ]
        )
        == 0
    )
    store = TableStore(spark, tmp_path / "out")
    expected = list(reference_release(awkward, "für-später"))
    assert_same_rows(store.read(tables.RELEASE), expected)
    report = store.read(tables.RELEASE_REPORT).first()
    assert (report.learners, report.released) == (
        334,
        len(expected),
    ) and report.withheld == 334 - len(expected) < 25
    assert report.grade_hidden == sum(row[1] >= 3 for row in expected)
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        tables.RELEASE,
        tables.RELEASE_REPORT,
    ]


def test_failed_privacy_check_preserves_previous_release(spark, tmp_path, monkeypatch):
    delivery = write_delivery(
        tmp_path / "in",
        students=[make_student(str(i), grade=6 + i // 3) for i in range(5)],
    )
    settings = DEFAULTS.updated({"release": {"min_group": 3}})
    original_hide = anonymity.hide_until_common
    assert (
        deidentified_release(spark, delivery, tmp_path / "out", settings).count() == 3
    )
    files_before = list_data_files(tmp_path / "out" / tables.RELEASE)

    monkeypatch.setattr(
        anonymity,
        "hide_until_common",
        lambda df, attributes, _: original_hide(df, attributes, 1),
    )
    with pytest.raises(PrivacyError, match="has 2 learners"):
        deidentified_release(spark, delivery, tmp_path / "out", settings)
    assert list_data_files(tmp_path / "out" / tables.RELEASE) == files_before
