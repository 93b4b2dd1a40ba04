"""Test the command-line interface and settings parsing."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from termwatch import DEFAULTS, cli
from termwatch.catalog import get_all_queries
from termwatch.errors import SettingsError
from termwatch.sources.store import TableStore


def test_default_term_settings():
    term = DEFAULTS.term
    assert (term.end, term.early_window, term.recent_window) == (
        date(2025, 10, 29),
        (1, 30),
        (61, 90),
    )
    assert term.review_days == [62, 69, 76, 83, 90]
    assert term.through(62).recent_window == (33, 62)


def test_cli_overrides_config_file_and_preserves_other_settings(tmp_path):
    config_path = tmp_path / "spring.toml"
    config_path.write_text(
        "[term]\nstart = 2026-01-12\ndays = 100\n\n[ranking.weights]\nrecency = 5\n"
    )
    settings = cli.read_settings(
        config_path, ["term.days=120", "ranges.minutes=[0, 240]"]
    )
    assert (settings.term.start, settings.term.days, settings.ranges.minutes) == (
        date(2026, 1, 12),
        120,
        (0, 240),
    )
    assert settings.ranking.weights == DEFAULTS.ranking.weights | {"recency": 5.0}
    assert settings.risk == DEFAULTS.risk and DEFAULTS.ranking.weights["recency"] == 15


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [
        ("term.length=60", "has no 'length'"),
        ("term.days=1.5", "must look like 90"),
        ("term.days=0", "at least 1"),
        ("ranges.minutes=[1]", "must look like"),
        ("term=3", "must look like"),
        ("ranking.weights.recncy=5", "has no 'recncy'"),
        ("term.days", "valid TOML"),
    ],
)
def test_invalid_settings_are_rejected(assignment, complaint):
    with pytest.raises(SettingsError, match=complaint):
        cli.read_settings(None, [assignment])


def test_list_prints_every_command_with_its_description(capsys):
    assert cli.main(["list"]) == 0
    output = capsys.readouterr().out
    for name, query in get_all_queries().items():
        assert name in output and inspect.getdoc(query).splitlines()[0] in output


def test_report_is_printed_or_written_to_output(spark, small, tmp_path, capsys):
    command = ["accuracy_vs_attempts", "--input", str(small), "--set", "sample.size=7"]
    assert cli.main(command) == 0
    assert capsys.readouterr().out.count("STU") == 7
    assert cli.main([*command, "--output", str(tmp_path)]) == 0
    assert TableStore(spark, tmp_path).read("accuracy_vs_attempts").count() == 7
    assert cli.main([*command, "--output", str(tmp_path), "--csv"]) == 0
    assert (
        spark.read.csv(str(tmp_path / "accuracy_vs_attempts.csv"), header=True).count()
        == 7
    )


def test_ad_hoc_sql_can_query_input_tables(spark, small, capsys):
    statement = "SELECT count(DISTINCT student_id) || ' learners' AS size FROM students"
    assert cli.main(["sql", "--input", str(small), "--statement", statement]) == 0
    assert "200 learners" in capsys.readouterr().out


def test_expected_errors_print_message_and_return_nonzero_exit_code(
    spark, small, tmp_path, capsys
):
    assert cli.main(["quality_gate", "--input", str(small), "--strict"]) == 1
    assert "student_count" in capsys.readouterr().err
    assert (
        cli.main(["term_refresh", "--stage", "segments", "--output", str(tmp_path)])
        == 1
    )
    assert "Run first: features" in capsys.readouterr().err
