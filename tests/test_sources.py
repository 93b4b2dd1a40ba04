"""Test CSV delivery and upload ingestion, and table storage."""

from __future__ import annotations

import csv
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, format_string, lit

from termwatch.analytics.cleaning import clean_events
from termwatch.errors import HeaderError, InvalidDateError, OutputError, SettingsError
from termwatch.jobs import loads
from termwatch.plans.program import Program
from termwatch.sources import schemas, scratch, uploads
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import SUCCESS_MARKER, Location
from termwatch.sources.store import TableStore
from termwatch.sources.versioned import VersionedTable
from termwatch.streaming.sessions import stream_clean_events
from tests.support import (
    assert_same_rows,
    index_by,
    list_data_files,
    get_physical_plan,
    spark_conf,
    make_upload_lines,
    write_delivery,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "3k",
    "spark.sql.files.openCostInBytes": "0",
}


def write_lines(
    path: Path, dataset: schemas.Dataset, lines: list[str], line_end: str = "\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        line_end.join(["﻿" + ",".join(dataset.columns), *lines, ""]).encode()
    )


def test_csv_and_parquet_deliveries_produce_same_clean_tables(spark, small, tmp_path):
    for dataset in schemas.DATASETS:
        rows = pq.read_table(small / f"{dataset.name}.parquet").to_pylist()
        with open(
            tmp_path / f"{dataset.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, list(dataset.columns), extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(sorted(rows, key=lambda row: row.get("record_no", 0)))
    from_csv = Program(spark, tmp_path)
    from_parquet = Program(spark, small)
    assert [df.dtypes for df in from_csv.raw.tables] == [
        df.dtypes for df in from_parquet.raw.tables
    ]
    for actual_df, expected_df in zip(from_csv.clean_tables, from_parquet.clean_tables):
        # CSV can't distinguish empty strings from nulls, and record_no is regenerated on read.
        assert_same_rows(
            actual_df.drop("record_no"), expected_df.drop("record_no").replace("", None)
        )


def test_csv_records_are_numbered_in_file_order_across_splits_and_files(
    spark, tmp_path
):
    for part, record_numbers in enumerate([range(1, 701), range(701, 1001)]):
        write_lines(
            tmp_path / "students.csv" / f"{part}.csv",
            schemas.STUDENTS,
            [str(i) + "," * 12 for i in record_numbers],
        )
    with spark_conf(spark, SMALL_SPLIT_CONF):
        numbered_df = Delivery(spark, tmp_path).students.select(
            "student_id", "record_no"
        )
        assert_same_rows(numbered_df, [(str(i), i) for i in range(1, 1001)])
    assert (
        len(numbered_df.inputFiles()) > 2
    ), "each split should have been read by a task of its own"


def test_csv_delivery_allows_null_main_date_but_rejects_invalid_date(spark, tmp_path):
    write_lines(
        tmp_path / "assessments.csv",
        schemas.ASSESSMENTS,
        ["A,S1,Final,,70,100,1", "B,S1,Final,soon,70,100,1"],
    )
    with pytest.raises(
        InvalidDateError, match="assessments.csv, record 2: assessment_date 'soon'"
    ):
        Delivery(spark, tmp_path).read(schemas.ASSESSMENTS)


@pytest.mark.parametrize(
    "dataset", [schemas.SCHOOLS, schemas.ASSESSMENTS], ids=lambda dataset: dataset.name
)
def test_csv_delivery_resolves_columns_by_name(spark, tmp_path, dataset):
    header = ["", *reversed(dataset.columns), "remark", "school_id"]
    cells = [
        "0",
        *("S7" if name == "school_id" else "" for name in reversed(dataset.columns)),
        "fine",
        "S8",
    ]
    (tmp_path / f"{dataset.name}.csv").write_text(
        f"{','.join(header)}\n{','.join(cells)}\n"
    )
    [row] = Delivery(spark, tmp_path).read(dataset).select(*dataset.columns).collect()
    assert row.asDict() == dict.fromkeys(dataset.columns) | {"school_id": "S7"}


def test_csv_delivery_rejects_missing_columns_and_inconsistent_headers(spark, tmp_path):
    (tmp_path / "students.csv").write_text("student_id,grade\nA,9\n")
    with pytest.raises(HeaderError, match="lacks school_id, gender"):
        Delivery(spark, tmp_path).read(schemas.STUDENTS)
    write_lines(
        tmp_path / "schools.csv" / "1.csv", schemas.SCHOOLS, ["1,2,3,4,5,6,7,8"]
    )
    reversed_header = ",".join(reversed(schemas.SCHOOLS.columns))
    (tmp_path / "schools.csv" / "2.csv").write_text(
        f"{reversed_header}\n1,2,3,4,5,6,7,8\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Delivery(spark, tmp_path).read(schemas.SCHOOLS)


def test_events_csv_with_unescaped_quote_is_split_without_losing_rows(spark, tmp_path):
    lines = [f"E{i},A,S1,2025-08-01,1,lesson_view,5,1,1,1,1" for i in range(500)]
    lines[7] = lines[7].replace("lesson_view", 'the 5" lesson')
    write_lines(tmp_path / "engagement_events.csv", schemas.EVENTS, lines)
    with spark_conf(spark, SMALL_SPLIT_CONF):
        events_df = Delivery(spark, tmp_path).events
    assert len(events_df.inputFiles()) > 2
    assert_same_rows(
        events_df.groupBy("activity_type").count(),
        [("lesson_view", 499), ('the 5" lesson', 1)],
    )
    assert "Join" not in get_physical_plan(events_df.drop("record_no"))


def test_reads_events_partitioned_by_date(spark, small, tmp_path):
    events_df = Delivery(spark, small).events.filter(col("day_number") <= 5)
    events_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "engagement_events.parquet")
    )
    assert Delivery(spark, tmp_path).events.dtypes == events_df.dtypes
    assert_same_rows(Program(spark, tmp_path).events, clean_events(events_df))
    assert_same_rows(stream_clean_events(spark, tmp_path), clean_events(events_df))


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="students.parquet"):
        Delivery(spark, tmp_path).read(schemas.STUDENTS)


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "学",
        "😀",
        "null",
        " ",
        "a",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)] + [
        "x" * 100_000,
        None,
    ]
    df = spark.createDataFrame(
        pa.table({"first": texts, "no": range(len(texts)), "last": texts})
    )
    assert_same_rows(TableStore(spark, tmp_path).write_csv("texts", df), df)


@pytest.mark.parametrize(
    ("load", "dataset", "line_end"),
    [
        (loads.load_school_files, schemas.SCHOOLS, "\r\n"),
        (loads.load_student_files, schemas.STUDENTS, "\n"),
        (loads.load_event_files, schemas.EVENTS, "\n"),
        (loads.load_event_files, schemas.EVENTS, "\r\n"),
        (loads.load_assessment_files, schemas.ASSESSMENTS, "\n"),
    ],
)
def test_load_from_csv_directory_matches_load_from_upload_table(
    spark, small, tmp_path, load, dataset, line_end
):
    lines_df = uploads.read_upload_table(spark, small).filter(
        col("dataset") == dataset.name
    )
    lines = [
        row.line_text
        for row in lines_df.filter("line_no > 1").orderBy("line_id").collect()
    ]
    files = {"a+b é.csv": [*lines[:100], "", 'broken,"quote'], "c.csv": lines[50:]}
    for name, content in files.items():
        write_lines(tmp_path / "csv" / name, dataset, content, line_end)
    rows = [
        row
        for name, content in files.items()
        for row in make_upload_lines(dataset.name, name, content)
    ]
    from_table_df = load(
        spark, write_delivery(tmp_path / "table", uploads=rows), tmp_path / "one"
    )
    with spark_conf(spark, SMALL_SPLIT_CONF):
        from_dir_df = load(spark, None, tmp_path / "other", csv_dir=tmp_path / "csv")
    assert not from_dir_df.isEmpty()
    assert_same_rows(from_dir_df, from_table_df)
    stores = TableStore(spark, tmp_path / "one"), TableStore(spark, tmp_path / "other")
    assert_same_rows(*(store.read(f"{dataset.name}_quarantine") for store in stores))


def test_uploads_are_parsed_using_per_file_headers(spark, tmp_path):
    # Synthetic files with deliberately reordered columns and malformed content.
    other_columns = ",".join(list(schemas.SCHOOLS.columns)[3:])
    files = {
        "a.csv": f'\ufeff"region",,school_name,school_id,{other_columns},region\nNorth,0,"Two\nLines",S1,,,,,7,South\nx,"y\n',
        "b.csv": "S2,Headless,North,,,,,\nS3,Headless,North,,,,,\n",
        "c.csv": f"school_id,school_name,Region,{other_columns}\nS4,Misspelt,North,,,,,\n",
        "d.csv": f"school_id,school_name,region,{other_columns}\nS5,Short\nS1,Again,East,,,,,9\nS1,Twice,East,,,,,9\n",
    }
    (tmp_path / "csv" / "schools").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "csv" / "schools" / name).write_text(content, encoding="utf-8")
    loaded_df = loads.load_files_by_header(
        spark, None, tmp_path / "out", csv_dir=tmp_path / "csv"
    )
    assert_same_rows(
        loaded_df.select(
            "file_name",
            "school_id",
            "school_name",
            "region",
            "implementation_quality",
            "student_id",
        ),
        [
            ("a.csv", "S1", "Two\nLines", "North", 7.0, None),
            ("d.csv", "S1", "Again", "East", 9.0, None),
        ],
    )
    quarantine_df = (
        TableStore(spark, tmp_path / "out")
        .read("schools_quarantine")
        .select("file_name", "line_no", "reason")
    )
    bad_header_rows = [(name, 2, "bad_header") for name in ("b.csv", "c.csv")]
    assert_same_rows(
        quarantine_df,
        [("a.csv", 3, "malformed"), *bad_header_rows, ("d.csv", 2, "cell_count")],
    )


def test_load_by_header_matches_load_of_files_reordered_to_schema(
    spark, small, tmp_path
):
    cell_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    columns = {dataset.name: dataset.columns for dataset in schemas.DATASETS}
    headers = {}
    reordered_lines = []
    for line in (
        pq.read_table(small / "edited_lines.parquet").sort_by("line_id").to_pylist()
    ):
        text = line["line_text"].removeprefix("\ufeff")
        cells = (
            re.findall(f"({cell_pattern}),", f"{text},")
            if re.fullmatch(f"{cell_pattern}(?:,{cell_pattern})*", text)
            else []
        )
        header = headers.setdefault(
            (line["dataset"], line["file_name"]), [name.strip('"') for name in cells]
        )
        required_columns = columns[line["dataset"]]
        if set(required_columns) <= set(header) and len(cells) == len(header):
            reordered_lines.append(
                line
                | {
                    "line_text": ",".join(
                        cells[header.index(name)] for name in required_columns
                    )
                }
            )
    reordered_delivery = write_delivery(tmp_path, uploads=reordered_lines)
    loaded_df = loads.load_files_by_header(spark, small)
    for dataset in schemas.DATASETS:
        expected_df = loads.load_uploads(
            TableStore(spark), dataset, reordered_delivery
        ).drop("uploaded_at")
        assert not expected_df.isEmpty()
        assert_same_rows(
            loaded_df.filter(col("dataset") == dataset.name).select(
                expected_df.columns
            ),
            expected_df,
        )


def test_fractional_count_is_null_even_if_integral_as_double(spark, tmp_path):
    line = "E1,A,S1,2025-08-01,48.0000000000000001,quiz,5,1e-400,4800000000000.000e-11,-0.0e5,1"
    delivery = write_delivery(
        tmp_path, uploads=make_upload_lines("engagement_events", "late.csv", [line])
    )
    row = loads.load_event_files(spark, delivery).first()
    counts = (
        row.day_number,
        row.content_items_completed,
        row.correct_answers,
        row.attempted_questions,
    )
    assert counts == (None, None, 48, 0)


@pytest.mark.parametrize(
    ("load", "dataset", "line"),
    [
        (loads.load_event_files, schemas.EVENTS, "E1,A,S1,14/09/2025,,,,,,,"),
        (
            loads.load_assessment_files,
            schemas.ASSESSMENTS,
            "A,S1,Final,2025-09-31,70,,",
        ),
    ],
)
def test_strict_fact_load_fails_on_invalid_date(spark, tmp_path, load, dataset, line):
    delivery = write_delivery(
        tmp_path / "in", uploads=make_upload_lines(dataset.name, "late.csv", [line])
    )
    with pytest.raises(
        InvalidDateError, match=f"late.csv, line 2: {dataset.main_date}"
    ):
        load(spark, delivery, tmp_path / "out", strict=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        f"{dataset.name}_quarantine"
    ]


@pytest.fixture
def faulty_roster(tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        'A,S1,9.0,,," Tablet",,2025-08-01,7,,yes,48.0,junk',
        "A,S2,9,,,,,2025-08-01,,,,,",
        "",
        'B,"S1,9,,,,,,,,,,',
        "B,S1,9",
        '"",S1,9,,,,,,,,,,',
        "B,S1,9,,,,,2025-09-31,,,,,",
        "B,S3,9,,,,,,,,,,",
    ]
    return write_delivery(
        tmp_path / "in", uploads=make_upload_lines("students", "roster.csv", lines)
    )


def test_invalid_lines_are_quarantined_with_reason(spark, faulty_roster, tmp_path):
    students = index_by(
        "student_id", loads.load_student_files(spark, faulty_roster, tmp_path / "out")
    )
    columns = [
        "school_id",
        "grade",
        "device_access",
        "baseline_engagement_score",
        "dropped_out",
        "dropout_day",
    ]
    assert [students["A"][name] for name in columns] == [
        "S1",
        9,
        " Tablet",
        1.0,
        None,
        48,
    ]
    assert (students["A"].dropout_date, students["B"].school_id) == (None, "S3")
    expected_errors = [("cell_count", None), ("malformed", None), ("cell_count", None)]
    expected_errors += [
        ("missing_value", "student_id"),
        ("invalid_date", "enrollment_date"),
    ]
    quarantine_df = TableStore(spark, tmp_path / "out").read("students_quarantine")
    assert_same_rows(
        quarantine_df.select("file_name", "line_no", "reason", "faulty_column"),
        [
            ("roster.csv", line_no, *error)
            for line_no, error in enumerate(expected_errors, start=4)
        ],
    )


def test_strict_student_load_fails_on_invalid_date(spark, faulty_roster, tmp_path):
    with pytest.raises(InvalidDateError, match="roster.csv, line 8: enrollment_date"):
        loads.load_student_files(spark, faulty_roster, tmp_path / "out", strict=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "students_quarantine"
    ]


@pytest.mark.parametrize(
    "precious", ["table", "table/notes.txt", "table/parts list", "table/photos/one.jpg"]
)
def test_write_refuses_to_overwrite_non_spark_files(spark, tmp_path, precious):
    (tmp_path / precious).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / precious).write_text("kept")
    with pytest.raises(OutputError):
        TableStore(spark, tmp_path).write("table", spark.range(1))
    assert (tmp_path / precious).read_text() == "kept"


def test_replace_partitions_preserves_other_partitions_and_clears_stale_ones(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    query_template = "SELECT * FROM VALUES {} AS rows(name, part)"
    store.replace_partitions(
        "parts",
        spark.sql(query_template.format("('a', 1), ('b', 2), ('c', 3)")),
        "part",
        [1, 2, 3],
    )
    files_before = list_data_files(tmp_path / "parts" / "part=1")
    result_df = store.replace_partitions(
        "parts", spark.sql(query_template.format("('x', 1), ('y', 2)")), "part", [2, 3]
    )
    assert_same_rows(result_df, [("a", 1), ("y", 2)])
    assert list_data_files(tmp_path / "parts" / "part=1") == files_before


def test_versioned_table_matches_dict_model_across_compactions(spark, tmp_path):
    schema = schemas.build_schema(key=schemas.LONG, value=schemas.LONG)
    table = VersionedTable(
        Location(spark, tmp_path / "table"), schema, ["key"], max_parts=2
    )
    assert table.version is None and table.read().isEmpty()
    rng, snapshots = random.Random(4), [{}]
    for version, operation in enumerate(
        [table.upsert, table.insert_new, table.upsert] * 2, start=1
    ):
        batch = dict.fromkeys(rng.sample(range(20), 6), version)
        operation(
            spark.createDataFrame(
                pa.table({"key": list(batch), "value": list(batch.values())})
            ),
            version,
        )
        snapshots.append(
            snapshots[-1] | batch
            if operation == table.upsert
            else batch | snapshots[-1]
        )
    assert table.version == 6 and list((tmp_path / "table").glob("*-since-*"))
    for version, expected in enumerate(snapshots):
        assert_same_rows(table.read(as_of=version), expected.items())
    keys_df = spark.range(5).toDF("key")
    assert_same_rows(
        table.read(matching=keys_df),
        [item for item in snapshots[-1].items() if item[0] < 5],
    )


def test_compaction_merges_small_parts_without_rewriting_large_table(spark, tmp_path):
    table = VersionedTable(
        Location(spark, tmp_path),
        schemas.build_schema(id=schemas.LONG),
        ["id"],
        max_parts=2,
    )
    table.create(spark.range(100_000))
    for version in range(1, 6):
        table.insert_new(spark.range(-version, 1, numPartitions=1), version)
    compacted_parts = sorted(path.name for path in tmp_path.glob("*-since-*"))
    assert compacted_parts == [
        f"0000000{version}-insert-since-00000001" for version in (2, 3, 4)
    ]
    assert_same_rows(table.inserted_after(2), [(-3,), (-4,), (-5,)])
    # Reads skip an interrupted compaction and fall back to its source parts.
    (tmp_path / compacted_parts[-1] / SUCCESS_MARKER).unlink()
    assert tuple(table.read().agg(count("id"), count_distinct("id")).first()) == (
        100_005,
        100_005,
    )


def test_lookup_uses_single_join_and_pushes_down_filters_across_parts(spark, tmp_path):
    table = VersionedTable(
        Location(spark, tmp_path),
        schemas.build_schema(id=schemas.LONG, value=schemas.INT),
        ["id"],
    )
    for version in range(12):
        table.upsert(
            spark.range(20, version, -1, 1).withColumn("value", lit(version)), version
        )
    keys_df = spark.range(3, 6)
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read(matching=keys_df, within=table.key_ranges(keys_df))
        plan = get_physical_plan(matched_df)
    assert plan.count("Join") == 1
    assert plan.count("FileScan") == 1
    assert sorted(
        re.findall(r"GreaterThanOrEqual\(id,(\d+)\),LessThanOrEqual\(id,\1\)", plan)
    ) == ["3", "4", "5"]
    assert_same_rows(matched_df, [(3, 2), (4, 3), (5, 4)])
    assert pq.read_table(tmp_path / "00000011-upsert")["id"].to_pylist() == list(
        range(12, 21)
    )


def test_key_ranges_prune_history_for_batch_with_few_old_ids(spark, tmp_path):
    def format_event_ids(df):
        return df.select(format_string("EVT%010d", "id").alias("id"))

    table = VersionedTable(
        Location(spark, tmp_path), schemas.build_schema(id=schemas.TEXT), ["id"]
    )
    table.create(format_event_ids(spark.range(500_000)))
    batch_df = format_event_ids(
        spark.range(510_000).filter("id >= 499990 OR id IN (7, 250000)")
    )
    pruned_df = table.read(within=table.key_ranges(batch_df))
    assert pruned_df.count() == 12
    assert (
        "GreaterThanOrEqual(id,EVT0000000007),LessThanOrEqual(id,EVT0000000007)"
        in get_physical_plan(pruned_df)
    )
    assert table.read(within=table.key_ranges(batch_df.limit(0))).isEmpty()


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = VersionedTable(
        Location(spark, tmp_path), schemas.build_schema(id=schemas.LONG), ["id"]
    )
    table.create(spark.range(2))
    table.insert_new(spark.range(4), 1)
    (tmp_path / "00000001-insert" / SUCCESS_MARKER).unlink()
    assert (table.version, table.read().count()) == (0, 2)
    table.insert_new(spark.range(3), 1)
    assert_same_rows(table.read(), spark.range(3))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(scratch.get_checkpoint_dir(spark)).name in file for file in files
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_existing_directory_is_never_treated_as_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).create_temporary()
    with pytest.raises(OutputError):
        Location(spark, tmp_path).remove_temporary()


def test_scratch_scope_removes_intermediate_tables_but_keeps_result(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        with scratch.scratch_scope() as keep:
            result_df = keep(scratch.materialize(spark.range(3)).filter("id > 0"))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        assert result_df.count() == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
