"""A small dataset that combines every kind of data quality issue. All rows and malformed upload lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

from termwatch import labels
from termwatch.settings import DEFAULTS
from tests.support import (
    day,
    make_event,
    school,
    make_assessment,
    make_student,
    make_upload_lines,
    write_delivery,
)

NAN = float("nan")
HOT_SCHOOL = "S0"
HOT_LEARNER = "L0"
HOT_EVENT = "E-hot"
EDGE_CASE_STRINGS = ["", " ", 'a "b", c', "two\nlines", "学園 É", "\\", "null"]


def write_edge_case_delivery(folder: Path, seed: int = 7) -> Path:
    """Write a skewed dataset: one school, one student and one event id each cover about a third of their table's rows."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else value

    def add_duplicates(rows: list[dict]) -> list[dict]:
        records = [
            row | {"record_no": no}
            for no, row in zip(rng.sample(range(10**6), len(rows)), rows)
        ]
        records += rng.choices(records, k=len(rows) // 10)
        rng.shuffle(records)
        return records

    school_ids = [f"S{i}" for i in range(8)] + ["s1", ""]
    student_ids = [f"L{i}" for i in range(330)] + ["l1", "L1 ", "", "学"]
    schools = [
        school(
            school_id,
            school_name=maybe_corrupt(rng.choice(["Hill School", *EDGE_CASE_STRINGS])),
            region=maybe_corrupt(rng.choice(["North", "South"]), "north", ""),
            school_type=maybe_corrupt(rng.choice(["Public", "Charter"]), "PUBLIC"),
            digital_readiness_score=maybe_corrupt(rng.randrange(1000) / 10, NAN, -5.0),
            implementation_quality=maybe_corrupt(rng.randrange(1000) / 10, NAN, 250.0),
        )
        for school_id in [*school_ids, *school_ids[:4], "no learners"]
    ]

    def generate_student(student_id: str) -> dict:
        dropped_out = maybe_corrupt(rng.random() < 0.3)
        return make_student(
            student_id,
            maybe_corrupt(rng.choice([HOT_SCHOOL] * 4 + school_ids), "unknown"),
            grade=maybe_corrupt(rng.choice([9, 9, 9, 10]), 0, 99),
            gender=maybe_corrupt(rng.choice(["Female", "Male"]), *EDGE_CASE_STRINGS),
            socioeconomic_band=maybe_corrupt(rng.choice(["Low", "Middle"]), "low"),
            device_access=maybe_corrupt(
                rng.choice(list(DEFAULTS.propensity.device)), *EDGE_CASE_STRINGS
            ),
            internet_quality=maybe_corrupt(
                rng.choice(list(DEFAULTS.propensity.internet)), "POOR", ""
            ),
            enrollment_date=maybe_corrupt(
                day(rng.randint(1, 9)), date(2024, 2, 29), day(70)
            ),
            baseline_engagement_score=maybe_corrupt(
                rng.randrange(1000) / 1000, NAN, -1.0, 7.0
            ),
            dropped_out=dropped_out,
            dropout_date=maybe_corrupt(
                day(rng.randint(-3, 95)) if dropped_out else None, day(40)
            ),
        )

    def generate_event() -> dict:
        event_day = rng.randint(-1, 92)
        correct = rng.randint(0, 16)
        attempted = rng.choice([0, 3, 8, 16])
        return make_event(
            maybe_corrupt(
                rng.choice(
                    [
                        HOT_LEARNER,
                        rng.choice(student_ids[:40]),
                        rng.choice(student_ids[60:]),
                    ]
                ),
                "ghost",
            ),
            event_day,
            event_id=maybe_corrupt(
                rng.choice(
                    [HOT_EVENT, *(f"E{rng.randrange(40_000)}" for _ in range(2))]
                ),
                "",
            ),
            school_id=maybe_corrupt(rng.choice(school_ids[:2]), "unknown", ""),
            event_date=maybe_corrupt(
                day(event_day), date(2000, 1, 1), date(1969, 12, 31), date(2100, 1, 1)
            ),
            day_number=maybe_corrupt(event_day, event_day + 1, -9343, 400),
            activity_type=maybe_corrupt(
                rng.choice(labels.ACTIVITY_TYPES), "Lesson_View", *EDGE_CASE_STRINGS
            ),
            minutes_spent=maybe_corrupt(
                rng.randrange(12_000) / 100, NAN, -3.5, 0.0, 180.0, 1440.0
            ),
            content_items_completed=maybe_corrupt(rng.randint(0, 5), -1, 250),
            correct_answers=maybe_corrupt(correct, -1),
            attempted_questions=maybe_corrupt(attempted, -16),
            accuracy_rate=maybe_corrupt(
                round(correct / attempted, 3) if attempted else None, NAN, -1.0
            ),
            received_at=datetime.combine(
                day(event_day + rng.choice([0, 0, 1, 2, 28])), datetime.max.time()
            ),
        )

    def generate_assessment() -> dict:
        name, day_offset = rng.choice(list(DEFAULTS.assessments.schedule.items()))
        score = rng.choice(
            [60.0, 72.0, rng.randrange(1000) / 10, rng.randrange(1000) / 10]
        )
        return make_assessment(
            maybe_corrupt(
                rng.choice([HOT_LEARNER, *rng.choices(student_ids, k=2)]), "ghost"
            ),
            maybe_corrupt(score, NAN, -1.0, 999.0),
            assessment_name=maybe_corrupt(name, "final", "É", "𝒜", "ﬁ", ""),
            assessment_date=maybe_corrupt(day(day_offset + 1), day(83), day(84)),
            max_score=maybe_corrupt(100, 50),
            passed=maybe_corrupt(score >= 60, True, False),
        )

    def to_dirty_csv(*values: object) -> str:
        bad_values = [
            "n/a",
            "7d",
            "7,5",
            "NaN",
            " 12 ",
            "1.2e+01",
            "48.5",
            "3e9",
            "2025-09-31",
            "2025-8-1",
            "yes",
        ]
        fields = [
            "" if value is None else str(value)
            for value in (maybe_corrupt(value, *bad_values) for value in values)
        ]
        quote_all = rng.random() < 0.2
        line = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set('",\n')
                else field
            )
            for field in fields
        )
        return (
            rng.choice(["", line[:-9], line + ",extra", line + '"'])
            if rng.random() < 0.1
            else line
        )

    def generate_line(dataset: str) -> str:
        student_id = rng.choice([*student_ids[30:70], "new 1", "new 2"])
        if dataset == "schools":
            return to_dirty_csv(
                *school(
                    rng.choice(school_ids), school_name=rng.choice(EDGE_CASE_STRINGS)
                ).values()
            )
        if dataset == "students":
            return to_dirty_csv(
                *make_student(student_id).values(), "48.0", f"{day(49)} 00:00:00"
            )
        if dataset == "assessments":
            return to_dirty_csv(*generate_assessment().values())
        *values, _ = make_event(
            student_id, rng.randint(1, 95), accuracy_rate=rng.randrange(1500) / 1000
        ).values()
        return to_dirty_csv(
            rng.choice([HOT_EVENT, *(f"E{rng.randrange(400)}" for _ in range(4))]),
            *values,
        )

    uploads = [
        row
        for dataset in ("schools", "students", "engagement_events", "assessments")
        for i, upload_day in enumerate([99, 95, 99])
        for row in make_upload_lines(
            dataset,
            f"{dataset}_{i}.csv",
            [generate_line(dataset) for _ in range(60)],
            upload_day,
        )
    ]
    return write_delivery(
        folder,
        add_duplicates(schools),
        add_duplicates(
            [
                generate_student(student_id)
                for student_id in student_ids + student_ids[:30]
            ]
        ),
        add_duplicates([generate_event() for _ in range(6000)]),
        [generate_assessment() for _ in range(1500)],
        uploads,
    )
