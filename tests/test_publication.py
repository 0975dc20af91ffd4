"""Published casualty groups and weekly deaths on hand-built rows; all values are invented for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

from crashlens.plans.feed_jobs import weekly_deaths_trend
from crashlens.plans.public_release import persons_public_release
from crashlens.sources.schemas import PERSONS
from tests.conftest import as_bag
from tests.test_edge_cases import rows, table

COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "PRSN_GNDR_ID", "DRVR_ZIP", "PRSN_INJRY_SEV_ID"]


def test_small_groups_are_widened_and_then_withheld(spark):
    people = [("a", 1, n, 34, "MALE", "75001", "KILLED" if n < 2 else None) for n in range(3)]
    people += [("b", 1, n, 39, "MALE", "75001-1234", None) for n in range(2)]
    people += [("c", 1, n, 30, "MALE", "75002", None) for n in range(3)]
    people += [("d", 1, n, 30, "MALE", "75002 ", None) for n in range(4)]
    people += [("e", 1, n, 30, "MALE", "76001", None) for n in range(1)]
    people += [("f", 1, n, 121, None, "75001", None) for n in range(4)]
    people += [("g", 1, None, 30, "MALE", "75001", "KILLED"), *people[:3]]
    found = rows(persons_public_release(table(spark, "persons", COLUMNS, people), least=5))
    # 75001 has five people; 75002 and 76001 only get there together with those without an area.
    assert found == as_bag([(30, "MALE", None, "75001", 5, 2), (30, "MALE", None, None, 8, 0)])


def test_someone_recorded_in_two_areas_counts_once_in_the_wider_one(spark):
    people = [("a", 1, n, 20, "FEMALE", f"7500{z}", None) for n in range(2) for z in (1, 2)]
    frame = table(spark, "persons", COLUMNS, people)
    assert rows(persons_public_release(frame, least=3)) == as_bag([])
    people.append(("a", 1, 2, 20, "FEMALE", "75003", "KILLED"))
    frame = table(spark, "persons", COLUMNS, people)
    assert rows(persons_public_release(frame, least=3)) == as_bag([(20, "FEMALE", None, "750", 3, 1)])
    assert persons_public_release(frame.limit(0)).count() == 0


def _line(crash: str, deaths: str) -> str:
    values = {"CRASH_ID": crash, "UNIT_NBR": "1", "PRSN_NBR": "1", "DEATH_CNT": deaths}
    return ",".join(values.get(name, "") for name in PERSONS.fieldNames())


def test_weeks_without_reports_are_listed_and_corrections_move_a_person(spark):
    arrived = lambda day: datetime(2024, 3, day, 12, tzinfo=timezone.utc)
    feed = [
        ("persons_20240101.csv", 1, "header", arrived(1)),
        ("persons_20240101.csv", 2, _line("a", "2"), arrived(1)),
        ("persons_20240107_7.csv", 2, _line("b", "-3"), arrived(2)),
        ("persons_20240110_7.csv", 2, _line("c", "4"), arrived(3)),
        ("persons_20240125_7.csv", 2, _line("c", "1"), arrived(4)),
        ("persons_20240110_7.csv", 2, _line("c", "4"), arrived(5)),
        ("persons_20240125_7.csv", 3, _line("d", "x"), arrived(4)),
        ("units_20240301_7.csv", 2, _line("e", "9"), arrived(4)),
    ]
    frame = spark.createDataFrame(feed, "file_name string, line_no long, line string, arrived_at timestamp")
    assert rows(weekly_deaths_trend(frame, weeks_before=2)) == as_bag([
        (date(2024, 1, 1), 2, 2, None), (date(2024, 1, 8), 0, 0, None),
        (date(2024, 1, 15), 0, 0, 1.0), (date(2024, 1, 22), 1, 1, 0.0),
    ])
    assert weekly_deaths_trend(frame.limit(0)).count() == 0
