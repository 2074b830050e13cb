"""Tests for SCD Type 2 dimensions against a pure Python reference implementation."""

import random
from datetime import datetime, timedelta
from itertools import groupby, zip_longest

import pytest

from tallyhouse.operators.history import CURRENT, END, START, Scd2Dimension
from tests.compare import in_order, collect_rows

CITY_HISTORY = Scd2Dimension(key="id", tracked=("city",))
COLUMNS = ("id", "city", "note", START, END, CURRENT)


def hour(number):
    return datetime(2024, 1, 30) + timedelta(hours=number)


def sightings(spark, rows):
    return spark.createDataFrame(
        rows, f"id string, city string, note int, {START} timestamp_ntz"
    )


def replay(rows):
    versions = []
    for key in {row[0] for row in rows}:
        timeline = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[-1]
        )
        change_rows = [
            next(group) for _, group in groupby(timeline, key=lambda row: row[1])
        ]
        end_times = [row[-1] for row in change_rows[1:]]
        versions += [
            (*row, end, end is None) for row, end in zip_longest(change_rows, end_times)
        ]
    return in_order(versions)


@pytest.fixture(scope="module")
def restless():
    """Generate source rows for keys that occur from once in months to many times a day."""
    rng = random.Random(3)
    frequency_by_key = {
        "once": (1, 10),
        "rare": (12, 4000),
        None: (40, 400),
        "busy": (150, 200),
    }
    return [
        (key, rng.choice(["a", "a", "b", None]), offset, hour(offset))
        for key, (count, hours) in frequency_by_key.items()
        for offset in rng.sample(range(hours), count)
    ]


def test_build_collapses_consecutive_unchanged_rows(spark, restless):
    assert collect_rows(
        CITY_HISTORY.build(sightings(spark, restless)), *COLUMNS
    ) == replay(restless)


def test_merge_rewrites_full_history_of_changed_keys_only(spark):
    existing = [
        (key, city, 0, hour(n))
        for key in ("stays", None)
        for n, city in enumerate("ab")
    ]
    updates = [("stays", "b", 1), (None, "c", 1)]
    batch_df = spark.createDataFrame(updates, "id string, city string, note int")
    merged_df = CITY_HISTORY.merged_keys(
        CITY_HISTORY.build(sightings(spark, existing)), batch_df, at=hour(5)
    )
    assert collect_rows(merged_df, *COLUMNS) == replay(
        [*existing[2:], (None, "c", 1, hour(5))]
    )


def test_merge_closes_and_opens_versions_at_same_timestamp(spark):
    existing = [(key, "a", 0, hour(0)) for key in ("stays", "moves", "absent", None)]
    updates = [("stays", "a", 1), ("moves", "b", 1), (None, None, 1), ("new", "a", 1)]
    changes_df = CITY_HISTORY.merge(
        CITY_HISTORY.build(sightings(spark, existing)),
        spark.createDataFrame(updates, "id string, city string, note int"),
        at=hour(5),
    )
    assert collect_rows(changes_df, *COLUMNS) == [
        ("moves", "a", 0, hour(0), hour(5), False),
        ("moves", "b", 1, hour(5), None, True),
        ("new", "a", 1, hour(5), None, True),
        (None, "a", 0, hour(0), hour(5), False),
        (None, None, 1, hour(5), None, True),
    ]


def test_merge_preserves_version_order_when_clock_runs_backwards(spark):
    existing_df = CITY_HISTORY.build(sightings(spark, [("x", "a", 0, hour(9))]))
    batch_df = spark.createDataFrame(
        [("x", "b", 1)], "id string, city string, note int"
    )
    effective_ts = hour(9) + timedelta(microseconds=1)
    changes_df = CITY_HISTORY.merge(existing_df, batch_df, at=hour(1))
    assert collect_rows(changes_df, START, END) == [
        (hour(9), effective_ts),
        (effective_ts, None),
    ]


def test_point_in_time_join_returns_version_valid_at_event_time(spark, restless):
    versions = replay(restless)

    def get_expected_note(key, ts):
        key_versions = sorted(
            (row for row in versions if row[0] == key), key=lambda row: row[3]
        )
        if key is None or ts is None or not key_versions:
            return None
        return ([key_versions[0]] + [row for row in key_versions if row[3] <= ts])[-1][
            2
        ]

    event_times = [None, *map(hour, range(-3, 210)), *map(hour, range(210, 4500, 50))]
    events = [
        (key, ts)
        for key in ("once", "rare", "busy", "unknown", None)
        for ts in event_times
    ]
    result_df = CITY_HISTORY.version_at(
        spark.createDataFrame(events, "id string, at timestamp_ntz"),
        CITY_HISTORY.build(sightings(spark, restless)),
        "at",
    )
    expected = in_order((*event, get_expected_note(*event)) for event in events)
    assert collect_rows(result_df, "id", "at", "version.note") == expected
