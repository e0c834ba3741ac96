"""The streamed state history against a plain version that sees all readings at once."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from tabulon.sources.tables import read_table
from tabulon.streaming import state_history
from tabulon.streaming.state_history import BUILDING_STATE_HISTORY_SQL, building_state_history_stream
from tests.conftest import assert_same_rows, duck_rows

READINGS = (
    "reading_id bigint, BuildingID bigint, ReadingTime timestamp_ntz, ReceivedAt timestamp_ntz, SystemID int, "
    "SystemAge int, TargetTemp int, ActualTemp int"
)
START = datetime(2025, 3, 1)


def low(value):
    """Sorts null before every other value."""
    return (value is not None, value)


def plainly(rows: list[tuple]) -> list[tuple]:
    versions: dict[int, tuple] = {}
    for row in rows:
        reading, building, measured, received, system, age, target, actual = row
        rank = (received, low(actual), building, measured, system, age, low(target))
        if reading not in versions or rank > versions[reading][0]:
            versions[reading] = rank, row
    moments: dict[tuple, tuple] = {}
    for _, row in versions.values():
        key = row[1], row[4], row[2]
        if key not in moments or (row[3], row[0]) > moments[key][0]:
            moments[key] = (row[3], row[0]), row[6:]
    found: list[list] = []
    for (building, system, measured), (_, state) in sorted(moments.items()):
        same = bool(found) and found[-1][:2] == [building, system]
        if same and tuple(found[-1][4:]) == state:
            continue
        if same:
            found[-1][3] = measured
        found.append([building, system, measured, None, *state])
    return [tuple(f) for f in found]


def made_up_readings(seed: int, n: int) -> list[tuple]:
    """Readings of a few systems: late, sent twice, corrected, moved to another day, and measured at one moment."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        measured = START + timedelta(hours=rng.randint(0, 120))
        row = (i, rng.randint(1, 3), measured, measured + timedelta(minutes=rng.choice([1, 5, 3000])), rng.randint(1, 2), 3,
               rng.choice([20, 20, None]), rng.choice([20, 21, None]))
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
        if rng.random() < 0.2:
            moved = measured + timedelta(hours=rng.choice([0, 0, 30]))
            rows.append((*row[:2], moved, row[3] + timedelta(hours=1), *row[4:7], rng.choice([19, 21, None])))
    rng.shuffle(rows)
    return rows


def land(spark, folder: str, rows: list[tuple], number: int) -> None:
    spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(f"{folder}/arrival={number:03d}")


def test_each_arrival_is_read_once(spark, scratch, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    arrivals = state_history.arrivals
    monkeypatch.setattr(state_history, "arrivals", lambda *args: arrivals(*args).mapInArrow(counted, READINGS))
    folder = os.path.join(scratch, "history-read-once")
    rows = made_up_readings(5, 60)
    land(spark, folder, rows[:30], 0)
    land(spark, folder, rows[30:], 1)
    schema = spark.createDataFrame([], READINGS).schema
    got = building_state_history_stream(spark, f"{folder}/*", schema, os.path.join(scratch, "history-read-once-work")).collect()
    assert_same_rows(got, plainly(rows))
    assert seen.value == len(rows)


def test_history_grows_with_arrivals(spark, scratch):
    """After each arrival the history is that of all readings so far, however they were split."""
    rows = made_up_readings(1, 400)
    folder, work = os.path.join(scratch, "history-arrivals"), os.path.join(scratch, "history-work")
    schema = spark.createDataFrame([], READINGS).schema
    for number, end in enumerate((150, 390, len(rows))):
        start = (0, 150, 390)[number]
        land(spark, folder, rows[start:end], number)
        found = building_state_history_stream(spark, f"{folder}/*", schema, work)
        assert_same_rows(found.collect(), plainly(rows[:end]))


def test_files_without_readings(spark, scratch):
    """Files without a row may arrive first, last and in between."""
    rows = made_up_readings(4, 60)
    folder, work = os.path.join(scratch, "history-empty"), os.path.join(scratch, "history-empty-work")
    schema = spark.createDataFrame([], READINGS).schema
    land(spark, folder, [], 0)
    assert building_state_history_stream(spark, f"{folder}/*", schema, work).collect() == []
    for number, part in enumerate((rows[:40], [], rows[40:], []), 1):
        land(spark, folder, part, number)
    assert_same_rows(building_state_history_stream(spark, f"{folder}/*", schema, work).collect(), plainly(rows))


def test_stop_between_the_two_tables(spark, scratch, monkeypatch):
    """A run that stops after merging the readings of a batch completes their history later."""
    rows = made_up_readings(2, 150)
    folder, work = os.path.join(scratch, "history-stopped"), os.path.join(scratch, "history-stopped-work")
    schema = spark.createDataFrame([], READINGS).schema
    land(spark, folder, rows[:80], 0)
    land(spark, folder, rows[80:], 1)
    real, calls = state_history.state_changes, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")
        return real(*args)

    monkeypatch.setattr(state_history, "state_changes", stopping)
    with pytest.raises(Exception, match="stopped by the test"):
        building_state_history_stream(spark, f"{folder}/*", schema, work)
    monkeypatch.setattr(state_history, "state_changes", real)
    assert_same_rows(building_state_history_stream(spark, f"{folder}/*", schema, work).collect(), plainly(rows))


def test_history_matches_reference_sql(spark, scratch, odd_dir):
    folder = os.path.join(scratch, "history-odd")
    readings = read_table(spark, odd_dir, "hvac_readings")
    for number, part in enumerate(readings.randomSplit([0.5, 0.5], seed=3)):
        part.coalesce(1).write.parquet(f"{folder}/arrival={number:03d}")
    found = building_state_history_stream(spark, f"{folder}/*", readings.schema, os.path.join(scratch, "history-odd-work"))
    assert_same_rows(found.collect(), duck_rows(BUILDING_STATE_HISTORY_SQL, odd_dir))
