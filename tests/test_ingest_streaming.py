"""Readings table merges and the stream jobs: results, reruns, stops and restarts."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows
from tabulon.plans import ingest, sensors, text
from tabulon.sources import read_table
from tabulon.sources.feeds import load_feed
from tabulon.streaming import jobs


def _fresh(scratch: str, prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir=scratch)


def test_dedupe_keeps_each_distinct_row_once(spark, odd_dir):
    got = ingest.dedupe_hvac_readings_job(spark, odd_dir).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(ingest.DEDUPE_READINGS_SQL, odd_dir))


def test_upsert_is_idempotent_and_order_free(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    expect = duck_rows(ingest.LATEST_READINGS_SQL, odd_dir)
    table = ingest.readings_table(spark, _fresh(scratch, "upsert-"))
    # Two halves in reverse arrival order, then everything again as a third batch.
    late = readings.where(F.col("ReceivedAt") >= "2025-07-01")
    early = readings.where(F.col("ReceivedAt") < "2025-07-01")
    ingest.upsert_readings(table, late, 0)
    ingest.upsert_readings(table, early, 1)
    once = [tuple(r) for r in table.read().select(*ingest.READING_COLUMNS).collect()]
    assert_same_rows(once, expect)
    again = [tuple(r) for r in ingest.upsert_readings(table, readings, 2).collect()]
    assert_same_rows(again, expect)


def test_incremental_ingest_resumes_after_stops(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    table = ingest.readings_table(spark, _fresh(scratch, "ingest-"))
    assert ingest.ingest_in_batches(table, readings, days=60, max_batches=2) == 2
    first = table.last_committed()
    # A run stopped after writing a batch's rows but before committing them.
    original = table._commit

    def stop_before_commit(*args):
        raise RuntimeError("stopped")

    table._commit = stop_before_commit
    with pytest.raises(RuntimeError):
        ingest.ingest_in_batches(table, readings, days=60)
    table._commit = original
    assert table.last_committed() == first
    # A fresh job over the same folder sees only committed batches.
    table = ingest.readings_table(spark, table.root)
    assert table.last_committed() == first
    ingest.ingest_in_batches(table, readings, days=60)
    assert ingest.ingest_in_batches(table, readings, days=60) == 0
    got = [tuple(r) for r in table.read().select(*ingest.READING_COLUMNS).collect()]
    assert_same_rows(got, duck_rows(ingest.LATEST_READINGS_SQL, odd_dir))


def test_ingest_takes_the_rest_of_a_period(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    table = ingest.readings_table(spark, _fresh(scratch, "ingest-parts-"))
    for end in ("2025-02-10", "2025-02-20", "2026-12-31"):
        ingest.ingest_in_batches(table, readings.where(F.col("ReceivedAt") < end), days=90)
    got = [tuple(r) for r in table.read().select(*ingest.READING_COLUMNS).collect()]
    assert_same_rows(got, duck_rows(ingest.LATEST_READINGS_SQL, odd_dir))


def test_ingest_reads_each_batch_once(spark, scratch):
    """The readings are gone over once to find the periods, and then once for every period."""
    seen = spark.sparkContext.accumulator(0)

    def reading(day):
        seen.add(1)
        moment = datetime.datetime(2025, 3, day)
        return day, 1, moment, moment, 1, 1, 70, 70 + day

    columns = "reading_id bigint, BuildingID bigint, ReadingTime timestamp_ntz, ReceivedAt timestamp_ntz, " \
              "SystemID int, SystemAge int, TargetTemp int, ActualTemp int"
    readings = spark.createDataFrame(spark.sparkContext.parallelize([1, 2, 3], 1).map(reading), columns)
    table = ingest.readings_table(spark, _fresh(scratch, "read-once-"))
    assert ingest.ingest_in_batches(table, readings, days=1) == 3
    assert seen.value == 3 * (1 + 3)
    assert table.read().count() == 3


def test_correction_with_another_date_replaces_the_reading(spark, scratch):
    columns = "reading_id bigint, BuildingID bigint, ReadingTime timestamp_ntz, ReceivedAt timestamp_ntz, " \
              "SystemID int, SystemAge int, TargetTemp int, ActualTemp int"
    day = [datetime.datetime(2025, 3, d) for d in range(1, 9)]
    table = ingest.readings_table(spark, _fresh(scratch, "moved-"))
    for received, measured in ((3, 1), (5, 4), (4, 2)):
        rows = [(1, 1, day[measured], day[received], 1, 1, 70, 70 + received)]
        found = ingest.upsert_readings(table, spark.createDataFrame(rows, columns)).collect()
    assert [(r["ReadingTime"], r["ActualTemp"]) for r in found] == [(day[4], 75)]


def test_upsert_job_merges_every_input(spark, odd_dir, small_dir, scratch):
    target = _fresh(scratch, "two-inputs-")
    ingest.upsert_hvac_readings_job(spark, small_dir, target)
    both = ingest.upsert_hvac_readings_job(spark, odd_dir, target)
    ids = [read_table(spark, d, "hvac_readings").select("reading_id") for d in (small_dir, odd_dir)]
    assert both.count() == ids[0].union(ids[1]).distinct().count()


def test_replaced_input_starts_a_new_table(spark, odd_dir, scratch):
    folder = _fresh(scratch, "replaced-")
    readings = read_table(spark, odd_dir, "hvac_readings")
    for keep in ("reading_id % 2 = 0", "reading_id % 2 = 1"):
        readings.where(keep).write.mode("overwrite").parquet(f"{folder}/hvac_readings.parquet")
        spark.catalog.refreshByPath(folder)
        found = ingest.upsert_hvac_readings_job(spark, folder)
        assert found.count() == readings.where(keep).select("reading_id").distinct().count()


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files split by ``order`` and return their paths in order."""
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(folder)
    return folder


def _landing_in_two_steps(spark, df, scratch, order):
    """A landing folder that first holds half of the rows, and a function that adds the rest."""
    base = _fresh(scratch, "landing-")
    staged = f"{base}/all"
    _land(df, staged, 6, order)
    files = sorted(p for p in spark.read.parquet(staged).inputFiles())
    source = f"{base}/incoming"

    def land_files(numbers):
        # One write per file, in arrival order, so the source takes them oldest first.
        for i in numbers:
            spark.read.parquet(files[i]).write.parquet(f"{source}/part-{i}")

    land_files(range(3))

    def add_rest():
        land_files(range(3, len(files)))

    return source, add_rest


def test_country_stream_counts_every_reading_once(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    buildings = read_table(spark, odd_dir, "buildings")
    source, add_rest = _landing_in_two_steps(spark, readings, scratch, ["ReceivedAt", "reading_id"])
    work = _fresh(scratch, "stream-country-")
    schema = readings.schema
    partial = jobs.country_deviations_stream(spark, f"{source}/*", schema, buildings, work).collect()
    assert sum(r[1] for r in partial) < sum(r[1] for r in sensors.deviations_by_country(buildings, readings).collect())
    add_rest()
    jobs.country_deviations_stream(spark, f"{source}/*", schema, buildings, work)
    final = jobs.country_deviations_stream(spark, f"{source}/*", schema, buildings, work).collect()
    assert_same_rows([tuple(r) for r in final], duck_rows(sensors.DEVIATIONS_BY_COUNTRY_SQL, odd_dir))


def test_word_stream_equals_batch_frequencies(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "text_lines")
    source, add_rest = _landing_in_two_steps(spark, lines, scratch, ["file_name", "line_no"])
    work = _fresh(scratch, "stream-words-")
    jobs.word_frequencies_stream(spark, f"{source}/*", lines.schema, work)
    add_rest()
    got = jobs.word_frequencies_stream(spark, f"{source}/*", lines.schema, work).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(text.WORD_FREQUENCIES_SQL, odd_dir))


def test_building_state_stream_takes_latest_measured(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    source, add_rest = _landing_in_two_steps(spark, readings, scratch, ["ReceivedAt", "reading_id"])
    work = _fresh(scratch, "stream-state-")
    jobs.latest_building_state_stream(spark, f"{source}/*", readings.schema, work)
    add_rest()
    got = jobs.latest_building_state_stream(spark, f"{source}/*", readings.schema, work).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(jobs.LATEST_BUILDING_STATE_SQL, odd_dir))


def test_feed_stream_routes_and_counts(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "feed_lines")
    source, add_rest = _landing_in_two_steps(spark, lines, scratch, ["file_name", "line_no"])
    work = _fresh(scratch, "stream-feeds-")
    jobs.feed_quarantine_stream(spark, f"{source}/*", lines.schema, work)
    add_rest()
    got = jobs.feed_quarantine_stream(spark, f"{source}/*", lines.schema, work).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(jobs.FEED_QUARANTINE_COUNTS_SQL, odd_dir))
    for feed in ("students", "users", "transport", "holidays"):
        records = jobs.VersionedTable(spark, f"{work}/{feed}").read_all()
        assert_same_rows(records.collect(), load_feed(lines, feed).accepted.collect())


def test_hourly_stream_emits_closed_hours_only(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    buildings = read_table(spark, odd_dir, "buildings")
    source, add_rest = _landing_in_two_steps(spark, readings, scratch, ["ReceivedAt", "reading_id"])
    add_rest()
    work = _fresh(scratch, "stream-hourly-")
    got = jobs.hourly_deviations_stream(spark, f"{source}/*", readings.schema, buildings, work).collect()
    batch = {(r[0], r[1]): r[2] for r in sensors.hourly_deviation_counts(buildings, readings).collect()}
    assert got, "some hours close before the stream ends"
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
    for country, hour, count in (tuple(r) for r in got):
        # Late readings can only be dropped, never added.
        assert 0 < count <= batch[(country, hour)]


def test_feed_stream_replays_a_failed_batch_without_double_counting(spark, odd_dir, scratch, monkeypatch):
    lines = read_table(spark, odd_dir, "feed_lines")
    source, add_rest = _landing_in_two_steps(spark, lines, scratch, ["file_name", "line_no"])
    add_rest()
    work = _fresh(scratch, "stream-crash-")
    original = jobs.VersionedTable.commit
    calls = {"n": 0}

    def fail_on_second_write(self, df, version, note="", partition_by=None):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after the records were written")
        return original(self, df, version, note, partition_by)

    monkeypatch.setattr(jobs.VersionedTable, "commit", fail_on_second_write)
    with pytest.raises(Exception):
        jobs.feed_quarantine_stream(spark, f"{source}/*", lines.schema, work)
    monkeypatch.setattr(jobs.VersionedTable, "commit", original)
    got = jobs.feed_quarantine_stream(spark, f"{source}/*", lines.schema, work).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(jobs.FEED_QUARANTINE_COUNTS_SQL, odd_dir))


def test_late_reading_stream_emits_closed_days_within_the_batch_audit(spark, odd_dir, scratch):
    readings = read_table(spark, odd_dir, "hvac_readings")
    source, add_rest = _landing_in_two_steps(spark, readings, scratch, ["ReceivedAt", "reading_id"])
    work = _fresh(scratch, "stream-late-")
    jobs.late_reading_stream(spark, f"{source}/*", readings.schema, work)
    add_rest()
    got = jobs.late_reading_stream(spark, f"{source}/*", readings.schema, work).collect()
    batch = {r[0]: tuple(r)[1:] for r in sensors.late_reading_audit(readings).collect()}
    days = [r["reading_date"] for r in got]
    assert got and len(days) == len(set(days))
    for r in got:
        count, late, longest = batch[r["reading_date"]]
        # Readings later than the allowance can only be dropped, never added.
        assert r["reading_count"] <= count and r["late_count"] <= late and r["max_delay_seconds"] <= longest
    assert sum(r["reading_count"] for r in got) >= 0.9 * sum(batch[d][0] for d in days)


def test_merge_table_keeps_rows_without_a_partition_value(spark, scratch):
    from tabulon.sources import MergeTable

    # Made-up keyed rows; some have no date, so they live in the null partition.
    schema = "k bigint, day date, v int"
    table = MergeTable(spark, _fresh(scratch, "merge-null-"), ["k"], ["v"], "part", F.col("day"))
    first = spark.createDataFrame([(1, None, 1), (2, None, 5), (3, datetime.date(2025, 1, 1), 1)], schema)
    table.merge(first, 0)
    second = spark.createDataFrame([(1, None, 7), (4, None, 2)], schema)
    table.merge(second, 1)
    got = sorted(tuple(r) for r in table.read().select("k", "day", "v").collect())

    assert got == [(1, None, 7), (2, None, 5), (3, datetime.date(2025, 1, 1), 1), (4, None, 2)]
