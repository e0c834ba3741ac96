"""Jobs that write their results: every table they promise is written and agrees with the result."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import assert_same_rows
from tabulon.plans import feeds, ingest, sensors, students, text, travel
from tabulon.sources import read_table


def _out(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch)


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, name))


def test_temperature_job_writes_schemas_flags_and_counts(spark, small_dir, scratch):
    out = _out(scratch)
    result = sensors.temperature_deviations_job(spark, small_dir, out)
    schema = [tuple(r) for r in _read(spark, out, "reading_schema").orderBy("position").collect()]
    assert [r[1] for r in schema][:3] == ["reading_id", "BuildingID", "ReadingTime"]
    assert ("TargetTemp", "int") in [(r[1], r[2]) for r in schema]
    flagged = _read(spark, out, "flagged_readings")
    assert flagged.count() == read_table(spark, small_dir, "hvac_readings").count()
    assert {r[0] for r in flagged.select("TempChange").distinct().collect()} <= {0, 1}
    assert_same_rows([tuple(r) for r in _read(spark, out, "country_deviations").collect()],
                     [tuple(r) for r in result.collect()])


def test_grade_reports_are_written_one_table_each(spark, small_dir, scratch):
    out = _out(scratch)
    result = students.student_grade_reports_job(spark, small_dir, out)
    total = sum(_read(spark, out, r).count() for r in (
        "records_per_grade", "avg_by_name_grade", "avg_by_subject", "avg_by_subject_grade", "grade2_above_50"))
    assert total == result.count()


def test_intersection_writes_result_and_message(spark, small_dir, scratch):
    out = _out(scratch)
    result = students.student_average_intersection_job(spark, small_dir, out)
    message = _read(spark, out, "common_average_message").first()[0]
    n = result.count()
    assert message == (f"{n} names have a common average" if n else "No common average exists")


def test_word_frequencies_and_priced_trips_are_written(spark, small_dir, scratch):
    out = _out(scratch)
    words = text.text_word_frequencies_job(spark, small_dir, out)
    assert _read(spark, out, "word_frequencies").count() == words.count()
    priced = travel.priced_traveller_trips_job(spark, small_dir, out)
    assert _read(spark, out, "priced_trips").count() == priced.count()


def test_feed_jobs_write_tables_and_quarantine(spark, small_dir, scratch):
    out = _out(scratch)
    parsed = feeds.parse_headerless_feeds_job(spark, small_dir, out)
    ok = sum(_read(spark, out, feed).count() for feed in ("students", "users", "transport", "holidays"))
    assert ok + _read(spark, out, "quarantine").count() == parsed.count()
    for job, table in ((feeds.load_holiday_feed_job, "trips"), (feeds.load_sports_feed_job, "medals"),
                       (feeds.csv_building_load_job, "buildings"), (feeds.csv_reading_load_job, "readings")):
        accepted = job(spark, small_dir, out)
        assert _read(spark, out, table).count() == accepted.count()
        _read(spark, out, f"{table}_quarantine").count()


def test_deduplicated_readings_are_written(spark, small_dir, scratch):
    out = _out(scratch)
    result = ingest.dedupe_hvac_readings_job(spark, small_dir, out)
    assert _read(spark, out, "readings_deduplicated").count() == result.count()
