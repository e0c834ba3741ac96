"""Physical plans: no Python evaluation or cross products, filters and projections reach the scans."""

from __future__ import annotations

import re

import pytest

from tests.conftest import plan_text
from tabulon.plans import anomalies, feeds, sensors, sports, students, text, travel

BATCH_JOBS = [
    text.text_line_count_job, text.text_word_frequencies_job, text.text_space_word_total_job,
    text.word_document_frequency_job, text.top_words_job,
    students.student_overview_job, students.student_grade_reports_job, students.student_average_intersection_job,
    students.distinct_students_per_grade_job, students.marks_age_regression_job,
    travel.travel_reports_job, travel.top_traveller_job, travel.top_destination_job, travel.air_route_revenue_job,
    travel.traveller_air_spend_job, travel.age_group_distance_job, travel.priced_traveller_trips_job,
    travel.best_air_route_per_year_job, travel.namesake_travellers_job, travel.preview_trips_job,
    sports.player_profiles_job, sports.medal_reports_job, sports.medal_table_by_country_job,
    sensors.temperature_deviations_job, sensors.located_hvac_readings_job, sensors.building_deviation_ranking_job,
    sensors.hourly_deviation_counts_job, sensors.late_reading_audit_job,
    feeds.load_sports_feed_job, feeds.csv_reading_load_job, feeds.infer_csv_schema_job, feeds.feed_line_audit_job,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cross_product(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


@pytest.mark.parametrize("job", [travel.top_traveller_job, travel.top_destination_job, travel.preview_trips_job,
                                 text.top_words_job])
def test_top_k_without_full_sort(spark, small_dir, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, small_dir))


def test_airplane_filter_reaches_the_trip_scan(spark, small_dir):
    plan = plan_text(travel.air_route_revenue_job(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(transport_mode,airplane\)", plan)
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(sensors.temperature_deviations_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<BuildingID:bigint,TargetTemp:int,ActualTemp:int>" in schemas
    assert all("ReceivedAt" not in s for s in schemas)
    plan = plan_text(text.text_space_word_total_job(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_per_group_is_limited_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(sensors.building_deviation_ranking_job(spark, small_dir))


def test_anomalies_shuffle_the_readings_once(spark, small_dir):
    """Readings meet in one exchange; the others, three at most, carry the totals of days."""
    plan = plan_text(anomalies.temperature_anomalies_job(spark, small_dir))
    assert plan.count("Arguments: hashpartitioning(") <= 4
    assert plan.count("ReadSchema: ") == 3
