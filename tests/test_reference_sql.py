"""Every report with reference SQL gives the same rows as DuckDB running that SQL.

Run over two folders: a regular scale, and the odd copy of the tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows
from tabulon.plans import anomalies, feeds, from_feeds, incidents, sensors, sports, students, text, travel, trips

# (report job, reference SQL, whether row order is part of the result)
CASES = {
    "line_count": (text.text_line_count_job, text.LINE_COUNT_SQL, False),
    "word_frequencies": (text.text_word_frequencies_job, text.WORD_FREQUENCIES_SQL, False),
    "hyphen_total": (text.text_hyphen_word_total_job, text.HYPHEN_WORD_TOTAL_SQL, False),
    "space_total": (text.text_space_word_total_job, text.SPACE_WORD_TOTAL_SQL, False),
    "tokenize": (text.tokenize_lines_job, text.TOKENIZE_LINES_SQL, False),
    "per_file": (text.word_totals_per_file_job, text.WORD_TOTALS_PER_FILE_SQL, False),
    "top_words": (text.top_words_job, text.TOP_WORDS_SQL, True),
    "document_frequency": (text.word_document_frequency_job, text.WORD_DOCUMENT_FREQUENCY_SQL, False),
    "student_overview": (students.student_overview_job, students.STUDENT_OVERVIEW_SQL, False),
    "grade_reports": (students.student_grade_reports_job, students.STUDENT_GRADE_REPORTS_SQL, False),
    "intersection": (students.student_average_intersection_job, students.STUDENT_AVERAGE_INTERSECTION_SQL, False),
    "avg_by_student": (students.average_marks_by_student_job, students.AVERAGE_MARKS_BY_STUDENT_SQL, False),
    "grade_average_list": (students.grade_average_list_job, students.GRADE_AVERAGE_LIST_SQL, False),
    "grade2_count": (students.grade2_above_50_count_job, students.GRADE2_ABOVE_50_COUNT_SQL, False),
    "students_per_grade": (students.distinct_students_per_grade_job, students.DISTINCT_STUDENTS_PER_GRADE_SQL, False),
    "regression": (students.marks_age_regression_job, students.MARKS_AGE_REGRESSION_SQL, False),
    "trips_per_year": (travel.trips_per_year_job, travel.TRIPS_PER_YEAR_SQL, False),
    "distance_per_traveller": (travel.distance_per_traveller_year_job, travel.DISTANCE_PER_TRAVELLER_YEAR_SQL, False),
    "top_traveller": (travel.top_traveller_job, travel.TOP_TRAVELLER_SQL, True),
    "destination_visits": (travel.destination_visits_job, travel.DESTINATION_VISITS_SQL, True),
    "top_destination": (travel.top_destination_job, travel.TOP_DESTINATION_SQL, True),
    "air_route_revenue": (travel.air_route_revenue_job, travel.AIR_ROUTE_REVENUE_SQL, True),
    "air_spend": (travel.traveller_air_spend_job, travel.TRAVELLER_AIR_SPEND_SQL, True),
    "age_group_distance": (travel.age_group_distance_job, travel.AGE_GROUP_DISTANCE_SQL, True),
    "priced_trips": (travel.priced_traveller_trips_job, travel.PRICED_TRAVELLER_TRIPS_SQL, False),
    "age_groups": (travel.traveller_age_groups_job, travel.TRAVELLER_AGE_GROUPS_SQL, False),
    "best_route": (travel.best_air_route_per_year_job, travel.BEST_AIR_ROUTE_PER_YEAR_SQL, False),
    "top_band": (travel.top_age_group_per_year_job, travel.TOP_AGE_GROUP_PER_YEAR_SQL, False),
    "air_travellers": (travel.air_travellers_per_year_job, travel.AIR_TRAVELLERS_PER_YEAR_SQL, False),
    "air_distance": (travel.air_distance_per_traveller_year_job, travel.AIR_DISTANCE_PER_TRAVELLER_YEAR_SQL, False),
    "yearly_summary": (travel.traveller_yearly_summary_job, travel.TRAVELLER_YEARLY_SUMMARY_SQL, False),
    "route_popularity": (travel.route_popularity_job, travel.ROUTE_POPULARITY_SQL, False),
    "unpriced": (travel.unpriced_trips_job, travel.UNPRICED_TRIPS_SQL, False),
    "orphan_trips": (travel.orphan_trips_job, travel.ORPHAN_TRIPS_SQL, False),
    "namesakes": (travel.namesake_travellers_job, travel.NAMESAKE_TRAVELLERS_SQL, False),
    "preview": (travel.preview_trips_job, travel.PREVIEW_TRIPS_SQL, True),
    "medal_reports": (sports.medal_reports_job, sports.MEDAL_REPORTS_SQL, False),
    "medal_table": (sports.medal_table_by_country_job, sports.MEDAL_TABLE_BY_COUNTRY_SQL, False),
    "deviations": (sensors.temperature_deviations_job, sensors.DEVIATIONS_BY_COUNTRY_SQL, False),
    "flag": (sensors.flag_hvac_readings_job, sensors.FLAG_READINGS_SQL, False),
    "located": (sensors.located_hvac_readings_job, sensors.LOCATED_READINGS_SQL, False),
    "temp_change": (sensors.temperature_change_check_job, sensors.TEMPERATURE_CHANGE_SQL, False),
    "deviation_rate": (sensors.country_deviation_rate_job, sensors.COUNTRY_DEVIATION_RATE_SQL, False),
    "building_ranking": (sensors.building_deviation_ranking_job, sensors.BUILDING_DEVIATION_RANKING_SQL, False),
    "hourly": (sensors.hourly_deviation_counts_job, sensors.HOURLY_DEVIATION_COUNTS_SQL, False),
    "late_audit": (sensors.late_reading_audit_job, sensors.LATE_READING_AUDIT_SQL, False),
    "orphan_readings": (sensors.orphan_hvac_readings_job, sensors.ORPHAN_HVAC_READINGS_SQL, False),
    "fixed_width": (feeds.parse_headerless_feeds_job, feeds.PARSE_HEADERLESS_FEEDS_SQL, False),
    "student_feed": (feeds.load_student_feed_job, feeds.LOAD_STUDENT_FEED_SQL, False),
    "holiday_feed": (feeds.load_holiday_feed_job, feeds.LOAD_HOLIDAY_FEED_SQL, False),
    "line_audit": (feeds.feed_line_audit_job, feeds.FEED_LINE_AUDIT_SQL, False),
    "measure_audit": (feeds.unreadable_measure_audit_job, feeds.UNREADABLE_MEASURE_AUDIT_SQL, False),
    "keywords": (text.file_keywords_job, text.FILE_KEYWORDS_SQL, False),
    "report_cards": (students.student_report_cards_job, students.STUDENT_REPORT_CARDS_SQL, False),
    "profiles": (sports.player_profiles_job, sports.PLAYER_PROFILES_SQL, False),
    "clean_trips": (trips.conform_trips_job, trips.CONFORM_TRIPS_SQL, False),
    "retention": (trips.traveller_retention_job, trips.TRAVELLER_RETENTION_SQL, False),
    "recommendations": (trips.destination_recommendations_job, trips.DESTINATION_RECOMMENDATIONS_SQL, False),
    "anomalies": (anomalies.temperature_anomalies_job, anomalies.TEMPERATURE_ANOMALIES_SQL, False),
    "incidents": (incidents.deviation_incidents_job, incidents.DEVIATION_INCIDENTS_SQL, False),
    "count_revisions": (incidents.deviation_count_revisions_job, incidents.DEVIATION_COUNT_REVISIONS_SQL, False),
    "careers": (sports.athlete_careers_job, sports.ATHLETE_CAREERS_SQL, False),
    "revenue_rollup": (travel.route_revenue_rollup_job, travel.ROUTE_REVENUE_ROLLUP_SQL, False),
    "sql_deviations": (sensors.sql_temperature_deviations_job, sensors.DEVIATIONS_BY_COUNTRY_SQL, False),
    "student_feed_reports": (from_feeds.student_feed_grade_reports_job, from_feeds.STUDENT_FEED_GRADE_REPORTS_SQL,
                             False),
    "holiday_feed_revenue": (from_feeds.holiday_feed_air_route_revenue_job,
                             from_feeds.HOLIDAY_FEED_AIR_ROUTE_REVENUE_SQL, False),
}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_report_matches_reference_sql(spark, request, folder, case):
    tables_dir = request.getfixturevalue(folder)
    job, sql, ordered = CASES[case]
    got = [tuple(r) for r in job(spark, tables_dir).collect()]
    assert_same_rows(got, duck_rows(sql, tables_dir), ordered=ordered)
