"""Hand-written inputs with known answers, one block per subject.

The rows are small and made up for the tests; they cover the edge cases of
each report (exact text matches, boundaries, nulls, namesakes, ties).
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows
from tabulon.plans import anomalies, sensors, sports, students, text, travel, trips


@pytest.fixture(scope="module")
def lines(spark):
    rows = ["to be  or", " to be ", "", "   ", "a-b--c-", "To be"]
    return spark.createDataFrame(
        [("f1" if i < 3 else "f2", i + 1, x) for i, x in enumerate(rows)],
        "file_name string, line_no bigint, line string",
    )


def test_text_reports(spark, lines):
    assert text.line_count(lines).collect()[0][0] == 6
    assert text.word_total(lines, "-").collect()[0][0] == 9
    assert text.word_total(lines, " ").collect()[0][0] == 11
    assert_same_rows(
        text.word_frequencies(lines).collect(),
        [("", 3), ("be", 3), ("to", 2), ("To", 1), ("or", 1), ("a-b--c-", 1)],
    )
    per_file = text.word_totals_per_file(lines).collect()
    assert_same_rows(per_file, [("f1", 3, 8, 3), ("f2", 3, 3, 6)])
    assert text.tokenize_lines(lines).count() == 11
    top = text.top_words(lines, 3).collect()
    assert [tuple(r) for r in top] == [(1, "", 3), (2, "be", 3), (3, "to", 2)]
    assert_same_rows(
        text.word_document_frequency(lines).collect(),
        [("", 1, 3), ("be", 2, 3), ("to", 1, 2), ("To", 1, 1), ("or", 1, 1), ("a-b--c-", 1, 1)],
    )


def test_text_reports_on_empty_input(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    assert text.line_count(empty).collect()[0][0] == 0
    assert text.word_total(empty, " ").collect()[0][0] == 0
    assert text.word_total(empty, "-").collect()[0][0] == 0
    assert text.word_frequencies(empty).count() == 0


@pytest.fixture(scope="module")
def student(spark):
    rows = [
        ("Mathew", "science", "grade-3", "55", "12"),
        ("Mathew", "history", "grade-2", "55", "13"),
        ("Mathew", "maths", "grade-2", "55.0", "13"),
        ("Ana", "maths", "grade-1", "80", "11"),
        ("Ana", "science", "grade-2", "50", "12"),
        ("Bo", "history", "grade-2", "70", "13"),
        ("Bo", "maths", "grade-2", "n/a", "13"),
    ]
    return spark.createDataFrame(rows, "name string, subject string, grade string, marks string, age string")


def test_student_reports(student):
    assert tuple(students.student_overview(student).first()) == (7, 3, 2)
    assert_same_rows(students.records_per_grade(student).collect(),
                     [("grade-1", 1), ("grade-2", 5), ("grade-3", 1)])
    assert_same_rows(students.average_marks(student, "name", "grade").collect(), [
        ("Ana", "grade-1", 80.0), ("Ana", "grade-2", 50.0), ("Bo", "grade-2", 70.0),
        ("Mathew", "grade-2", 55.0), ("Mathew", "grade-3", 55.0)])
    assert_same_rows(students.average_marks(student, "subject").collect(),
                     [("history", 62.5), ("maths", 67.5), ("science", 52.5)])
    assert_same_rows(students.students_above(student).collect(), [("Bo", 70.0), ("Mathew", 55.0)])
    assert_same_rows(students.average_marks(student, "name").collect(),
                     [("Ana", 65.0), ("Bo", 70.0), ("Mathew", 55.0)])
    assert_same_rows(students.grade_average_list(student).collect(), [
        ("Ana", 50.0), ("Ana", 80.0), ("Bo", 70.0), ("Mathew", 55.0), ("Mathew", 55.0)])
    assert_same_rows(students.average_intersection(student).collect(), [("Bo", 70.0), ("Mathew", 55.0)])
    assert students.grade2_above_50_count(student).first()[0] == 2
    assert_same_rows(students.distinct_students_per_grade(student).collect(),
                     [("grade-1", 1, 1), ("grade-2", 3, 5), ("grade-3", 1, 1)])


def test_grade_reports_tagged(student):
    rows = students.grade_reports(student).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r["report"], []).append(tuple(r)[1:])
    assert_same_rows(by_report["records_per_grade"], [
        (None, None, "grade-1", 1, None), (None, None, "grade-2", 5, None), (None, None, "grade-3", 1, None)])
    assert_same_rows(by_report["avg_by_subject_grade"], [
        (None, "history", "grade-2", None, 62.5), (None, "maths", "grade-1", None, 80.0),
        (None, "maths", "grade-2", None, 55.0), (None, "science", "grade-2", None, 50.0),
        (None, "science", "grade-3", None, 55.0)])
    assert_same_rows(by_report["grade2_above_50"], [("Bo", None, None, None, 70.0),
                                                     ("Mathew", None, None, None, 55.0)])
    assert len(by_report["avg_by_name_grade"]) == 5 and len(by_report["avg_by_subject"]) == 3


def test_intersection_with_nulls_and_message(spark):
    rows = [(None, "a", "g1", "x", "1"), (None, "a", "g2", None, "1"), ("Zed", "a", "g1", "60", "1"),
            ("Zed", "a", "g2", "70", "1"), ("Yu", "a", None, "40", "1")]
    df = spark.createDataFrame(rows, "name string, subject string, grade string, marks string, age string")
    result = students.average_intersection(df)
    assert_same_rows(result.collect(), [(None, None), ("Yu", 40.0)])
    assert students.intersection_message(result).first()[0] == "2 names have a common average"
    empty = students.average_intersection(df.where("name = 'Zed'"))
    assert students.intersection_message(empty).first()[0] == "No common average exists"


@pytest.fixture(scope="module")
def travel_tables(spark):
    users = spark.createDataFrame(
        [("1", "Ana", "19"), ("2", "Bo", "20"), ("3", "Cy", "35"), ("4", "Ana", "36"), ("5", "Di", "unknown")],
        "id string, name string, age string")
    fares = spark.createDataFrame([("airplane", "10"), ("train", "2")], "transport_mode string, cost_per_unit string")
    trips = spark.createDataFrame([
        ("1", "AAA", "BBB", "airplane", "100", "2000"),
        ("4", "AAA", "BBB", "airplane", "200", "2000"),
        ("2", "BBB", "CCC", "train", "300", "2000"),
        ("3", "CCC", "AAA", "airplane", "50", "2001"),
        ("5", "AAA", "CCC", "bus", "20", "2001"),
        ("9", "CCC", "BBB", "airplane", "70", "2001"),
    ], "id string, source string, destination string, transport_mode string, distance string, year string")
    return users, trips, fares


def test_travel_reports(travel_tables):
    users, trips, fares = travel_tables
    assert_same_rows(travel.trips_per_year(trips).collect(), [("2000", 3), ("2001", 3)])
    assert_same_rows(travel.distance_per_traveller_year(users, trips).collect(), [
        ("Ana", "2000", 300.0), ("Bo", "2000", 300.0), ("Cy", "2001", 50.0), ("Di", "2001", 20.0)])
    assert_same_rows(travel.top_traveller(users, trips).collect(), [("Ana", 300.0)])
    assert_same_rows(travel.destination_visits(trips).collect(), [("BBB", 3), ("CCC", 2), ("AAA", 1)],
                     ordered=True)
    assert_same_rows(travel.top_destination(trips).collect(), [("BBB",)])
    assert_same_rows(travel.air_route_revenue(trips, fares).collect(), [
        ("AAA", "BBB", "2000", 3000.0), ("CCC", "BBB", "2001", 700.0), ("CCC", "AAA", "2001", 500.0)],
        ordered=True)
    assert_same_rows(travel.traveller_air_spend(users, trips, fares).collect(), [
        ("Ana", "2000", 3000.0), ("Cy", "2001", 500.0)], ordered=True)
    assert_same_rows(travel.age_group_distance(users, trips).collect(), [
        ("2000", "BETWEEN 20 & 35", 300.0), ("2000", "ABOVE 35", 200.0), ("2000", "BELOW 20", 100.0),
        ("2001", "BETWEEN 20 & 35", 70.0)], ordered=True)
    assert_same_rows(travel.best_air_route_per_year(trips, fares).collect(), [
        ("2000", "AAA", "BBB", 3000.0), ("2001", "CCC", "BBB", 700.0)])
    assert_same_rows(travel.top_age_group_per_year(users, trips).collect(), [
        ("2000", "BETWEEN 20 & 35", 300.0), ("2001", "BETWEEN 20 & 35", 70.0)])
    assert_same_rows(travel.unpriced_trips(trips, fares).collect(), [("bus", 1)])
    assert_same_rows(travel.orphan_trips(users, trips).collect(), [("9", 1)])
    assert_same_rows(travel.namesake_travellers(users).collect(), [("Ana", 2, ("1", "4"))])
    assert_same_rows(travel.air_travellers_per_year(trips).collect(), [("2000", 2), ("2001", 2)])


def test_fare_listed_twice_doubles_air_revenue(spark, travel_tables):
    users, trips, fares = travel_tables
    doubled = fares.unionByName(fares.where("transport_mode = 'airplane'"))
    got = {(r[0], r[1], r[2]): r[3] for r in travel.route_revenue(trips, doubled).collect()}
    assert got[("AAA", "BBB", "2000")] == 6000.0


def test_top_traveller_ties_and_empty(spark, travel_tables):
    users, trips, fares = travel_tables
    tie = trips.where("id IN ('2', '3')")
    assert_same_rows(travel.top_traveller(users, tie).collect(), [("Bo", 300.0)])
    assert travel.top_traveller(users, trips.where("id = '9'")).count() == 0


@pytest.fixture(scope="module")
def medals(spark):
    rows = [
        ("alex", "ray", "judo", "gold", "32", "2016", "USA"),
        ("bo", "lin", "judo", "gold", "31", "2017", "IND"),
        ("c", "oak", "rowing", "silver", "32", "2016", "USA"),
        ("dee", "fox", "rowing", "silver", "31", "2017", "KEN"),
        ("eli", "ash", "judo", " gold", "40", "2016", "USA"),
        ("fin", "elm", "judo", " silver", "25", "2016", "USA"),
        ("gus", "yew", "rowing", "bronze", "n/a", "2017", "USA"),
    ]
    return spark.createDataFrame(
        rows, "firstname string, lastname string, sports string, medal_type string, age string, year string, "
              "country string")


def test_sports_reports(medals):
    assert_same_rows(sports.player_profiles(medals).collect(), [
        ("alex", "ray", "Mr.al ray", "Professional"), ("bo", "lin", "Mr.bo lin", "Amateur"),
        ("c", "oak", "Mr.c oak", "Expert"), ("dee", "fox", "Mr.de fox", "Rookie"),
        ("eli", "ash", "Mr.el ash", "Novice"), ("fin", "elm", "Mr.fi elm", "Novice"),
        ("gus", "yew", "Mr.gu yew", "Novice")])
    assert_same_rows(sports.gold_per_year(medals).collect(), [("2016", 2), ("2017", 1)], ordered=True)
    assert_same_rows(sports.country_medals_by_sport(medals).collect(), [("rowing", 1)])
    assert_same_rows(sports.medal_table_by_country(medals).collect(), [
        ("USA", 2, 2, 1, 5), ("IND", 1, 0, 0, 1), ("KEN", 0, 1, 0, 1)])


@pytest.fixture(scope="module")
def sensor_tables(spark):
    buildings = spark.createDataFrame(
        [(1, "M1", "Chile"), (2, "M2", "Kenya"), (3, "M3", "Japan")],
        "BuildingID bigint, BuildingMgr string, Country string")
    hvac = spark.createDataFrame(
        [(1, 70, 64), (1, 70, 76), (2, 70, 65), (2, 70, 80), (3, 70, 75), (3, 70, None), (9, 70, 50)],
        "BuildingID bigint, TargetTemp int, ActualTemp int")
    return buildings, hvac


def test_sensor_reports(sensor_tables):
    buildings, hvac = sensor_tables
    assert_same_rows(sensors.flag_readings(hvac).collect(), [
        (1, 70, 64, 1), (1, 70, 76, 1), (2, 70, 65, 0), (2, 70, 80, 1), (3, 70, 75, 0),
        (3, 70, None, 0), (9, 70, 50, 1)])
    assert_same_rows(sensors.deviations_by_country(buildings, hvac).collect(), [("Chile", 2), ("Kenya", 1)])


def test_building_listed_twice_counts_twice(spark, sensor_tables):
    buildings, hvac = sensor_tables
    twice = buildings.unionByName(buildings.where("BuildingID = 1"))
    assert_same_rows(sensors.deviations_by_country(twice, hvac).collect(), [("Chile", 4), ("Kenya", 1)])


def test_intersection_operators_agree_with_window_form(student):
    from tabulon.operators import common_rows, has_common_rows

    overall = students.average_marks(student, "name")
    per_grade = students.grade_average_list(student)
    assert_same_rows(common_rows(overall, per_grade).collect(), students.average_intersection(student).collect())
    assert has_common_rows(overall, per_grade).first()[0] is True
    assert has_common_rows(overall.where("name = 'Ana'"), per_grade).first()[0] is False


def test_travel_bundle_agrees_with_each_report(spark, mid_dir):
    from tabulon.sources import Tables

    t = Tables(spark, mid_dir)
    users, trips, fares = t.travellers, t.trips, t.fares
    bundle = travel.travel_reports(users, trips, fares).collect()
    by_report = {}
    for r in bundle:
        by_report.setdefault(r["report"], []).append(r)

    def pick(report, keys):
        return [tuple(r[k] for k in keys) + (r["metric"],) for r in by_report.get(report, [])]

    assert_same_rows(pick("trips_per_year", ["year"]), travel.trips_per_year(trips).collect())
    assert_same_rows(pick("distance_per_traveller_year", ["name", "year"]),
                     travel.distance_per_traveller_year(users, trips).collect())
    assert_same_rows(pick("top_traveller", ["name"]), travel.top_traveller(users, trips).collect())
    assert_same_rows(pick("destination_visits", ["destination"]), travel.destination_visits(trips).collect())
    assert_same_rows(pick("air_route_revenue", ["source", "destination", "year"]),
                     travel.air_route_revenue(trips, fares).collect())
    assert_same_rows(pick("traveller_air_spend", ["name", "year"]),
                     travel.traveller_air_spend(users, trips, fares).collect())
    assert_same_rows(pick("age_group_distance", ["year", "age_group"]),
                     travel.age_group_distance(users, trips).collect())
    top = travel.top_destination(trips).first()[0]
    assert [r["destination"] for r in by_report["top_destination"]] == [top]


def test_profiles_with_quarantine_sets_aside_unreadable_ages(spark, medals):
    # Made-up extra records: a gold with an unreadable age, a silver with a fractional age.
    extra = spark.createDataFrame(
        [("hal", "oak", "judo", "gold", "n/a", "2016", "USA"), ("ivy", "elm", "judo", "silver", "32.0", "2016", "KEN"),
         ("jo", "ash", "judo", "gold", None, "2016", "KEN")], medals.schema)
    loaded = sports.profiles_with_quarantine(medals.unionByName(extra))
    assert sorted(r["firstname"] for r in loaded.rejected.collect()) == ["hal", "ivy"]
    profiles = {r["firstname"]: r["proficiency"] for r in loaded.accepted.collect()}
    assert profiles["alex"] == "Professional" and profiles["jo"] is None and "hal" not in profiles
    assert loaded.accepted.count() + loaded.rejected.count() == medals.count() + 3


def test_recommendations_in_parts(spark, small_dir, monkeypatch):
    """Travellers and cities dealt to many tasks, and scored a few at a time, get the same recommendations."""
    monkeypatch.setattr(trips, "VISITS_AT_ONCE", 100)
    monkeypatch.setattr(trips, "PAIRS_AT_ONCE", 500)
    found = trips.destination_recommendations_job(spark, small_dir).collect()
    assert_same_rows(found, duck_rows(trips.DESTINATION_RECOMMENDATIONS_SQL, small_dir))


def test_baselines_of_odd_readings(spark):
    """Copies, gaps, the exact limits of a baseline, moments before 1970, and readings without a building or moment."""
    hour = 3_600_000_000
    moments = [-721 * hour, -720 * hour, -1, 0, 0, 1, 24 * hour, 719 * hour, 720 * hour, 720 * hour, 720 * hour + 1, 1441 * hour]
    rows = [(i, b, m, (i * 7) % 11 - 3) for b in (1, 2) for i, m in enumerate(moments) if b == 1 or i % 3]
    odd = [(90, None, 5, 1), (91, 1, None, 1)]
    readings = spark.createDataFrame(rows + odd, "reading_id bigint, BuildingID bigint, moment bigint, ActualTemp int")
    expected = []
    for i, b, m, t in rows:
        before = [x for _, c, at, x in rows if c == b and m - 720 * hour <= at < m]
        expected.append((i, b, m, t, len(before), sum(before), sum(x * x for x in before)))
    assert_same_rows(anomalies.baselines(readings).collect(), expected)
