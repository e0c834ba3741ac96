"""Learned reports: held-out quality on data with a planted signal, and shape on the real tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tabulon.plans import models
from tabulon.sources import read_table


def test_deviation_model_finds_a_planted_signal(spark):
    # Made-up readings: older systems deviate far more often.
    rng = random.Random(3)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(4000):
        system = rng.randint(1, 20)
        age = rng.randint(1, 30)
        deviates = rng.random() < (0.8 if age > 20 else 0.1)
        target = 70
        actual = target + (9 if deviates else rng.randint(-3, 3))
        t = start + timedelta(minutes=17 * i)
        rows.append((i, i % 30, t, t, system, age, target, actual))
    hvac = spark.createDataFrame(rows, "reading_id bigint, BuildingID bigint, ReadingTime timestamp_ntz, "
                                       "ReceivedAt timestamp_ntz, SystemID int, SystemAge int, TargetTemp int, "
                                       "ActualTemp int")
    buildings = spark.createDataFrame([(b, f"M{b}", 20, "P", "C" + str(b % 3)) for b in range(30)],
                                      "BuildingID bigint, BuildingMgr string, BuildingAge int, HVACproduct string, "
                                      "Country string")
    scored = models.deviation_risk_model(buildings, hvac)
    assert scored.count() == 4000
    assert models.evaluate_classifier(scored, "deviation_probability", "deviated") > 0.6


def test_medal_model_finds_a_planted_signal(spark):
    # Made-up medal records: one sport wins gold far more often.
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        sport = rng.choice(["judo", "rowing", "fencing"])
        gold = rng.random() < (0.7 if sport == "judo" else 0.1)
        rows.append((f"f{i}", f"l{i}", sport, "gold" if gold else "bronze", str(rng.randint(18, 40)),
                     str(rng.randint(1990, 2020)), rng.choice(["USA", "KEN"])))
    medals = spark.createDataFrame(rows, "firstname string, lastname string, sports string, medal_type string, "
                                         "age string, year string, country string")
    scored = models.medal_outcome_model(medals)
    assert scored.count() == 3000
    assert models.evaluate_classifier(scored, "gold_probability", "is_gold") > 0.7


def test_traveller_segments_cover_every_traveller(spark, mid_dir):
    travellers = read_table(spark, mid_dir, "travellers")
    trips = read_table(spark, mid_dir, "trips")
    segments = models.traveller_segments(travellers, trips)
    rows = segments.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["id"] for r in travellers.collect()}
    assert {r["segment"] for r in rows} <= set(range(models.SEGMENTS))
    assert all(0.0 <= r["air_share"] <= 1.0 for r in rows)
