"""Graph reports against plain-Python graph algorithms; approximate reports against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tabulon.functions import read_number, split_tokens
from tabulon.operators import graph
from tabulon.operators.lineage import cut_lineage
from tabulon.plans import estimates, network
from tabulon.sources import read_table


@pytest.fixture(scope="module")
def trip_rows(spark, small_dir):
    return read_table(spark, small_dir, "trips").select("id", "source", "destination", "distance", "year").collect()


def _edges(rows):
    return [(r["source"], r["destination"]) for r in rows
            if r["source"] is not None and r["destination"] is not None and r["source"] != r["destination"]]


def _cities(rows):
    return {c for r in rows for c in (r["source"], r["destination"]) if c is not None}


def test_components_of_a_star_settle_in_two_rounds(spark, monkeypatch):
    """Each step that is materialised costs the Spark driver several jobs."""
    steps = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: steps.append(df) or cut_lineage(df))
    edges = spark.createDataFrame([("m", x) for x in "abxyz"] + [("m", "a"), ("p", "q"), ("q", None)], "src string, dst string")
    nodes = spark.createDataFrame([(x,) for x in "abmxyzpqqs"] + [(None,)], "node string")
    found = graph.connected_components(edges, nodes)
    expect = [(x, "a") for x in "abmxyz"] + [("p", "p"), ("q", "p"), ("s", "s"), (None, None)]
    assert_same_rows(found.collect(), expect)
    assert len(steps) <= 4


def test_reachability_matches_bfs(spark, small_dir, trip_rows):
    out = defaultdict(set)
    for a, b in _edges(trip_rows):
        out[a].add(b)
    expect = []
    for start in _cities(trip_rows):
        dist = {start: 0}
        queue = deque([start])
        while queue:
            u = queue.popleft()
            for v in out[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        expect += [(start, v, d) for v, d in dist.items() if v != start]
    got = network.route_reachability_job(spark, small_dir).collect()
    assert_same_rows([tuple(r) for r in got], expect)


def test_components_match_union_find(spark, small_dir, trip_rows):
    parent = {c: c for c in _cities(trip_rows)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in trip_rows:
        a, b = r["source"], r["destination"]
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    expect = [(c, min(group)) for group in members.values() for c in group]
    got = network.city_components_job(spark, small_dir).collect()
    assert_same_rows([tuple(r) for r in got], expect)


def test_rank_matches_power_iteration(spark, small_dir, trip_rows):
    nodes = sorted(_cities(trip_rows))
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    weight = Counter(_edges(trip_rows))
    out_total = Counter()
    for (a, _), w in weight.items():
        out_total[a] += w
    rank = [1.0 / n] * n
    for _ in range(1000):
        dangling = sum(rank[index[c]] for c in nodes if out_total[c] == 0)
        new = [0.15 / n + 0.85 * dangling / n] * n
        for (a, b), w in weight.items():
            new[index[b]] += 0.85 * rank[index[a]] * w / out_total[a]
        moved = sum(abs(x - y) for x, y in zip(new, rank))
        rank = new
        if moved < 1e-15:
            break
    got = {r["city"]: r["rank"] for r in network.destination_rank_job(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for c in nodes:
        assert math.isclose(got[c], rank[index[c]], rel_tol=1e-8, abs_tol=1e-12)


def test_approx_distinct_words_within_ten_percent(spark, mid_dir):
    lines = read_table(spark, mid_dir, "text_lines")
    exact = lines.select(F.explode(split_tokens("line", " ")).alias("w")).distinct().count()
    approx = estimates.approx_distinct_words(lines).first()[0]
    assert abs(approx - exact) <= 0.1 * exact


def test_approx_travellers_per_destination(spark, mid_dir):
    trips = read_table(spark, mid_dir, "trips")
    exact = {r[0]: r[1] for r in trips.groupBy("destination").agg(F.count_distinct("id")).collect()}
    got = {r[0]: r[1] for r in estimates.approx_travellers_per_destination(trips).collect()}
    assert set(got) == set(exact)
    for dest, n in exact.items():
        if n < 100:
            assert got[dest] == n, dest
        else:
            assert abs(got[dest] - n) <= 0.1 * n, dest


def test_approx_counts_empty_string_and_nulls(spark):
    # Made-up trips: an empty-string id is a real id; null ids are not.
    trips = spark.createDataFrame(
        [("", "X"), ("a", "X"), (None, "X"), (None, "Y")], "id string, destination string")
    got = {r[0]: r[1] for r in estimates.approx_travellers_per_destination(trips).collect()}
    assert got == {"X": 2, "Y": 0}


def test_approx_quartiles_rank_condition(spark, mid_dir):
    student = read_table(spark, mid_dir, "student_marks")
    marks = defaultdict(list)
    for r in student.select("subject", read_number("marks").alias("m")).where("m IS NOT NULL").collect():
        marks[r["subject"]].append(r["m"])
    for row in estimates.approx_marks_quantiles(student).collect():
        values = sorted(marks[row["subject"]])
        n = len(values)
        assert row["n"] == n
        for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row["subject"], q, got)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_sampled_distance_is_a_one_percent_sample(spark, data_root):
    trips = read_table(spark, f"{data_root}/sf0.1", "trips")
    result = estimates.sampled_distance_per_year(trips).collect()
    sampled = sum(r["sampled_rows"] for r in result)
    total = trips.count()
    assert abs(sampled - 0.01 * total) <= 5 * math.sqrt(0.01 * total)
    exact = trips.agg(F.sum(read_number("distance"))).first()[0]
    estimate = sum(r["est_total_distance"] or 0.0 for r in result)
    assert abs(estimate - exact) <= 0.15 * exact
