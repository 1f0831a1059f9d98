"""Speeds, service needs and quickest ways of checkpoints."""

import datetime as dt
import heapq

import pytest

from tessera.operators.graph import shortest_paths
from tessera.plans import checkpoints, vehicles

UTC = dt.timezone.utc


def passages(spark, rows):
    full = [(i, plate, puid, dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC), speed)
            for i, plate, puid, day, hour, minute, speed in rows]
    return spark.createDataFrame(full, "clxxbh long, hphm binary, puid string, pass_time timestamp, speed_kmh double")


def test_usual_speed_leaves_out_the_own_day(spark):
    rows = [(1, None, "a", 2, 8, 0, 30.0), (2, None, "a", 2, 8, 59, 50.0), (3, None, "a", 3, 8, 5, 80.0),
            (3, None, "a", 3, 8, 5, 80.0), (4, None, "a", 4, 8, 5, 20.0), (5, None, "a", 4, 9, 0, 70.0),
            (6, None, "a", 4, 8, 5, 0.0), (7, None, "a", 4, 8, 5, 999.9), (8, None, "a", 4, 8, 5, float("nan")),
            (9, None, None, 4, 8, 5, 10.0), (10, None, "b", 4, 8, 5, None)]
    got = {(r.puid, r.hour_start.astimezone(UTC).day, r.hour_start.astimezone(UTC).hour): tuple(r)[2:]
           for r in checkpoints.slowdowns(passages(spark, rows)).collect()}
    assert got == {("a", 2, 8): (2, 40.0, 50.0, 0.8), ("a", 3, 8): (1, 80.0, 100 / 3, 80 / (100 / 3)),
                   ("a", 4, 8): (1, 20.0, 160 / 3, 20 / (160 / 3)), ("a", 4, 9): (1, 70.0, None, None)}


def test_health_finds_silence_within_and_between_hours(spark):
    rows = [(1, b" ab1 ", "a", 2, 8, 0, 30.0), (2, b"\xff", "a", 2, 8, 50, 0.0), (3, None, "a", 2, 9, 0, None),
            (3, None, "a", 2, 9, 0, None), (4, b"0 ", "a", 2, 9, 10, float("nan")), (5, b"AB2", "b", 2, 23, 0, 1.0),
            (6, b"AB2", "b", 4, 1, 0, 1.0), (7, b"AB2", "c", 4, 1, 0, 1000.0), (8, b"AB2", None, 4, 1, 0, 1.0)]
    got = {r.puid: (r.passages, r.unreadable, r.unreadable_share, r.no_speed, r.longest_gap_seconds)
           for r in checkpoints.health(passages(spark, rows)).collect()}
    assert got == {"a": (4, 3, 0.75, 3, 3000.0), "b": (2, 0, 0.0, 0, 26 * 3600.0), "c": (1, 0, 0.0, 1, None)}


def dijkstra(edges, start):
    best, heap = {}, [(0.0, start)]
    while heap:
        distance, vertex = heapq.heappop(heap)
        if vertex not in best:
            best[vertex] = distance
            for src, dst, length in edges:
                if src == vertex:
                    heapq.heappush(heap, (distance + length, dst))
    return best


def assert_paths(paths, edges, start):
    """``paths``: vertex -> (distance, previous)."""
    assert {v: d for v, (d, _) in paths.items()} == pytest.approx(dijkstra(edges, start))
    shortest = {}
    for src, dst, length in edges:
        shortest[src, dst] = min(length, shortest.get((src, dst), length))
    for vertex, (distance, previous) in paths.items():
        if vertex != start:
            assert distance == pytest.approx(paths[previous][0] + shortest[previous, vertex])
        for _ in paths:
            vertex = paths[vertex][1] or vertex
        assert vertex == start


def test_shortest_paths_with_free_circles(spark):
    edges = [("s", "a", 5.0), ("s", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 0.0), ("d", "e", 0.0),
             ("e", "a", 0.0), ("e", "s", 0.0), ("x", "s", 1.0), ("s", "a", 9.0), ("d", "d", 0.0)]
    got = shortest_paths(spark.createDataFrame(edges, "src string, dst string, length double"),
                         spark.createDataFrame([("s",)], "vertex string"))
    assert_paths({r.vertex: (r.distance, r.previous) for r in got.collect()}, edges, "s")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fastest_routes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links = vehicles.checkpoint_trips(spark, data_dir).collect()
    count = {}
    for r in links:
        count[r.src_puid] = count.get(r.src_puid, 0) + r.trips
    got = {r.puid: (r.seconds, r.previous_puid) for r in checkpoints.fastest_routes(spark, data_dir).collect()}
    assert bool(got) == bool(links)
    if links:
        assert_paths(got, [(r.src_puid, r.dst_puid, r.mean_seconds) for r in links], min(count, key=lambda p: (-count[p], p)))


def test_no_links_give_no_routes(spark):
    none = spark.createDataFrame([], "src string, dst string, length double")
    assert shortest_paths(none, none.select("src").withColumnRenamed("src", "vertex")).count() == 0
