import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from roadplume.operators import dissolve, line_union
from roadplume.plans import spatial
from roadplume.sources import geojson
from tests.builders import METRES, make_df, road
from tests.comparing import collect_sorted_rows, read_geojson_features

A, B, C = (0, 0), (30, 40), (30, 100)


def test_dissolve_deduplicates_only_identical_lines(spark):
    roads = [
        (*road(5, [A, B], [B, C], name="High St", road_class="rd01"), 7.5, 50.0),
        road(3, [A, B], name="High St"),
        road(4, [B, A], name="High St", road_class="rd04"),
        road(6, [A, B], name="High St "),
        road(7, name=""),
        (8, "", None, None),
        road(9, [A, B]),
    ]
    roads_df = make_df(spark, "roads", roads)
    assert collect_sorted_rows(dissolve.summarise_by_name(roads_df, METRES)) == [
        ("", 7, None, None, None, 2, 0, 0, 0),
        ("High St", 3, "rd04", 7.5, 50, 3, 3, 6, 160),
        ("High St ", 6, None, None, None, 1, 1, 2, 50),
    ]
    assert collect_sorted_rows(
        dissolve.dissolve(roads_df), "road_name", "geometry"
    ) == [
        ("", []),
        ("High St", [[A, B], [B, A], [B, C]]),
        ("High St ", [[A, B]]),
    ]


def test_road_with_over_a_million_vertices_dissolves_without_double_counting(
    spark, tmp_path
):
    vertices_expr = "transform(sequence(1, 1000), i -> named_struct('x', double(i), 'y', double(id)))"
    roads_df = spark.range(1100).selectExpr(
        "id AS road_id", "'Ring' AS road_name", f"array({vertices_expr}) AS geometry"
    )
    totals_df = make_df(spark, "road_name string, total_t double", [("Ring", 730)])
    geojson.write_layer(
        dissolve.dissolve(roads_df, totals_df, geojson.LINE_JSON_EXPR),
        f"{tmp_path}/map",
    )
    (feature,) = read_geojson_features(tmp_path / "map")
    assert feature["properties"] == {"road_name": "Ring", "total_t": 730}
    assert [line[-1] for line in feature["geometry"]["coordinates"]] == [
        [1000, road_id] for road_id in range(1100)
    ]


def test_dissolve_raises_when_feature_exceeds_vertex_limit(spark, monkeypatch):
    monkeypatch.setattr(dissolve, "MAX_FEATURE_VERTICES", 3)
    duplicates = [road(i, [A, B], name="Ring") for i in range(5)]
    assert dissolve.dissolve(make_df(spark, "roads", duplicates)).count() == 1
    with pytest.raises(dissolve.FeatureTooLargeError, match="'Ring' have 4 vertices"):
        dissolve.dissolve(
            make_df(spark, "roads", [*duplicates, road(9, [B, C], name="Ring")])
        )


def test_dissolve_by_name_writes_geojson_layer(spark, small_dir, tmp_path):
    summary = spatial.dissolve_by_name(spark, small_dir, tmp_path).collect()

    def count_lines(geom):
        return (
            0
            if not geom
            else 1 if geom["type"] == "LineString" else len(geom["coordinates"])
        )

    features = read_geojson_features(tmp_path / "named_roads")
    line_counts = sorted(
        (f["properties"]["road_name"], count_lines(f["geometry"])) for f in features
    )
    assert line_counts == sorted((row.road_name, row.n_lines) for row in summary)


def union(spark, roads):
    lines_df = line_union.union_by_name(make_df(spark, "roads", roads))
    sorted_rows = collect_sorted_rows(
        lines_df, "road_id", "line_no", "piece_no", "road_name", "geometry"
    )
    return [
        (name, [tuple(p) for p in geometry[0]]) for *_, name, geometry in sorted_rows
    ]


def lattice_to_degrees(path):
    """Convert lattice points to degrees, about 25 m apart and exactly representable as doubles."""
    return [(117 + x / 4096, 35 + y / 4096) for x, y in path]


def degrees_to_lattice(path):
    return [(round((x - 117) * 4096, 4), round((y - 35) * 4096, 4)) for x, y in path]


def test_union_merges_overlaps_and_splits_at_intersections(spark):
    named_paths = [
        ("cross", [(0, 0), (1, 1), (4, 4)]),
        ("cross", [(0, 4), (4, 0)]),
        ("overlap", [(0, 0), (6, 0)]),
        ("overlap", [(9, 0), (4, 0)]),
        ("twice", [(0, 0), (1, 2), (5, 2)]),
        ("twice", [(5, 2), (1, 2), (1, 2), (0, 0)]),
        ("tee", [(0, 0), (4, 0)]),
        ("tee", [(2, 3), (2, 0)]),
        ("dot", [(1, 1), (1, 1)]),
        (None, [(0, 0), (4, 4)]),
    ]
    roads = [
        road(i, lattice_to_degrees(path), name=name)
        for i, (name, path) in enumerate(named_paths)
    ]
    assert [(name, degrees_to_lattice(path)) for name, path in union(spark, roads)] == [
        ("cross", [(0, 0), (1, 1), (2, 2)]),
        ("cross", [(2, 2), (4, 4)]),
        ("cross", [(0, 4), (2, 2)]),
        ("cross", [(2, 2), (4, 0)]),
        ("overlap", [(0, 0), (4, 0), (6, 0)]),
        ("overlap", [(9, 0), (6, 0)]),
        ("twice", [(0, 0), (1, 2), (5, 2)]),
        ("tee", [(0, 0), (2, 0)]),
        ("tee", [(2, 0), (4, 0)]),
        ("tee", [(2, 3), (2, 0)]),
    ]


def split_segments_exactly(paths):
    """Split segments at all pairwise intersections using exact arithmetic."""
    edges = [(a, b) for path in paths for a, b in pairwise(path) if a != b]
    segments = set()
    for (x, y), (x1, y1) in edges:
        dx, dy, split_fractions = x1 - x, y1 - y, set()
        for (u, v), (u1, v1) in edges:
            du, dv = u1 - u, v1 - v
            if cross := dx * dv - dy * du:
                if 0 <= Fraction((u - x) * dy - (v - y) * dx, cross) <= 1:
                    split_fractions.add(Fraction((u - x) * dv - (v - y) * du, cross))
            elif (u - x) * dy == (v - y) * dx:
                for a, b in ((u, v), (u1, v1)):
                    split_fractions.add(
                        Fraction((a - x) * dx + (b - y) * dy, dx**2 + dy**2)
                    )
        points = [
            (x + t * dx, y + t * dy) for t in sorted(split_fractions) if 0 <= t <= 1
        ]
        segments.update(frozenset(pair) for pair in pairwise(points))
    return segments


def test_union_matches_exact_arithmetic_in_dense_cell(spark):
    rng = random.Random(11)
    paths = [
        [(rng.randint(0, 5), rng.randint(0, 5)) for _ in range(4)] for _ in range(35)
    ]
    lines = union(
        spark,
        [
            road(i, lattice_to_degrees(path), name="maze")
            for i, path in enumerate(paths)
        ],
    )
    actual = [pair for _, path in lines for pair in pairwise(path)]
    expected = split_segments_exactly(paths)

    assert len(actual) == len(expected)
    length = sum(math.dist(*pair) for pair in actual) * 4096
    assert length == pytest.approx(sum(math.dist(*pair) for pair in expected))
    vertex_degree = Counter(vertex for pair in actual for vertex in pair)
    assert len(vertex_degree) == len({vertex for pair in expected for vertex in pair})
    assert all(vertex_degree[vertex] == 2 for _, path in lines for vertex in path[1:-1])


def test_union_length_does_not_exceed_dissolved_length(spark, small_dir):
    dissolved_lengths = dict(
        collect_sorted_rows(
            spatial.dissolve_by_name(spark, small_dir), "road_name", "length_m"
        )
    )
    union_lengths = defaultdict(float)
    edge_counts = Counter()
    for row in spatial.union_roads_by_name(spark, small_dir).collect():
        union_lengths[row.road_name] += row.length_m
        path = map(tuple, json.loads(row.geometry)["coordinates"])
        edge_counts.update((row.road_name, frozenset(pair)) for pair in pairwise(path))
    assert set(union_lengths) == {
        name for name, length in dissolved_lengths.items() if length > 0
    }
    assert set(edge_counts.values()) == {1}
    for name, length in union_lengths.items():
        assert (
            dissolved_lengths[name] / 2 - 1e-3
            <= length
            <= dissolved_lengths[name] + 1e-3
        )
