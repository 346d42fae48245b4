"""Tests comparing the distributed algorithms with brute force on small synthetic inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from housebook.operators import spelling
from housebook.operators.components import connected_components
from housebook.operators.neighbours import count_neighbours
from housebook.operators.ordering import with_cumulative_counts, with_previous_row
from housebook.operators.quantiles import exact_quantiles
from housebook.operators.spelling import find_single_edit_pairs
from tests.support import assert_same_rows, get_physical_plan, to_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_cumulative_counts_span_partitions(spark):
    rng = random.Random(1)
    rows = [
        (g, v, rng.randint(1, 9))
        for g, n in (("a", 300), ("b", 1), (None, 60))
        for v in range(n)
    ]
    result_df = with_cumulative_counts(
        table(spark, rows, "g", "v", "count"), ["g"], "v"
    )
    expected = [
        (
            g,
            v,
            n,
            sum(m for h, w, m in rows if h == g and w <= v),
            sum(m for h, _, m in rows if h == g),
        )
        for g, v, n in rows
    ]
    assert_same_rows(to_tuples(result_df), expected)


def test_previous_row_lookup_spans_partitions(spark):
    rows = [
        (g, 3 * n, f"{g}{n}")
        for g, size in (("a", 300), ("b", 1), ("c", 40))
        for n in range(size)
    ]
    result_df = with_previous_row(
        table(spark, rows, "g", "t", "name"), ["g"], ["t"], ["name"]
    )
    expected = [(name, f"{g}{t // 3 - 1}" if t else None) for g, t, name in rows]
    assert_same_rows(to_tuples(result_df.select("name", "previous.name")), expected)


@pytest.mark.parametrize("bins", [8, 4096])
def test_quantiles_are_exact_across_distributions(spark, bins):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(200)
        ],
        "tight": [55 + rng.random() * 1e-9 for _ in range(500)] + [-1e8],
        "tied": [0.0, -0.0] * 200 + [1e-5, 2e-5],
        "single": [7.0],
    }
    quantiles = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "top": Fraction(1)}
    df = table(
        spark, [(g, v) for g, values in groups.items() for v in values], "g", "v"
    )
    expected = {
        (
            g,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for g, values in groups.items()
    }
    assert set(to_tuples(exact_quantiles(df, ["g"], "v", quantiles, bins))) == expected


@pytest.mark.parametrize("remainder_links", [0, 300, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, remainder_links):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(4800, 5000)),
        *((rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(160)),
        (9000, 9000),
        *[(7001, 7000)] * 3,
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b] | {a, b}
            component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(table(spark, edges, "a", "b"), remainder_links)
    assert sorted(to_tuples(result_df)) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def brute_force_neighbours(points, radius_m):
    lat, lon = np.radians(points).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_m = 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    np.fill_diagonal(distances_m, np.inf)
    counts = (distances_m <= radius_m).sum(axis=1).tolist()
    min_distances = distances_m.min(axis=1).tolist()
    return [
        (*point, count, min_distance if count else None)
        for point, (count, min_distance) in dict(
            zip(points, zip(counts, min_distances))
        ).items()
    ]


@pytest.mark.parametrize("crowd", [8, 10**6])
def test_neighbours_in_dense_clusters_across_antimeridian_and_at_pole(spark, crowd):
    rng = random.Random(4)

    def generate_cluster(lat, lon, spread, size):
        return [
            (
                lat + rng.uniform(-spread, spread),
                (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for _ in range(size)
        ]

    points = [
        *generate_cluster(55, 37, 0.0008, 400),
        *generate_cluster(55, 37, 0.00002, 150),
        *generate_cluster(55, 37, 0.01, 150),
        *generate_cluster(-10, 180, 0.0006, 100),
        *((89.9997, rng.uniform(-180, 180)) for _ in range(40)),
        *[(55.0001, 37.0)] * 50,
        (1.0, 1.0),
    ]
    result_df = count_neighbours(
        table(spark, points, "latitude", "longitude"), 50, crowd
    )
    assert_same_rows(to_tuples(result_df), brute_force_neighbours(points, 50))


def is_one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def generate_all_words(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("crowded", [spelling.CROWDED_BLOCK, 6])
def test_finds_each_single_edit_pair_exactly_once(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED_BLOCK", crowded)
    rng = random.Random(5)
    blocks = {
        "letters": rng.sample(generate_all_words("аб😀", 5), 200),
        "long": [
            *generate_all_words("аб😀", 2)[:5],
            "я" * 3000,
            "я" * 1500 + "ю" + "я" * 1500,
        ],
        "numbers": rng.sample(generate_all_words("аб01٣", 4), 400),
    }
    rows = [(block, word) for block, words in blocks.items() for word in words]
    pairs_df = find_single_edit_pairs(table(spark, rows, "block", "w"), ["block"], "w")
    expected = [
        (block, a, b)
        for block, words in blocks.items()
        for a, b in combinations(sorted(words), 2)
        if is_one_edit_apart(a, b) and re.findall(r"\d+", a) == re.findall(r"\d+", b)
    ]
    assert Counter(to_tuples(pairs_df.select("block", "a.w", "b.w"))) == Counter(
        expected
    )


def test_deletion_variants_are_not_shuffled_and_only_single_edit_matches_are_looked_up(
    spark, monkeypatch
):
    lookup_dfs, join_lookup = [], spelling.join_lookup

    def capture_lookup(df, lookup_df, *args):
        lookup_dfs.append(lookup_df)
        return join_lookup(df, lookup_df, *args)

    monkeypatch.setattr(spelling, "join_lookup", capture_lookup)
    words = "мира 1", "мура 1", "мира 2а", "мира 3б", "анны 4", "миар 1"
    pairs_df = find_single_edit_pairs(
        table(spark, product("t", words), "block", "w"), ["block"], "w"
    )
    assert to_tuples(pairs_df.select("a.w", "b.w")) == [("мира 1", "мура 1")]
    assert not re.search("Exchange.*_remainder", get_physical_plan(lookup_dfs[-1]))
    assert lookup_dfs[-1].count() == 2


def test_connected_components_cleans_up_intermediate_scratch_data(spark, shared_dir):
    paths_before = set(shared_dir.glob("*/*"))
    edges_df = spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    assert {row.component for row in connected_components(edges_df, 5).collect()} == {0}
    assert len(set(shared_dir.glob("*/*")) - paths_before) == 1
