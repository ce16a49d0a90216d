"""Tests for fuzzy name matching and connected components against brute-force implementations."""

import random
from functools import cache

from remitmill.operators.components import label_components
from remitmill.operators.matching import match_accounts
from tests.support import make_df, collect_sorted_rows

LETTERS = "AB😀"


def edit_distance(source, target):
    @cache
    def prefix_distance(i, j):
        if not i or not j:
            return i + j
        substitution_cost = prefix_distance(i - 1, j - 1) + (
            source[i - 1] != target[j - 1]
        )
        return min(
            prefix_distance(i - 1, j) + 1,
            prefix_distance(i, j - 1) + 1,
            substitution_cost,
        )

    return prefix_distance(len(source), len(target))


def add_typos(name, rng):
    for _ in range(rng.choice([1, 2, 2, 2, 3])):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", *LETTERS])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def test_matching_finds_every_account_within_two_edits(spark):
    rng = random.Random(0)
    accounts = [
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(1, 20), *range(1, 30, 2)]
    ]
    names = sorted({add_typos(name, rng) for name in accounts * 30})
    expected = []
    for name in names:
        distances = [
            edit_distance(name, account) if abs(len(name) - len(account)) < 3 else 3
            for account in accounts
        ]
        min_distance = min(distances)
        match = (
            (distances.index(min_distance), min_distance, distances.count(min_distance))
            if name and min_distance <= 2
            else (None, None, 0)
        )
        expected.append((name, 1, *match))

    entries_df = make_df(
        spark, "doc_id bigint, customer_name string, row_no int", enumerate(names)
    )
    assert (
        collect_sorted_rows(
            match_accounts(
                entries_df, make_df(spark, "customer_accounts", enumerate(accounts))
            )
        )
        == expected
    )


def test_connected_components_converge_quickly_on_chains_stars_and_random_edges(
    spark, folder
):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(500, 1000), 500)
    edges = [
        *((node, node + 1) for node in range(499)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((1200, node) for node in range(1000, 1200)),
        *(rng.sample(range(1201, 1600), 2) for _ in range(200)),
    ]
    components = {node: {node} for node in range(1600)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark, "node bigint, parent bigint", {(max(edge), min(edge)) for edge in edges}
    )
    labelled_df = label_components(spark.range(1600).toDF("node"), edges_df, folder)
    assert collect_sorted_rows(labelled_df) == [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert len(folder.seconds) <= 12
