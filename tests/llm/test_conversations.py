import hashlib
import itertools
import random

import pytest

from remitmill.llm.conversations import EditCosts, RepairPlanner, repair_conversations
from tests.llm.plain_repair import find_min_cost_repair, build_reference_report
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)


def make_random_turns(seed, lengths):
    """Generate synthetic chat turns with every violation type, invalid roles, and duplicate or null turn numbers."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    for conv_id, length in lengths.items():
        for i in range(length):
            texts = [
                f"Line {i}.",
                f"Ça va {i}? \n",
                f"Cut {i}",
                "Again!",
                " \x0b",
                "",
                None,
            ]
            turn = rng.choice([2 * i] * 6 + [3, None])
            yield conv_id, turn, rng.choice(roles), rng.choices(
                texts, [9, 4, 2, 2, 1, 1, 1]
            )[0]


def collect_repair_report(spark, rows, **options):
    turns = make_df(spark, TURNS_SCHEMA, rows)
    return {
        row.conv_id: tuple(row)
        for row in repair_conversations(turns, **options).report(turns).collect()
    }


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 1), EditCosts(9, 9, 1, 1)],
)
def test_planner_minimizes_cost_and_breaks_ties_lexicographically(costs):
    planner = RepairPlanner(costs)
    for length in range(1, 5):
        for kinds in itertools.product(
            ["s-", "u-", "a-", "--", "ut", "at", "ub"], repeat=length
        ):
            turns = [
                (role, {"-": f"{i}.", "t": f"{i}", "b": ""}[violation])
                for i, (role, violation) in enumerate(kinds)
            ]
            cost, edits = planner.plan(
                *map("".join, zip(*kinds, strict=True)), None, None
            )
            assert (
                cost,
                "".join(edit for edit, _, _ in edits),
            ) == find_min_cost_repair(turns, costs)[:2], kinds


@pytest.mark.parametrize(
    ("costs", "segment_turns"),
    [(EditCosts(), 1024), (EditCosts(), 7), (LOW_INSERT_COSTS, 2)],
)
def test_report_matches_reference_for_any_segment_size(spark, costs, segment_turns):
    lengths = {conv_id: 1 + conv_id % 12 for conv_id in range(80)} | {None: 9, 99: 300}
    rows = list(make_random_turns(segment_turns, lengths))
    rows += rows[::17]
    assert collect_repair_report(
        spark, rows, costs=costs, segment_turns=segment_turns
    ) == build_reference_report(rows, lengths, costs)


def test_repaired_turns_alternate_roles_and_include_edit_codes(spark):
    # Synthetic chat turns.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", " "),
        (1, 5, "tool", "Why?"),
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows),
        "place",
        "segment",
        "origin",
        "digest",
        "plan",
    )
    repaired = repair_conversations(
        turns, EditCosts(rerole=2, delete=4, insert=1), segment_turns=3
    ).turns()
    assert [tuple(row)[2:] for row in repaired.orderBy("position").collect()] == [
        ("K", 0, "system", "Be brief."),
        ("I", None, "user", ""),
        ("K", 1, "assistant", "Hello."),
        ("I", None, "user", ""),
        ("R", 5, "assistant", "Why?"),
    ]


def test_long_texts_differing_only_in_suffix_are_not_duplicates(spark):
    prefix = "word " * 300_000
    rows = [
        (1, 0, "user", prefix + "a."),
        (1, 1, "assistant", "Yes."),
        (1, 2, "user", prefix + "b."),
    ]
    rows += [(1, 3, "user", prefix + "a."), (1, 4, "assistant", "No.")]
    assert collect_repair_report(spark, rows)[1][1:8] == (0, 0, 1, 0, 1, 2, "KKKDK")


def test_large_conversation_with_null_turn_numbers_is_split_into_bounded_segments(
    spark,
):
    rows = [(1, None, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3_000)]
    repair = repair_conversations(make_df(spark, TURNS_SCHEMA, rows), segment_turns=100)
    assert (
        max(len(roles) for (roles,) in collect_sorted_rows(repair.plans, "roles"))
        <= 100
    )
    assert collect_sorted_rows(repair.findings(), "gaps", "illegal", "cost") == [
        (0, 2_998, 1_500)
    ]


def test_empty_conversation_has_no_turns_or_violations(spark):
    repair = repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    assert collect_sorted_rows(repair.turns()) == []
    assert collect_sorted_rows(repair.report(make_df(spark, TURNS_SCHEMA, [(7,)]))) == [
        (7, *[0] * 6, "", hashlib.sha256().hexdigest())
    ]
