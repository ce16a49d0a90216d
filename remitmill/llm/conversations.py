"""Repair conversations at minimum edit cost into an optional system turn followed by user/assistant pairs.

The edit operations are Keep, Rerole, Delete and Insert; the sequence of their initials is a conversation's *audit*
string. A four-state machine defines the valid role sequences, and ``hirschberg`` finds the minimum-cost path through
it, breaking ties by the lexicographically smallest audit string.

Turns are range-partitioned and sorted, which spreads a conversation of any length across tasks, and then split into
segments. In a multi-segment conversation, each segment is first reduced to a state-to-state cost table. Running the
same search over these small tables determines the boundary states, so each segment can be repaired independently.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from remitmill.llm.batches import sanitize_utf8
from remitmill.llm.hirschberg import (
    Move,
    Step,
    find_min_cost_moves,
    compute_forward_costs,
)
from remitmill.operators.relational import skew_safe_join, union_by_name
from remitmill.sinks.run_folder import RunFolder

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the next state per role initial, the role for an inserted or reroled turn, and the closing edits.
STATE_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EXPECTED_ROLE = ("user", "user", "assistant", "user")
CLOSING_EDITS = ("", "II", "I", "")
VALID_ROLE_PAIR_PATTERN = "[sa](?=u)|u(?=a)"

# Segments encode each turn's role and fault by their initials. NO_FAULT marks an unknown role or a fault-free turn.
FAULTS = ("blank", "duplicate", "truncated")
NO_FAULT = "-"
WHITESPACE = " \t\n\x0b\x0c\r"
SEGMENT_KEY = ["conv_id", "segment"]
PLAN_SCHEMA = (
    "struct<cost: long, edits: array<struct<edit: string, role: string, offset: int>>>"
)


@dataclass(frozen=True)
class EditCosts:
    """The positive cost of each edit, plus the penalty for not deleting a truncated turn. Keep has no cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _next_state(state: int, edit: str, role_code: str) -> int | None:
    """Return the state after applying an edit at a turn with this role, or None if the turn can't be kept here."""
    return (
        state
        if edit == "D"
        else STATE_TRANSITIONS[state].get(
            role_code if edit == "K" else EXPECTED_ROLE[state][0]
        )
    )


def _get_best_moves(
    state: int, role_code: str, fault_code: str, costs: EditCosts
) -> list[Move]:
    """Return the cheapest move that consumes one turn for each target state, sorted by audit string.

    At most two insertions are tried, because a third would only revisit a state.
    """
    penalty = costs.truncated if fault_code == "t" else 0
    cost_by_edit = {"D": costs.delete} | (
        {} if fault_code in "bd" else {"K": penalty, "R": penalty + costs.rerole}
    )
    candidates = []
    for n_inserts in range(3):
        for edit, cost in cost_by_edit.items():
            candidates.append(
                Move(
                    _next_state(state, edit, role_code),
                    n_inserts * costs.insert + cost,
                    "I" * n_inserts + edit,
                )
            )
        state = _next_state(state, "I", role_code)
    best_by_target = {
        move.target: move
        for move in sorted(
            candidates, key=lambda move: (move.cost, move.edits), reverse=True
        )
    }
    return sorted(
        (move for move in best_by_target.values() if move.target is not None),
        key=lambda move: move.edits,
    )


class RepairPlanner:
    """Plans edits for segments encoded as ``roles`` and ``faults`` strings with one character per turn."""

    def __init__(self, costs: EditCosts):
        turn_types = itertools.product("sua" + NO_FAULT, "bdt" + NO_FAULT)
        self._step_of = {
            turn_type: [_get_best_moves(state, *turn_type, costs) for state in STATES]
            for turn_type in turn_types
        }
        self._closing = [
            [Move(START, len(edits) * costs.insert, edits)] for edits in CLOSING_EDITS
        ]

    def _steps(self, roles: str, faults: str) -> list[Step]:
        return [
            self._step_of[turn_type] for turn_type in zip(roles, faults, strict=True)
        ]

    def table(self, roles: str, faults: str) -> list[list[tuple[int, int]]]:
        """Reduce a segment to a single step: a list of (target state, cost) pairs for each start state."""
        return [
            list(compute_forward_costs(self._steps(roles, faults), state).items())
            for state in STATES
        ]

    def borders(self, cost_tables: list) -> list[int]:
        """Return the state at each boundary between consecutive segments of a conversation."""
        steps = [
            [[Move(*move) for move in moves] for moves in cost_table]
            for cost_table in cost_tables
        ]
        return [
            move.target
            for move in find_min_cost_moves([*steps, self._closing], START, START)[:-2]
        ]

    def plan(
        self, roles: str, faults: str, entry_state: int | None, exit_state: int | None
    ) -> tuple:
        """Return a segment's plan as a ``PLAN_SCHEMA`` tuple. Boundary states are None at the conversation's ends."""
        state = entry_state or START
        steps = self._steps(roles, faults) + (
            [self._closing] if exit_state is None else []
        )
        moves = find_min_cost_moves(steps, state, exit_state or START)
        edits = []
        offset = 0
        for edit in "".join(move.edits for move in moves):
            edits.append(
                (
                    edit,
                    EXPECTED_ROLE[state] if edit in "IR" else None,
                    None if edit == "I" else offset,
                )
            )
            state = _next_state(state, edit, roles[offset : offset + 1])
            offset += edit != "I"
        return sum(move.cost for move in moves), edits


def _map_rows(
    row_fn: Callable, result_type: str, *columns: str, remembered: int = 0
) -> Column:
    """Apply a function to each row's columns, caching up to ``remembered`` results per batch.

    Caching helps because short conversations repeat a small number of patterns.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(rows: pa.Array) -> pa.Array:
        arguments = (field.to_pylist() for field in rows.flatten())
        return pa.array(
            map(functools.lru_cache(remembered)(row_fn), *arguments), arrow_type
        )

    return F.arrow_udf(process_batch, result_type)(F.struct(*columns))


def _order_turns(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Sort turns and add a monotonically increasing ``place`` and a ``segment`` id.

    The range key includes the source partition id, so even identical rows can be spread across partitions.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = (
        normalized_df.repartitionByRange(*normalized_df.columns)
        .sortWithinPartitions(*normalized_df.columns)
        .drop("origin")
    )
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    return indexed_df.withColumn(
        "segment", F.col("place") - F.col("place") % segment_turns
    )


def _build_segments(ordered_df: DataFrame) -> DataFrame:
    """Aggregate turns into ``conv_id, segment, roles, faults``, finding duplicates by hash to avoid shuffling text."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    role_code = F.left("role", F.lit(1))
    turns_df = ordered_df.select(
        *SEGMENT_KEY,
        "place",
        F.when(role_code.isin(*"sua"), role_code).otherwise(NO_FAULT).alias("initial"),
        last_char.alias("ending"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
    )
    digest_counts_df = turns_df.groupBy("conv_id", "digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    fault_code = (
        F.when(F.col("ending") == "", "b")
        .when(F.col("place") > F.col("first"), "d")
        .when(~F.col("ending").isin(*".!?"), "t")
        .otherwise(NO_FAULT)
    )
    encoded_turns = F.sort_array(
        F.collect_list(F.struct("place", "initial", fault_code.alias("fault")))
    ).alias("turns")
    joined_df = skew_safe_join(
        turns_df,
        digest_counts_df.where(F.col("copies") > 1),
        ["conv_id", "digest"],
        "left",
    )
    roles = F.array_join("turns.initial", "").alias("roles")
    faults = F.array_join("turns.fault", "").alias("faults")
    return (
        joined_df.groupBy(*SEGMENT_KEY)
        .agg(encoded_turns)
        .select(*SEGMENT_KEY, roles, faults)
    )


def _compute_boundary_states(
    segments_df: DataFrame, planner: RepairPlanner
) -> DataFrame:
    """Return entry and exit states as ``conv_id, segment, entered, left`` for multi-segment conversations."""
    multi_segment_df = skew_safe_join(
        segments_df,
        segments_df.groupBy("conv_id").count().where("count > 1"),
        ["conv_id"],
        "left_semi",
    )
    cost_table = _map_rows(
        planner.table, "array<array<array<long>>>", "roles", "faults"
    )
    cost_tables = F.sort_array(F.collect_list(F.struct("segment", "table"))).alias(
        "tables"
    )
    cost_tables_df = (
        multi_segment_df.withColumn("table", cost_table)
        .groupBy("conv_id")
        .agg(cost_tables)
    )
    boundaries_df = cost_tables_df.withColumn(
        "borders", _map_rows(planner.borders, "array<int>", "tables.table")
    )

    def attach_boundary_states(segment: Column, index: Column) -> Column:
        entry_state = F.get("borders", index - 1)
        exit_state = F.get("borders", index)
        return F.struct(
            segment.alias("segment"),
            entry_state.alias("entered"),
            exit_state.alias("left"),
        )

    return boundaries_df.select(
        "conv_id", F.inline_outer(F.transform("tables.segment", attach_boundary_states))
    )


def _hash_conversation_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's chunks incrementally and emit its digest on the last chunk."""
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = batch["digest"].to_pylist()
        for row in [row for row, digest in enumerate(digests) if digest is None]:
            if chunk := batch["piece"][row].as_py():
                hasher.update(separator + chunk.encode())
                separator = b"\n"
            if batch["is_last"][row].as_py():
                digests[row], hasher, separator = (
                    hasher.hexdigest(),
                    hashlib.sha256(),
                    b"",
                )
        yield batch.select(["conv_id"]).append_column(
            "digest", pa.array(digests, pa.string())
        ).filter(batch["is_last"])


@dataclass(frozen=True)
class RepairResult:
    """The materialized sorted turns and per-segment repair plans."""

    ordered: DataFrame
    plans: DataFrame

    def _edited_segments(self) -> DataFrame:
        """Apply each segment's planned ``edits`` to its turns, combining plans and turns in a single shuffle."""
        turns_df = self.ordered.select(
            *SEGMENT_KEY, F.struct("place", "turn", "role", "text").alias("turn")
        )
        plans_df = self.plans.select(
            *SEGMENT_KEY, F.struct("entered", "left", "plan.edits").alias("plan")
        )
        agg_exprs = F.sort_array(F.collect_list("turn")).alias("turns"), F.first(
            "plan", ignorenulls=True
        ).alias("plan")

        def apply_edit(edit: Column) -> Column:
            turn = F.get("turns", edit.offset)
            role = F.coalesce(edit.role, turn.role)
            text = F.coalesce(turn.text, F.lit(""))
            return F.struct(
                edit.edit.alias("edit"),
                turn.turn.alias("turn"),
                role.alias("role"),
                text.alias("text"),
            )

        combined_df = (
            union_by_name([turns_df, plans_df])
            .groupBy(*SEGMENT_KEY)
            .agg(*agg_exprs)
            .select(*SEGMENT_KEY, "turns", "plan.*")
        )
        return combined_df.withColumn("edits", F.transform("edits", apply_edit)).drop(
            "turns"
        )

    def edits(self) -> DataFrame:
        """Return ``conv_id, position, edit, turn, role, text`` for each edit. Sort by ``position`` for edit order.

        ``turn`` is the original turn number, or null for an insertion. ``role`` is the role after the edit.
        """
        exploded_df = self._edited_segments().select(
            *SEGMENT_KEY, F.posexplode_outer("edits").alias("offset", "edited")
        )
        return exploded_df.select(
            "conv_id", F.struct("segment", "offset").alias("position"), "edited.*"
        )

    def turns(self) -> DataFrame:
        """Return the turns of the repaired conversations: all ``edits`` rows except deletions."""
        return self.edits().where(F.col("edit") != "D")

    def findings(self) -> DataFrame:
        """Return ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null on 64-bit overflow.
        ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` has one letter per edit.
        """
        turn_span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
        gaps = (
            F.coalesce(turn_span - F.count_distinct("turn"), F.lit(0))
            .try_cast("long")
            .alias("gaps")
        )

        def concat_segments(codes: Column) -> Column:
            return F.array_join(
                F.sort_array(F.collect_list(F.struct("segment", codes.alias("part"))))[
                    "part"
                ],
                "",
            )

        roles = concat_segments(F.col("roles"))
        totals_df = self.plans.groupBy("conv_id").agg(
            *(
                F.sum(F.regexp_count("faults", F.lit(fault[0]))).alias(fault)
                for fault in FAULTS
            ),
            (
                F.length(roles)
                - 1
                - F.regexp_count(roles, F.lit(VALID_ROLE_PAIR_PATTERN))
            )
            .cast("long")
            .alias("illegal"),
            F.sum("plan.cost").alias("cost"),
            concat_segments(F.array_join("plan.edits.edit", "")).alias("audit"),
        )
        return skew_safe_join(
            self.ordered.groupBy("conv_id").agg(gaps), totals_df, ["conv_id"]
        )

    def digests(self) -> DataFrame:
        """Return ``conv_id, digest`` with the SHA-256 of each repaired conversation, serialized as ``role:text`` lines.

        Partial SHA-256 hashes can't be combined, so a multi-segment conversation is streamed through a single task.
        """
        repaired_turns = F.filter("edits", lambda turn: turn.edit != "D")
        chunk = F.array_join(
            F.transform(
                repaired_turns, lambda turn: F.concat_ws(":", turn.role, turn.text)
            ),
            "\n",
        )
        is_single_segment = F.isnull("entered") & F.isnull("left")
        chunks_df = self._edited_segments().select(
            *SEGMENT_KEY,
            F.isnull("left").alias("is_last"),
            F.when(is_single_segment, F.sha2(chunk, 256)).alias("digest"),
            F.when(~is_single_segment, chunk).alias("piece"),
        )
        sorted_df = chunks_df.repartition("conv_id").sortWithinPartitions(*SEGMENT_KEY)
        return sorted_df.mapInArrow(
            _hash_conversation_chunks, chunks_df.select("conv_id", "digest").schema
        )

    def report(self, expected_df: DataFrame) -> DataFrame:
        """Return ``findings`` and ``repaired_sha256`` for each expected ``conv_id``.

        A conversation with no turns is reported as valid and empty.
        """
        findings_df = skew_safe_join(
            self.findings(),
            self.digests().withColumnRenamed("digest", "repaired_sha256"),
            ["conv_id"],
        )
        string_defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        numeric_defaults = dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), 0)
        return skew_safe_join(
            expected_df.select("conv_id").distinct(), findings_df, ["conv_id"], "left"
        ).fillna(numeric_defaults | string_defaults)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts | None = None,
    segment_turns: int = 1024,
    folder: RunFolder | None = None,
) -> RepairResult:
    """Plan the minimum-cost repair of each conversation, given rows of ``conv_id, turn, role, text``.

    Each turn gets the first fault that applies: blank, duplicate (same role and text as an earlier turn), or truncated
    (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Roles are identified by their
    first letter, so anything other than s, u or a is reroled or deleted. Cost ties go to the lexicographically smallest
    audit string. ``segment_turns`` limits how many turns a task holds at once and doesn't affect the result.

    Turns are ordered by turn number (nulls first), then by role and text. Null roles and texts are treated as empty,
    and long texts are compared in full. Repeated rows count as duplicates. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input produces no conversations.
    """
    planner = RepairPlanner(costs or EditCosts())
    folder = folder or RunFolder(turns_df.sparkSession)
    ordered_df = folder.save("ordered_turns", _order_turns(turns_df, segment_turns))
    segments_df = folder.save("segments", _build_segments(ordered_df))
    segment_states_df = skew_safe_join(
        segments_df, _compute_boundary_states(segments_df, planner), SEGMENT_KEY, "left"
    )
    plan = _map_rows(
        planner.plan, PLAN_SCHEMA, "roles", "faults", "entered", "left", remembered=1024
    )
    return RepairResult(
        ordered_df, folder.save("plans", segment_states_df.withColumn("plan", plan))
    )
