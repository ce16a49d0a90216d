"""Reference implementation of conversation repair, using best-first search over edit strings."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from remitmill.llm.conversations import EditCosts


def _find_violations(turns):
    violations, seen = [], set()
    for turn in turns:
        last_char = turn[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": turn in seen,
            "truncated": last_char not in ".!?",
            "": True,
        }
        violations.append(next(filter(checks.get, checks)))
        seen.add(turn)
    return violations


def find_min_cost_repair(turns, costs):
    """Return ``(cost, audit, repaired_turns)`` for the minimum-cost repair of a list of ``(role, text)`` turns."""
    violations = _find_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, consumed, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        candidates = [
            ("I", costs.insert, ((role, ""),)) for role in ("user", "assistant")
        ]
        if consumed < len(turns):
            candidates.append(("D", costs.delete, ()))
            if violations[consumed] in ("", "truncated"):
                penalty = costs.truncated if violations[consumed] else 0
                candidates.append(("K", penalty, (turns[consumed],)))
                for role in ("user", "assistant"):
                    candidates.append(
                        ("R", penalty + costs.rerole, ((role, turns[consumed][1]),))
                    )
        for edit, edit_cost, added in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    consumed + (edit != "I"),
                    repaired + added,
                ),
            )


def build_reference_report(rows, conv_ids, costs=None):
    """Return the expected report row for each conversation ID, given ``(conv_id, turn, role, text)`` rows."""
    by_id, report = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id in conv_ids:
        turns = [row[2:] for row in sorted(by_id[conv_id])]
        turn_numbers = {
            number for is_numbered, number, *_ in by_id[conv_id] if is_numbered
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(_find_violations(turns).count, ("blank", "duplicate", "truncated"))
        illegal = sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns, costs or EditCosts())
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report[conv_id] = (conv_id, gaps, *counts, illegal, cost, audit, digest)
    return report
