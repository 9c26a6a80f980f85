"""Pure-Python reference implementation of conversation repair, with audit trails stored as strings."""

import hashlib
import re
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"
SPEAKERS = ("user", "assistant")


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(WHITE_SPACE)
        is_duplicate = (role, text) in seen
        faults.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else None if stripped[-1] in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    rows: list[tuple], costs=(2, 3, 2, 1), exhaustive: bool = False
) -> tuple[int, str, tuple]:
    """Return the cost, audit trail and turns of the minimum-cost repair.

    Unless `exhaustive` is set, keep only the best partial edit script per last role and audit length.
    """
    relabel_cost, delete_cost, insert_cost, truncated_cost = costs

    def role_initials(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune(scripts: list[tuple]) -> list[tuple]:
        scripts = sorted(
            {
                script
                for script in scripts
                if re.fullmatch("s?(ua)*u?", role_initials(script[2]))
            }
        )
        best = {
            (role_initials(script[2])[-1:], len(script[1])): script
            for script in reversed(scripts)
        }
        return (
            scripts
            if exhaustive
            else [
                script
                for script in best.values()
                if script[0] <= scripts[0][0] + 2 * sum(costs)
            ]
        )

    def add_insertions(scripts: list[tuple]) -> list[tuple]:
        for _ in range(2):
            scripts = prune(
                scripts
                + [
                    (c + insert_cost, a + "I", (*t, (r, "")))
                    for c, a, t in scripts
                    for r in SPEAKERS
                ]
            )
        return scripts

    scripts = [(0, "", ())]
    for (_, role, text), fault in zip(rows, find_faults(rows)):
        edits = [(delete_cost, "D", ())]
        if fault in (None, "truncated"):
            penalty = truncated_cost if fault else 0
            edits += [
                (penalty, "K", ((role, text),)),
                *(
                    (relabel_cost + penalty, "R", ((new_role, text),))
                    for new_role in SPEAKERS
                ),
            ]
        scripts = prune(
            [
                (c + d, a + b, t + u)
                for c, a, t in add_insertions(scripts)
                for d, b, u in edits
            ]
        )
    return min(
        script
        for script in add_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", role_initials(script[2]))
    )


def reference_repair_report(
    table: list[tuple], expected=(), **repair_options
) -> list[dict]:
    """Build the repair report from (conv_id, turn, role, text) rows."""
    conversations = {conv_id: [] for conv_id in expected}
    for conv_id, turn, role, text in table:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    report = []
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers, faults = {turn for turn, _, _ in rows} - {None}, find_faults(rows)
        cost, audit, turns = find_min_cost_repair(rows, **repair_options)
        report.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    fault: faults.count(fault)
                    for fault in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    a[1][:1] + b[1][:1] not in ("su", "ua", "au")
                    for a, b in pairwise(rows)
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": hashlib.sha256(
                    "\n".join(map(":".join, turns)).encode()
                ).hexdigest(),
            }
        )
    return report
