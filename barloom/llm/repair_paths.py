"""Find the minimum-cost edits that make a conversation's roles alternate, as a shortest path in a layered graph.

A path's weight is packed into one big integer. The high bits hold the cost. The low bits are a fixed-width field with
one digit per edit code in the audit string, most significant first and zero-padded on the right. Weights therefore
compare by cost and then by audit string in ASCII order, with a prefix sorting before its extensions. This lets `min`
both select the best path and break ties, and the path can be decoded from the minimum weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Conversation states: empty, after a system prompt, after a user turn, after an assistant turn, and complete.
START, PROMPTED, ASKED, ANSWERED, DONE = range(5)

# Maps each state to the expected role and the state after that role's turn.
_EXPECTED_TRANSITIONS = {
    START: ("user", ASKED),
    PROMPTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# Delete, Insert, Keep and Rerole in ASCII order. Digit 0 is reserved for padding.
EDIT_CODES = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT_BITS = 3

# A row's shape is a two-character code: the first letter of its role followed by one of these statuses.
SOUND, TRUNCATED, UNUSABLE = ".", "t", "x"


class EditCosts(NamedTuple):
    """Integer costs for each edit and for retaining a truncated row. Keeping a row otherwise costs nothing."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edge(NamedTuple):
    """A transition to the next layer. Digit 0 emits no edit code. Edges from the same state have distinct digits."""

    source: int
    target: int
    cost: int
    digit: int


Layer = Sequence[Edge]


def min_path_weights(layers: Sequence[Layer], goal: int) -> dict[int, int]:
    """Return the minimum path weight to `goal` from each state that can reach it."""
    audit_bits = DIGIT_BITS * len(layers)
    audit_mask = (1 << audit_bits) - 1
    weights = {goal: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, target, cost, digit in layer:
            if (weight := next_weights.get(target)) is not None:
                audit = (
                    (digit << audit_bits | weight & audit_mask) >> DIGIT_BITS
                    if digit
                    else weight & audit_mask
                )
                weight = ((weight >> audit_bits) + cost) << audit_bits | audit
                weights[source] = min(weight, weights.get(source, weight))
    return weights


def trace_best_path(layers: Sequence[Layer], state: int, goal: int) -> Iterator[Edge]:
    """Yield the shortest path, one edge per layer, by decoding the digits of the minimum weight."""
    weight = min_path_weights(layers, goal)[state]
    digit_pos = len(layers)
    for layer in layers:
        digit = (weight >> DIGIT_BITS * (digit_pos - 1)) & ((1 << DIGIT_BITS) - 1)
        edges_by_digit = {edge.digit: edge for edge in layer if edge.source == state}
        edge = edges_by_digit.get(digit) or edges_by_digit[0]
        state, digit_pos = edge.target, digit_pos - bool(edge.digit)
        yield edge


def collapse_layers(layers: Sequence[Layer]) -> list[Edge]:
    """Collapse the layers into one equivalent layer, with an edge for the shortest path between each pair of states.

    An edge's digit is the rank of its path's audit string among those from the same state. These strings cover the
    same rows, so none is a prefix of another, and their order breaks ties before any later layer does.
    """
    audit_bits = DIGIT_BITS * len(layers)
    paths_by_source = {}
    for goal in {edge.target for edge in layers[-1]}:
        for source, weight in min_path_weights(layers, goal).items():
            paths_by_source.setdefault(source, []).append(
                (weight & ((1 << audit_bits) - 1), goal, weight >> audit_bits)
            )
    return [
        Edge(source, goal, cost, rank)
        for source, paths in sorted(paths_by_source.items())
        for rank, (_, goal, cost) in enumerate(sorted(paths), 1)
    ]


class EditGraph:
    """Layered edit graph for consecutive conversation rows, given as a string of concatenated shape codes."""

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError("no cost may be negative, and an insertion must have one")
        self.costs = costs
        no_ops = [Edge(state, state, 0, 0) for state in _EXPECTED_TRANSITIONS]
        self.gap = no_ops + [
            Edge(state, target, costs.insert, INSERT)
            for state, (_, target) in _EXPECTED_TRANSITIONS.items()
        ]
        # Two consecutive insertions add a full exchange, which only helps at the end, after a lone system prompt.
        self.ending = [
            self.gap,
            self.gap,
            [Edge(START, DONE, 0, 0), Edge(ANSWERED, DONE, 0, 0)],
        ]
        self.rows: dict[str, Layer] = {}

    def layers(self, shapes: str, is_last: bool) -> list[Layer]:
        layers = []
        for start in range(0, len(shapes), 2):
            if (shape := shapes[start : start + 2]) not in self.rows:
                self.rows[shape] = list(self._row_edges(*shape))
            layers += self.gap, self.rows[shape]
        return layers + self.ending if is_last else layers

    def edits(self, shapes: str, state: int = START, goal: int = DONE) -> dict:
        """Return `cost`, `audit` and `turns`. Each turn has a `row` (None if inserted) and a `role` (None if kept)."""
        cost, audit, turns, row_idx = 0, [], [], 0
        for edge in trace_best_path(self.layers(shapes, goal == DONE), state, goal):
            if edge.digit:
                cost += edge.cost
                audit.append(EDIT_CODES[edge.digit - 1])
                role = (
                    None
                    if edge.digit == KEEP
                    else _EXPECTED_TRANSITIONS[edge.source][0]
                )
                if edge.digit != DELETE:
                    turns.append(
                        {"row": None if edge.digit == INSERT else row_idx, "role": role}
                    )
                row_idx += edge.digit != INSERT
        return {"cost": cost, "audit": "".join(audit), "turns": turns}

    def _row_edges(self, role_initial: str, status: str) -> Iterator[Edge]:
        penalty = self.costs.truncated if status == TRUNCATED else 0
        for state, (role, target) in _EXPECTED_TRANSITIONS.items():
            yield Edge(state, state, self.costs.delete, DELETE)
            if status == UNUSABLE:
                continue
            if role_initial == role[0]:
                yield Edge(state, target, penalty, KEEP)
            else:
                yield Edge(state, target, self.costs.rerole + penalty, REROLE)
            if role_initial == "s" and state == START:
                yield Edge(state, PROMPTED, penalty, KEEP)
