"""Find the minimum-cost edits that repair a conversation's role order, using iterative-deepening A* on executors.

The search is depth-first and tries edits in ASCII order, raising a cost bound until a path is accepted. The first
path found is therefore the cheapest, with ties broken lexicographically. A transposition table stores a lower bound
on the remaining cost of each failed state, so failed searches are not repeated. See Korf, "Depth-First
Iterative-Deepening" (1985), and Reinefeld and Marsland, "Enhanced Iterative-Deepening Search" (1994).

A segment of consecutive rows depends on earlier rows only through the last retained role. Each segment therefore has
a few *routes*, one per pair of entry and exit states, and the same search merges the routes of consecutive segments.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

START, END = "^", "$"

# Valid next role initials for each state. The last one is assigned to inserted turns and turns whose role is changed.
ROLE_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (START, "a")
# These states cannot be re-entered once left.
_OPENING_STATES = (START, "s")

# (number of rows or segments processed, current state)
_Node = tuple[int, str]
# Yields a node's transitions in ASCII order as (label, cost, next node).
_TransitionFn = Callable[[int, str], Iterator[tuple[str, int, _Node]]]
# A path through a segment: (entry state, concatenated transition labels, exit state, cost).
Route = tuple[str, str, str, int]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but a truncated row incurs the `truncated` penalty unless deleted."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.delete, self.insert, self.rerole) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated row at least 0"
            )


def row_routes(
    marks: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[Route]:
    """Find the routes through a segment of rows. Each label is an edit code (D, I, K or R) and the resulting state.

    `marks` has two characters per row: its role's initial, and `b` (blank), `d` (duplicate), `t` (truncated) or `-`.
    """
    roles, flags = marks[::2], marks[1::2]

    def get_transitions(position: int, state: str) -> Iterator[tuple[str, int, _Node]]:
        expected_role = ROLE_TRANSITIONS[state][-1]
        has_row = position < len(roles)
        if has_row:
            yield f"D{state}", costs.delete, (position + 1, state)
        elif is_last and state in _ACCEPTING_STATES:
            yield "", 0, (position, END)
        if has_row or is_last:
            yield f"I{expected_role}", costs.insert, (position, expected_role)
        if has_row and flags[position] not in "bd":
            penalty = costs.truncated if flags[position] == "t" else 0
            if roles[position] in ROLE_TRANSITIONS[state]:
                yield f"K{roles[position]}", penalty, (position + 1, roles[position])
            yield f"R{expected_role}", costs.rerole + penalty, (
                position + 1,
                expected_role,
            )

    min_cost_by_flag = {
        "b": costs.delete,
        "d": costs.delete,
        "t": min(costs.truncated, costs.delete),
    }
    return _enumerate_routes(
        get_transitions,
        [min_cost_by_flag.get(flag, 0) for flag in flags],
        is_first,
        is_last,
    )


def joined_routes(
    stretches: Sequence[Sequence[tuple[str, str, int]]], is_first: bool, is_last: bool
) -> list[Route]:
    """Merge the routes of consecutive segments, given each segment's ordered (entry state, exit state, cost) tuples.

    Each label is a letter that indexes into a segment's routes, starting at `A`.
    """

    def get_transitions(position: int, state: str) -> Iterator[tuple[str, int, _Node]]:
        for i, (entry_state, exit_state, cost) in enumerate(
            stretches[position] if position < len(stretches) else ()
        ):
            if entry_state == state:
                yield chr(ord("A") + i), cost, (position + 1, exit_state)

    return _enumerate_routes(
        get_transitions,
        [min(cost for _, _, cost in routes) for routes in stretches],
        is_first,
        is_last,
    )


def _enumerate_routes(
    transition_fn: _TransitionFn,
    min_costs: Sequence[int],
    is_first: bool,
    is_last: bool,
) -> list[Route]:
    """Return the cheapest route for each reachable pair of entry and exit states, sorted.

    Paths from the same entry state are prefix-free, so their order determines the order of concatenated paths.
    """
    heuristic = [*accumulate(reversed(min_costs), initial=0)][::-1]
    routes = []
    for exit_state in [END] if is_last else ROLE_TRANSITIONS:
        search = _EditSearch(transition_fn, heuristic, exit_state)
        for entry_state in [START] if is_first else ROLE_TRANSITIONS:
            if result := search.cheapest_from(entry_state):
                routes.append((entry_state, result[0], exit_state, result[1]))
    return sorted(routes)


class _EditSearch:
    """IDA* search for a single goal. `heuristic` must never overestimate the remaining cost from any position."""

    def __init__(
        self, transition_fn: _TransitionFn, heuristic: Sequence[int], final_state: str
    ):
        self._moves = transition_fn
        self._to_go = heuristic
        self._goal = (len(heuristic) - 1, final_state)
        self._failed: dict[_Node, float] = {}

    def cheapest_from(self, state: str) -> tuple[str, int] | None:
        while (bound := self._floor((0, state))) < math.inf:
            if (path := self._descend((0, state), bound)) is not None:
                return path, bound
        return None

    def _descend(self, node: _Node, budget: float) -> str | None:
        if node == self._goal:
            return ""
        lower_bound = math.inf
        for label, cost, child in self._moves(*node):
            if (
                cost + self._floor(child) <= budget
                and (subpath := self._descend(child, budget - cost)) is not None
            ):
                return label + subpath
            lower_bound = min(lower_bound, cost + self._floor(child))
        self._failed[node] = lower_bound
        return None

    def _floor(self, node: _Node) -> float:
        if self._goal[1] in _OPENING_STATES and node[1] not in _OPENING_STATES:
            return math.inf
        return self._failed.get(node, self._to_go[node[0]])
