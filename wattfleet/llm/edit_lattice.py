"""Minimum-cost edits that give a conversation a valid role order, modeled as a lattice with one layer per row.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Each row is encoded
as a *symbol*: ``s``, ``u`` or ``a`` for its role (``x`` for any other role), uppercase if its text is truncated, or
``-`` if the row must be deleted.
"""

from collections.abc import Iterable, Mapping

from wattfleet.llm.auction import Arc, AuctionSolver, Layer

# States track the last turn of the repaired conversation. As a target state, END matches any valid final state.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = -1

EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3

FORCED_DELETE = "-"


def find_min_cost_edits(symbols: str, entry_state: int, exit_state: int) -> list[dict]:
    """Return the minimum-cost edit sequence from ``entry_state`` to ``exit_state``, breaking ties in ASCII order.

    Each item has a one-letter ``edit`` code, its ``cost``, the ``row`` it applies to or precedes, and any new ``role``.
    """
    layers = [_LAYERS[symbol] for symbol in symbols]
    solver = (
        AuctionSolver([*layers, _FINAL_LAYER], STATES)
        if exit_state == END
        else AuctionSolver(layers, [exit_state])
    )
    edits, row = [], 0
    for arc in solver.cheapest_path(entry_state):
        if arc.label:
            role = (
                ("assistant" if arc.state == AFTER_ASSISTANT else "user")
                if arc.label in "IR"
                else None
            )
            edits.append(
                {"edit": arc.label, "cost": arc.cost, "row": row, "role": role}
            )
        row += arc.advances
    return edits


def crossings(symbols: str) -> list[dict]:
    """Return the minimum ``cost`` from each ``entry`` to each ``leaving`` state, in ASCII order of the edits."""
    transitions = []
    for exit_state in STATES:
        solver = AuctionSolver([_LAYERS[symbol] for symbol in symbols], [exit_state])
        for entry_state in STATES:
            if path := solver.cheapest_path(entry_state):
                transitions.append(
                    (
                        [arc.label for arc in path],
                        entry_state,
                        exit_state,
                        sum(arc.cost for arc in path),
                    )
                )
    return [
        {"entry": entry_state, "leaving": exit_state, "cost": cost}
        for _, entry_state, exit_state, cost in sorted(transitions)
    ]


def find_boundary_states(chunks: Iterable[Iterable[Mapping]]) -> list[int]:
    """Return the state before each chunk of a conversation and after the last, given each chunk's ``crossings``.

    Every crossing ends at its chunk's last row, so none is a prefix of another. Breaking ties chunk by chunk, from
    the first, therefore gives the lexicographically smallest edit sequence overall.
    """
    layers = [
        [
            [
                Arc(None, crossing["cost"], True, crossing["leaving"])
                for crossing in chunk
                if crossing["entry"] == state
            ]
            for state in STATES
        ]
        for chunk in chunks
    ]
    path = AuctionSolver([*layers, _FINAL_LAYER], STATES).cheapest_path(START)
    return [START, *(arc.state for arc in path[: len(layers) - 1]), END]


def _next_turn_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _build_insertion_arc(state: int) -> Arc:
    return Arc("I", EDIT_COSTS["I"], False, _next_turn_state(state))


def _build_row_arcs(symbol: str, state: int) -> list[Arc]:
    arcs = [Arc("D", EDIT_COSTS["D"], True, state), _build_insertion_arc(state)]
    if symbol != FORCED_DELETE:
        truncation_penalty = TRUNCATION_COST * symbol.isupper()
        if symbol.lower() == ("a" if state == AFTER_USER else "u"):
            arcs.append(
                Arc(
                    "K",
                    EDIT_COSTS["K"] + truncation_penalty,
                    True,
                    _next_turn_state(state),
                )
            )
        elif symbol.lower() == "s" and state == START:
            arcs.append(
                Arc("K", EDIT_COSTS["K"] + truncation_penalty, True, AFTER_SYSTEM)
            )
        arcs.append(
            Arc(
                "R", EDIT_COSTS["R"] + truncation_penalty, True, _next_turn_state(state)
            )
        )
    return arcs


_LAYERS: dict[str, Layer] = {
    symbol: [_build_row_arcs(symbol, state) for state in STATES]
    for symbol in f"suaxSUAX{FORCED_DELETE}"
}
_FINAL_LAYER: Layer = [
    [
        (
            Arc("", 0, True, state)
            if state in (START, AFTER_ASSISTANT)
            else _build_insertion_arc(state)
        )
    ]
    for state in STATES
]
