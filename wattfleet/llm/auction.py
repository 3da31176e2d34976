"""The auction algorithm for shortest paths (Bertsekas, 1991), on a layered lattice with integer costs.

Every node has a *price*, which never exceeds the cost of any outgoing arc plus the price of that arc's head node.
An arc is *tight* when the two are equal. A path is extended from its origin along tight arcs. If its last node has no
tight arc, that node's price is raised until it has one, and the path is contracted. Once the path reaches a goal, the
prices along it are the exact remaining costs.
"""

import itertools
import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

# An auction's running time is quadratic in the path length. Long lattices are therefore solved backwards from the
# end, from origins this many layers apart, and each path stops at the first node whose price has converged.
_ORIGIN_SPACING = 16


class Arc(NamedTuple):
    """An arc to ``state`` in the next layer if ``advances``, otherwise in the same layer with a positive cost."""

    label: object
    cost: int
    advances: bool
    state: int


# The outgoing arcs of each state, in order of preference.
Layer = Sequence[Sequence[Arc]]
Node = tuple[int, int]


class AuctionSolver:
    """Find minimum-cost paths through one or more layers, ending in any of ``goal_states`` after the last layer."""

    def __init__(self, layers: Sequence[Layer], goal_states: Collection[int]):
        states = range(len(layers[0]))
        self._layers = layers
        self._prices = [[math.inf] * len(states) for _ in layers]
        self._prices.append(
            [0 if state in goal_states else math.inf for state in states]
        )
        self._converged = {(len(layers), state) for state in states}
        for depth in reversed(range(len(layers))):
            self._open(depth)
            if depth and depth % _ORIGIN_SPACING == 0:
                for state in states:
                    self._converge((depth, state))

    def cheapest_path(self, state: int) -> list[Arc] | None:
        """Return the minimum-cost path from ``state`` in the first layer, or None if no goal is reachable.

        Ties go to the path that takes preferred arcs earliest. Paths were extended along the first tight arc and
        prices only increase, so no earlier arc can have become tight since.
        """
        self._converge((0, state))
        if self._prices[0][state] == math.inf:
            return None
        depth, path = 0, []
        while depth < len(self._layers):
            price = self._prices[depth][state]
            path.append(
                next(
                    arc
                    for arc in self._layers[depth][state]
                    if self._offer(depth, arc) == price
                )
            )
            depth, state = depth + path[-1].advances, path[-1].state
        return path

    def _open(self, depth: int) -> None:
        """Initialize a layer's prices to the minimum of arc cost plus head price over its arcs.

        Nodes that cannot reach a goal keep an infinite price, or they would raise each other's prices indefinitely.
        """
        layer = self._layers[depth]
        prices = self._prices[depth]
        min_cost = min(
            (self._offer(depth, arc) for arcs in layer for arc in arcs),
            default=math.inf,
        )
        for _, (state, arcs) in itertools.product(layer, enumerate(layer)):
            if prices[state] > min_cost and any(
                self._offer(depth, arc) < math.inf for arc in arcs
            ):
                prices[state] = min_cost

    def _converge(self, origin: Node) -> None:
        path = [origin]
        while (
            path[-1] not in self._converged
            and self._prices[origin[0]][origin[1]] < math.inf
        ):
            depth, state = path[-1]
            arcs = self._layers[depth][state]
            estimated_costs = [self._offer(depth, arc) for arc in arcs]
            min_cost = min(estimated_costs, default=math.inf)
            if self._prices[depth][state] < min_cost:
                self._prices[depth][state] = min_cost
                if len(path) > 1:
                    path.pop()
            else:
                tight_arc = arcs[estimated_costs.index(min_cost)]
                path.append((depth + tight_arc.advances, tight_arc.state))
        self._converged.update(path)

    def _offer(self, depth: int, arc: Arc) -> float:
        return arc.cost + self._prices[depth + arc.advances][arc.state]
