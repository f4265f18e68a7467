"""Minimum-cost flow from old shards to new ones, by successive shortest paths with potentials."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

DistanceFunction = Callable[[int, np.ndarray], np.ndarray]


def any_move_costs_one(old: int, new: np.ndarray) -> np.ndarray:
    return (new != old).astype(np.int64)


def min_cost_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    distance: DistanceFunction = any_move_costs_one,
) -> dict[tuple[int, int], int]:
    """Return the bytes per ``(old shard, new shard)`` that assign all ``sizes`` at minimum cost.

    ``distance(old, new shards)`` gives the integer cost per byte. The default is 0 for a byte that
    stays on its shard and 1 for one that moves, which minimises data movement. Raises ValueError if
    the total size exceeds the total capacity.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError(f"{sum(sizes)} bytes do not fit into {sum(capacities)}")
    shards = np.arange(len(capacities))
    free_capacity = np.array(capacities, np.int64)
    flows: list[dict[int, int]] = [{} for _ in shards]
    # Per-byte dual price of each shard. Bytes are only assigned where cost + potential is minimal.
    potentials = np.zeros(len(shards))

    def find_augmenting_path(old: int) -> list[tuple[int, int | None, int]]:
        """Return the cheapest ``(origin, source, target)`` moves to fit ``old``, last one first."""
        path_costs = distance(old, shards) + potentials
        origin = np.full(len(shards), old)
        predecessor = np.full(len(shards), -1)
        unvisited = np.ones(len(shards), bool)
        while True:
            nearest = np.flatnonzero(
                unvisited & (path_costs == path_costs[unvisited].min())
            )
            shard = int(nearest[np.argmax(free_capacity[nearest] > 0)])
            if free_capacity[shard]:
                break
            unvisited[shard] = False
            for other_origin in flows[shard]:
                adjusted_costs = distance(other_origin, shards) + potentials
                new_costs = path_costs[shard] + adjusted_costs - adjusted_costs[shard]
                improved = unvisited & (new_costs < path_costs)
                path_costs[improved], origin[improved], predecessor[improved] = (
                    new_costs[improved],
                    other_origin,
                    shard,
                )
        potentials[~unvisited] += path_costs[shard] - path_costs[~unvisited]
        path = []
        while shard is not None:
            source = None if predecessor[shard] < 0 else int(predecessor[shard])
            path.append((int(origin[shard]), source, shard))
            shard = source
        return path

    # Start with the bytes that can stay in place at zero cost, which is an optimal partial flow.
    unassigned = list(sizes)
    for shard in range(min(len(sizes), len(shards))):
        if (
            sizes[shard]
            and free_capacity[shard]
            and distance(shard, shards)[shard] == 0
        ):
            flows[shard][shard] = retained = min(
                sizes[shard], int(free_capacity[shard])
            )
            free_capacity[shard] -= retained
            unassigned[shard] -= retained

    for old, remaining in enumerate(unassigned):
        while remaining:
            path = find_augmenting_path(old)
            residual_capacities = (
                flows[source][origin]
                for origin, source, _ in path
                if source is not None
            )
            amount = min(
                remaining, int(free_capacity[path[0][2]]), *residual_capacities
            )
            free_capacity[path[0][2]] -= amount
            remaining -= amount
            for origin, source, target in path:
                flows[target][origin] = flows[target].get(origin, 0) + amount
                if source is not None and (
                    remaining_flow := flows[source].pop(origin) - amount
                ):
                    flows[source][origin] = remaining_flow
    return {
        (old, new): size
        for new, inflows in enumerate(flows)
        for old, size in inflows.items()
    }
