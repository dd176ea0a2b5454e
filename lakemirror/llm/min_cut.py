"""Label the nodes of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    excess: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut with the smallest source side.

    A positive ``excess`` is the capacity from the source to a node, and a negative one is the
    capacity from the node to the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples. Flow is
    pushed along shortest augmenting paths. Once a node with excess has no such path left, all nodes
    reachable from it are assigned to the source side and skipped by later searches.
    """
    excess = list(excess)
    residual = [Counter() for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], on_source_side: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the first node with residual capacity to the sink, or None."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
