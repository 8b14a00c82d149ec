"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive gain is the capacity from the source to that node, a negative one from the node to the sink. An edge
    ``(i, j, capacity)`` costs its capacity if its endpoints are on opposite sides of the cut.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for i, j, capacity in edges:
        residual[i][j] = residual[j][i] = residual[i].get(j, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if end is None:
                # Nodes that cannot reach the sink now never will, so later searches skip them.
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment_flow(start, end, parents, residual, excess)
    return on_source_side


def _find_augmenting_path(
    start: int, residual: list[dict[int, int]], excess: list[int], excluded: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not excluded[neighbor]:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None


def _augment_flow(
    start: int,
    end: int,
    parents: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[i][j] for i, j in path))
    excess[start] -= flow
    excess[end] += flow
    for i, j in path:
        residual[i][j] -= flow
        residual[j][i] += flow
