"""Assemble the directed edges of an outline into polygons. The interior lies to the left of each edge."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

Point = tuple[float, float]


def assemble_polygons(
    edges: Sequence[Sequence[float]],
) -> list[list[list[list[float]]]]:
    """Build GeoJSON polygons from ``(x1, y1, x2, y2, net_traversals)`` edges; a negative count reverses the edge.

    A hole outside every exterior ring becomes its own polygon, consistent with point-in-polygon tests.
    """
    adjacency = defaultdict(list)
    for x1, y1, x2, y2, net_traversals in sorted(map(tuple, edges)):
        start, end = (
            ((x1, y1), (x2, y2)) if net_traversals > 0 else ((x2, y2), (x1, y1))
        )
        adjacency[start] += [end] * abs(int(net_traversals))
    rings_by_area = sorted((_signed_area(ring), ring) for ring in _rings(adjacency))
    polygons = [[np.array(ring)] for area, ring in rings_by_area if area > 0]
    bboxes = np.array(
        [[*exterior.min(axis=0), *exterior.max(axis=0)] for (exterior,) in polygons]
    ).reshape(-1, 4)
    for hole in (np.array(ring) for area, ring in rings_by_area if area < 0):
        test_point = hole[:2].mean(axis=0)
        candidates = np.flatnonzero(
            ((bboxes[:, :2] <= test_point) & (test_point <= bboxes[:, 2:])).all(axis=1)
        )
        enclosing_index = next(
            (
                index
                for index in candidates
                if _contains_point(polygons[index][0], test_point)
            ),
            None,
        )
        if enclosing_index is None:
            polygons.append([hole[::-1]])
        else:
            polygons[enclosing_index].append(hole)
    return [[ring.tolist() for ring in polygon] for polygon in reversed(polygons)]


def _rings(adjacency: dict[Point, list[Point]]) -> Iterator[list[Point]]:
    """Traverse all edges, taking the leftmost turn at junctions, and yield a ring whenever a vertex is revisited."""
    for start in list(adjacency):
        path, visited = [start], {start: 0}
        while successors := adjacency[path[-1]]:
            next_vertex = (
                max(successors, key=lambda vertex: _turn_angle(*path[-2:], vertex))
                if len(path) > 1
                else successors[0]
            )
            successors.remove(next_vertex)
            if next_vertex in visited:
                yield [*path[visited[next_vertex] :], next_vertex]
                while path[-1] != next_vertex:
                    del visited[path.pop()]
            else:
                visited[next_vertex] = len(path)
                path.append(next_vertex)


def _turn_angle(previous_vertex: Point, vertex: Point, next_vertex: Point) -> float:
    incoming = complex(*vertex) - complex(*previous_vertex)
    outgoing = complex(*next_vertex) - complex(*vertex)
    rotation = outgoing * incoming.conjugate()
    return math.atan2(rotation.imag, rotation.real)


def _signed_area(ring: Sequence[Point]) -> float:
    x, y = ring[0]
    return (
        sum(
            (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )
        / 2
    )


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = (ring[:-1] - point).T, (ring[1:] - point).T
    ray_crossings = ((y1 > 0) != (y2 > 0)) & ((x1 * y2 > x2 * y1) == (y2 > y1))
    return bool(ray_crossings.sum() % 2)
