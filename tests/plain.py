"""Naive reference implementations of the geometry and graph operators, used in tests."""

import heapq
import math
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise


def distance_to_segment(point, a, b) -> float:
    p = complex(*point)
    a = complex(*a)
    b = complex(*b)
    fraction = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(p - a - fraction * (b - a))


def distance_to_line(point, line) -> float:
    return min(distance_to_segment(point, a, b) for a, b in pairwise(line))


def placement(point, rings) -> str:
    """Classify a point as inside, outside or on a polygon's edge. Exact for integer coordinates."""
    (x, y), crossings = point, 0
    for (x1, y1), (x2, y2) in (
        edge for ring in rings for edge in pairwise([*ring, ring[0]])
    ):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "edge"
        if (y1 > y) != (y2 > y):
            crossings += x < x1 + Fraction((y - y1) * (x2 - x1), y2 - y1)
    return "inside" if crossings % 2 else "outside"


def cells_of_segment(a, b, cell_size: int) -> set:
    """Return the grid cells that a segment intersects.

    Exact for integer coordinates: checks the endpoints, every grid crossing and the
    midpoints between them.
    """
    t_values = {Fraction(0), Fraction(1)}
    for start, end in zip(a, b):
        grid_lines = (
            v for v in range(min(start, end), max(start, end)) if v % cell_size == 0
        )
        t_values |= {Fraction(v - start, end - start) for v in grid_lines}
    t_values |= {(low + high) / 2 for low, high in pairwise(sorted(t_values))}
    return {
        tuple((u + t * (v - u)) // cell_size for u, v in zip(a, b)) for t in t_values
    }


def simplify(line, tolerance: float, first: int, last: int) -> list[int]:
    distances = {
        i: distance_to_segment(line[i], line[first], line[last])
        for i in range(first, last)
    }
    farthest = max(distances, key=distances.get)
    if distances[farthest] <= tolerance:
        return [first, last]
    return simplify(line, tolerance, first, farthest)[:-1] + simplify(
        line, tolerance, farthest, last
    )


def length(line) -> float:
    return sum(math.dist(a, b) for a, b in pairwise(line))


def groups(edges) -> set[frozenset]:
    """Return the connected components of an undirected edge list."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(component) for component in component_by_node.values()}


def grouped_by_label(node_labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


def fastest_paths(edges, origin) -> dict:
    """Run Dijkstra's algorithm from the origin over undirected (a, b, road ID, hours) edges.

    Return the minimum (hours, road count, road IDs, nodes) tuple for each reachable vertex.
    """
    adjacency = defaultdict(list)
    for a, b, road_id, hours in edges:
        adjacency[a].append((b, road_id, hours))
        adjacency[b].append((a, road_id, hours))
    best_paths = {}
    queue = [((0.0, 0, [], []), origin)]
    while queue:
        path, vertex = heapq.heappop(queue)
        if vertex not in best_paths:
            best_paths[vertex] = cost, road_count, road_ids, nodes = path
            for neighbor, road_id, hours in adjacency[vertex]:
                extended_path = (
                    cost + hours,
                    road_count + 1,
                    [*road_ids, road_id],
                    [*nodes, neighbor],
                )
                heapq.heappush(queue, (extended_path, neighbor))
    return best_paths
