"""Brute-force reference implementations for testing the geometric operators."""

import math
from collections.abc import Iterable

import numpy as np


def distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def min_mean_distance(points: np.ndarray) -> float:
    """Return the points' mean distance to their geometric median, using nested ternary search."""
    unique_points, counts = np.unique(points, axis=0, return_counts=True)

    def minimize(cost_fn, axis: int) -> float:
        low = unique_points[:, axis].min()
        high = unique_points[:, axis].max()
        for _ in range(30):
            left = low + 0.49 * (high - low)
            right = low + 0.51 * (high - low)
            low, high = (low, right) if cost_fn(left) < cost_fn(right) else (left, high)
        return cost_fn(low)

    def mean_distance(lat: float, lon: float) -> float:
        return (
            np.hypot(unique_points[:, 0] - lat, unique_points[:, 1] - lon)
            @ counts
            / len(points)
        )

    return minimize(
        lambda lat: minimize(lambda lon: mean_distance(lat, lon), axis=1), axis=0
    )
