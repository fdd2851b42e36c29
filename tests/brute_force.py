"""Brute-force reference implementations used to verify the optimized search operators."""

from collections import defaultdict

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_closest_name(
    name: str, dictionary, max_edits: int = 2
) -> tuple[str | None, int | None]:
    distance, closest = min(
        ((edit_distance(name, entry), entry) for entry in dictionary),
        default=(99, None),
    )
    return (closest, distance) if distance <= max_edits else (None, None)


def components(nodes, edges) -> dict[object, frozenset]:
    """Map each node to its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_by_node = {}
    for start in nodes:
        if start not in component_by_node:
            visited, frontier = {start}, {start}
            while (
                frontier := {
                    neighbour for node in frontier for neighbour in adjacency[node]
                }
                - visited
            ):
                visited |= frontier
            component_by_node |= dict.fromkeys(visited, frozenset(visited))
    return component_by_node


def haversine_distances_km(site, sites: np.ndarray) -> np.ndarray:
    dlat, dlon = np.radians(sites - site).T
    lon_scale = np.cos(np.radians(site[0])) * np.cos(np.radians(sites[:, 0]))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(1, np.sin(dlat / 2) ** 2 + lon_scale * np.sin(dlon / 2) ** 2)
            )
        )
    )


def nearest_site_distances_km(sites: list[tuple], within_km: float) -> list[tuple]:
    points, rows = np.array(sites), []
    for index, site in enumerate(sites):
        nearest_km = np.delete(haversine_distances_km(site, points), index).min(
            initial=np.inf
        )
        rows.append((*site, float(nearest_km) if nearest_km <= within_km else None))
    return rows


def site_clusters(sites: list[tuple], radius_km: float) -> dict[tuple, frozenset]:
    points = np.array(sites)
    neighbours = (
        (site, np.flatnonzero(haversine_distances_km(site, points) <= radius_km))
        for site in sites
    )
    return components(
        sites,
        ((site, sites[index]) for site, indices in neighbours for index in indices),
    )
