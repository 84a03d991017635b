"""Brute-force reference implementations of the distributed algorithms."""

from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return components


def shortest_paths(edges: set[tuple]) -> list[tuple]:
    """Return (source, target, hop count, smallest first hop) for each reachable pair, using BFS."""
    paths = []
    for source in {a for a, _ in edges}:
        visited, hops = {source}, 1
        frontier = {b: b for a, b in edges if a == source and b != source}
        while frontier:
            paths += [
                (source, node, hops, first_hop) for node, first_hop in frontier.items()
            ]
            visited |= frontier.keys()
            candidates = [
                (b, frontier[a]) for a, b in edges if a in frontier and b not in visited
            ]
            frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return paths
