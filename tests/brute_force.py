"""Brute-force reference graph algorithms over a list of `(src, dst)` edges and a set of vertex ids."""

from collections import Counter, defaultdict

import numpy as np


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def neighbours(edges) -> dict[int, set[int]]:
    return build_adjacency([*edges, *((dst, src) for src, dst in edges)])


def bfs_distances(adjacency, start) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def components(ids, adjacency) -> list[tuple]:
    reachable = {vertex: bfs_distances(adjacency, vertex) for vertex in ids}
    component_by_vertex = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in ids
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in component_by_vertex.items()
    ]


def landmark_distances(edges) -> list[tuple]:
    adjacency = neighbours(edges)
    ids = {vertex for edge in edges for vertex in edge}
    landmarks = sorted(ids, key=lambda vertex: (-len(adjacency[vertex]), vertex))[:3]
    return [
        (landmark, *entry)
        for landmark in landmarks
        for entry in bfs_distances(adjacency, landmark).items()
    ]


def descendant_stats(edges) -> list[tuple]:
    adjacency = build_adjacency(edges)
    reachable = {vertex: bfs_distances(adjacency, vertex) for vertex in list(adjacency)}
    return [
        (vertex, len(adjacency[vertex]), len(hops) - 1, max(hops.values()))
        for vertex, hops in reachable.items()
    ]


def core_numbers(ids, edges) -> list[tuple]:
    adjacency = neighbours(edges)
    remaining = set(ids)
    cores = []
    core_number = 0
    while remaining:
        vertex = min(
            remaining, key=lambda candidate: len(adjacency[candidate] & remaining)
        )
        core_number = max(core_number, len(adjacency[vertex] & remaining))
        cores.append((vertex, core_number))
        remaining.remove(vertex)
    return cores


def label_communities(ids, edges, iterations=10) -> list[tuple]:
    adjacency, labels = neighbours(edges), {vertex: vertex for vertex in ids}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[voter] for voter in adjacency[vertex] | {vertex})
            for vertex in ids
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def k_truss(edges, least=2) -> list[tuple]:
    adjacency = neighbours(edges)
    support = [
        (u, v, len(adjacency[u] & adjacency[v]))
        for u in adjacency
        for v in adjacency[u]
        if u < v
    ]
    supported_edges = [(u, v) for u, v, triangles in support if triangles >= least]
    return (
        support
        if len(supported_edges) == len(support)
        else k_truss(supported_edges, least)
    )


def pagerank(ids, edges) -> dict[int, float]:
    vertex_index = {vertex: i for i, vertex in enumerate(ids)}
    adjacency = build_adjacency(edges)
    transition_matrix = np.zeros((len(ids), len(ids)))
    for vertex in ids:
        targets = adjacency[vertex] or ids
        transition_matrix[
            [vertex_index[target] for target in targets], vertex_index[vertex]
        ] = 1 / len(targets)
    return dict(
        zip(
            ids,
            np.linalg.solve(
                np.eye(len(ids)) - 0.85 * transition_matrix, np.full(len(ids), 0.15)
            ),
        )
    )


def suggestions(edges, k=5) -> list[tuple]:
    adjacency, rows = build_adjacency(edges), []
    for user in list(adjacency):
        path_counts = Counter(
            dst
            for via in adjacency[user]
            for dst in adjacency[via] - adjacency[user] - {user}
        )
        top_k = sorted(path_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        rows += [(user, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    return rows


def top_k_two_hop(
    weights: dict, bonuses: dict, extra_weights: dict, k: int
) -> list[tuple]:
    adjacency, rows = build_adjacency(weights), []
    for user in {src for src, _ in [*weights, *extra_weights]}:
        paths = [
            (candidate, weights[via, candidate])
            for via in adjacency[user]
            for candidate in adjacency[via]
        ]
        scores = {}
        for candidate, weight in paths + [
            (dst, weight) for (src, dst), weight in extra_weights.items() if src == user
        ]:
            if candidate != user and candidate not in adjacency[user]:
                scores[candidate] = scores.get(candidate, bonuses[candidate]) + weight
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        rows += [(user, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    return rows
