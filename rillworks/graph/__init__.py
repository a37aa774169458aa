"""DataFrame-based graphs and graph algorithms.

*Edges* are directed, with columns `src, dst`. *Links* are deduplicated undirected edges, with columns
`low, high` where `low < high`. Vertices are identified by `id`.
"""
