"""Iterative graph algorithms that process all graphs in a DataFrame at once.

The input is arcs (directed edges): rows with the graph key columns, `node` and `neighbour`, as produced by
`operators.networks.neighbours`. An undirected link is two arcs; a null neighbour only records that the node exists.
"""
