"""Graph algorithms implemented with joins and aggregations.

A graph is a table of distinct edges ``layer, src, dst`` without self-loops. Layers, such as years, are independent
graphs that are processed together. Path length is unbounded: every algorithm runs to completion and traverses a long
chain in far fewer iterations than it has edges. Adjacency lists are never collected, so a high-degree node needs
only partial aggregates and joins that Spark can split. Each iteration is materialized in the scratch directory.
"""
