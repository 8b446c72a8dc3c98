"""biograph: typed knowledge-graph analytics on Spark DataFrames.

A graph is held as a node table and an edge table.  The library loads
delivered node and edge rows (or raw TSV lines) into a typed graph, builds
nested profiles per disease and per compound, finds drug-repurposing
candidates along signed paths, and computes degree counts, histograms,
rankings, similarity joins and whole-graph algorithms, all as lazy
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
