"""Graph algorithms for the bipartite reader-book graph and the co-authorship graph.

Iterative jobs run until convergence, checkpointing to shared storage after each iteration to truncate lineage.
"""
