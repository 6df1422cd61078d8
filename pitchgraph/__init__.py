"""pitchgraph: seasonal football tables to a knowledge graph, analysed with Spark.

The library cleans and profiles raw player and club seasons, maps them to typed RDF
triples, validates the graph, learns TransE embeddings for link prediction and
similar-player search, and trains a graph convolution regressor of player potential.
Every step is a Spark DataFrame job; see README.md for the module map.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
