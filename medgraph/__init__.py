"""medgraph: a biomedical knowledge graph on Spark DataFrames.

Raw node and edge deliveries become a de-duplicated graph (stored nodes, stored
edge triples and typed relationships). On top of it sit the disease questions
(profiles, repurposing candidates), degree analytics, data-quality reports,
graph algorithms and streaming maintenance jobs. Every job is a lazy DataFrame
plan; nothing is collected unless a job has to write a store.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
