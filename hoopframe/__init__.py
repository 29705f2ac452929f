"""hoopframe: basketball box-score loading, checking and reporting on Apache Spark.

The library turns raw team, player, game and player-line extracts into keyed,
validated tables and answers reports over them with the DataFrame API:

- ``hoopframe.sources``: readers for the raw tables and delimited extracts,
  writers for extracts, snapshots and all-or-nothing table sets.
- ``hoopframe.functions``: column expressions (date parsing, safe percentages,
  text limits, sorted distinct arrays).
- ``hoopframe.operators``: generic DataFrame operators (integrity checks,
  latest row per key, top-n with ties, runs, graph and rating iterations).
- ``hoopframe.plans``: the load pipelines, reports and analyses themselves.
- ``hoopframe.streaming``: Structured Streaming versions of the ingest jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
