"""plexus: social-graph analytics on Spark DataFrames.

Edge lists (text dumps, CSV, Parquet or typed follow tables) become
DataFrames of ``(src, dst)`` pairs; every metric -- degrees, density,
PageRank, components, clustering, communities, roles, shortest paths --
is a DataFrame-to-DataFrame function that Catalyst plans and Spark runs
in parallel.

Layout:

* ``plexus.sources``   -- readers for edge dumps and typed tables, sinks
* ``plexus.functions`` -- column expressions (tokenising, seeded digests)
* ``plexus.operators`` -- graph operators over edge DataFrames
* ``plexus.streaming`` -- Structured Streaming and batch-upsert jobs
* ``plexus.plans``     -- ready-made queries and end-to-end jobs over a
  folder of tables
"""

__version__ = "0.1.0"
