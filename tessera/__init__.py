"""tessera: analytics jobs for ratings, rosters, purchases, weather readings, book text,
adjacency-list graphs and web access logs, written as Spark DataFrame, SQL and Structured
Streaming plans.

Layout:

- ``tessera.sources``   readers and writers (Parquet tables, delimited text, tab-separated sets),
  the shared work folder and the compute-once checkpoint
- ``tessera.functions`` column expressions (tokenisers, access-log field parsing, unit scaling)
- ``tessera.operators`` reusable DataFrame operators (top-k, global ordinal, breadth-first
  search, cosine pairs, validation with quarantine, upsert by latest timestamp)
- ``tessera.plans``     the jobs, each a function of ``(spark, folder)`` returning a DataFrame
- ``tessera.streaming`` Structured Streaming jobs over folders of arriving log and rating files
"""

__version__ = "0.1.0"
