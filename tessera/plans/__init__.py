"""The jobs. Each public job takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame (jobs that must write tables or iterate run those steps first).

Modules group the jobs by the data they read: ``text`` (book lines), ``people`` (roster),
``purchases``, ``weather`` (station readings), ``ratings`` (rating summaries and ingest),
``recommend`` (popularity and item similarity), ``splits`` (train/test splits and the
rating model evaluation), ``graph`` (adjacency lists) and ``logs`` (access logs).
Beside most jobs sits a DuckDB statement stating the same result, used by the tests.
The streaming counterparts of the log and rating jobs live in ``tessera.streaming``.
"""
