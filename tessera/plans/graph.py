"""Adjacency-list graph jobs: parsing, merged adjacency, edges, degrees and their extremes,
degree distribution, in-degree, and breadth-first distances.

Input lines hold a vertex id followed by the ids it links to. A vertex may span several
lines anywhere in the file; every line is parsed on its own and combined by key, so file
order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import traversal
from tessera.operators.dimension import one_value_per_key
from tessera.operators.neighborhoods import core_numbers, triangles
from tessera.operators.pagerank import pagerank
from tessera.operators.ranking import top_k
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder

# Default endpoints of the distance queries.
SOURCE = 1
TARGET = 70
MAX_DEPTH = 10

_DECIMAL = r"^[0-9]+$"


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, id, neighbors)``: one row per line whose first piece is a decimal id.

    Lines are split at runs of white space and empty pieces are dropped. Neighbour pieces
    that are not decimal integers are skipped; repeats and self-links are kept in order.
    """
    pieces = F.array_remove(F.split(F.col("value"), r"\s+", -1), "")
    first = F.get(F.col("_pieces"), 0)
    rest = F.filter(F.slice(F.col("_pieces"), 2, F.greatest(F.size("_pieces") - 1, F.lit(0))), lambda p: p.rlike(_DECIMAL))
    parsed = lines.select("line_id", pieces.alias("_pieces")).where(F.coalesce(first.rlike(_DECIMAL), F.lit(False)))
    return parsed.select(
        "line_id",
        first.try_cast("bigint").alias("id"),
        F.filter(F.transform(rest, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull()).alias("neighbors"),
    ).where(F.col("id").isNotNull())


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed adjacency lines of the ``graph_lines`` table."""
    return parse_adjacency_lines(read_table(spark, folder, "graph_lines"))


def entries_of(adj: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per neighbour entry, repeats included."""
    return adj.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def parse_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, id, neighbors)`` for every parseable adjacency line."""
    return adjacency(spark, folder)


def merge_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, neighbors)``: one row per vertex, all its lines' entries sorted ascending."""
    merged = adjacency(spark, folder).groupBy("id").agg(F.flatten(F.collect_list("neighbors")).alias("_all"))
    return merged.select("id", F.sort_array("_all").alias("neighbors"))


def graph_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(src, dst)``: distinct directed edges, written as the graph's edge table.

    Duplicates collapse map-side and the shuffle is on the whole edge, so a vertex listing a
    large share of all entries does not funnel them into one task. The written table is read
    back, so downstream graph jobs start from a materialised edge list.
    """
    out = out or fresh_folder(spark, "graph_edges")
    edges = entries_of(adjacency(spark, folder)).distinct()
    edges.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, degree)``: neighbour entries summed over all of a vertex's lines."""
    return adjacency(spark, folder).groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def vertex_degree(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, degree)`` for every vertex that begins a line (0 when its lines list nobody)."""
    return degrees(spark, folder)


def _names_for(best: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Names of the ids in a bounded result (top-k), filtering the name table to those ids."""
    wanted = F.broadcast(best.select("id").distinct())
    return one_value_per_key(read_table(spark, folder, "vertex_names").join(wanted, "id", "left_semi"), "id", "name")


def _names(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, name)`` with one row per id that has any name row; greatest non-null name."""
    return one_value_per_key(read_table(spark, folder, "vertex_names"), "id", "name")


def most_connected_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, degree, name)``: the highest degree, lowest id on ties."""
    best = top_k(degrees(spark, folder), 1, [F.col("degree").desc(), F.col("id").asc()])
    return best.join(_names_for(best, spark, folder), "id", "left").select("id", "degree", "name")


def least_connected_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, degree, name)``: every named vertex at the lowest degree of all vertices.

    The global minimum is a one-row aggregate joined back (a broadcast of one row); the
    minimum is taken before the join to names, so unnamed minima are simply absent.
    """
    deg = degrees(spark, folder)
    lowest = deg.agg(F.min("degree").alias("degree"))
    at_min = deg.join(F.broadcast(lowest), "degree")
    return at_min.join(_names(spark, folder), "id").select("id", "degree", "name")


def vertex_degree_named(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, degree, name)`` for every vertex with a line; name null when it has none."""
    return degrees(spark, folder).join(_names(spark, folder), "id", "left").select("id", "degree", "name")


def top_connected_vertices(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, id, degree, name)``: the k highest degrees, lower id on ties."""
    best = top_k(degrees(spark, folder), k, [F.col("degree").desc(), F.col("id").asc()])
    return best.join(_names_for(best, spark, folder), "id", "left").select("rank", "id", "degree", "name")


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``(degree, n_vertices)``: how many vertices have each degree; by degree."""
    return degrees(spark, folder).groupBy("degree").agg(F.count("*").alias("n_vertices")).orderBy("degree")


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, in_degree, n_sources)``: entries naming each id and distinct vertices listing it."""
    entries = entries_of(adjacency(spark, folder))
    return entries.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree"), F.countDistinct("src").alias("n_sources")
    )


def degrees_of_separation(
    spark: SparkSession, folder: str, source: int = SOURCE, target: int = TARGET, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """``(distance, hits)``: fewest hops from source to target and the entries reaching it."""
    return traversal.degrees_of_separation(entries_of(adjacency(spark, folder)), source, target, max_depth)


def bfs_distances(spark: SparkSession, folder: str, source: int = SOURCE, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(id, distance)``: least hops from source to every id reachable within max_depth."""
    return traversal.bfs_distances(entries_of(adjacency(spark, folder)), source, max_depth)


def vertices(adj: DataFrame) -> DataFrame:
    """``id``: every vertex that begins a line or is listed on one, once."""
    return adj.select(F.explode(F.array_append("neighbors", F.col("id"))).alias("id")).distinct()


def vertex_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """``(id, pagerank)``: the influence of every vertex; links from influential ones count more."""
    adj = adjacency(spark, folder)
    return pagerank(vertices(adj), entries_of(adj).distinct(), damping)


def vertex_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_neighbors, n_triangles, clustering)``: how many neighbors of each vertex are neighbors themselves."""
    adj = adjacency(spark, folder)
    return triangles(vertices(adj), entries_of(adj))


def vertex_core_number(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, core)``: how deep in the dense center of the graph every vertex lies."""
    adj = adjacency(spark, folder)
    return core_numbers(vertices(adj), entries_of(adj))


def reach_by_distance(spark: SparkSession, folder: str, source: int = SOURCE, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(distance, n_vertices)``: vertices first reached at each distance; by distance."""
    dist = bfs_distances(spark, folder, source, max_depth)
    return dist.groupBy("distance").agg(F.count("*").alias("n_vertices")).orderBy("distance")


def _duck_parsed() -> str:
    return r"""
(SELECT line_id, CAST(pieces[1] AS BIGINT) AS id,
        list_transform(list_filter(pieces[2:], lambda p: regexp_full_match(p, '[0-9]+')), lambda p: CAST(p AS BIGINT)) AS neighbors
 FROM (SELECT line_id, list_filter(string_split_regex(value, '\s+'), lambda p: p <> '') AS pieces FROM graph_lines)
 WHERE len(pieces) > 0 AND regexp_full_match(pieces[1], '[0-9]+'))
"""


_DUCK_PARSED = _duck_parsed()
_DUCK_ENTRIES = f"(SELECT id AS src, unnest(neighbors) AS dst FROM {_DUCK_PARSED})"
_DUCK_DEGREES = f"(SELECT id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM {_DUCK_PARSED} GROUP BY id)"
_DUCK_NAMES = "(SELECT id, max(name) AS name FROM vertex_names GROUP BY id)"
PARSE_ADJACENCY_SQL = f"SELECT * FROM {_DUCK_PARSED}"
MERGE_ADJACENCY_SQL = f"SELECT id, list_sort(flatten(list(neighbors))) AS neighbors FROM {_DUCK_PARSED} GROUP BY id"
GRAPH_EDGES_SQL = f"SELECT DISTINCT src, dst FROM {_DUCK_ENTRIES}"
VERTEX_DEGREE_SQL = f"SELECT * FROM {_DUCK_DEGREES}"
MOST_CONNECTED_VERTEX_SQL = f"""
SELECT d.id, d.degree, n.name FROM {_DUCK_DEGREES} d LEFT JOIN {_DUCK_NAMES} n USING (id)
ORDER BY d.degree DESC, d.id LIMIT 1
"""
LEAST_CONNECTED_VERTICES_SQL = f"""
SELECT d.id, d.degree, n.name FROM {_DUCK_DEGREES} d JOIN {_DUCK_NAMES} n USING (id)
WHERE d.degree = (SELECT min(degree) FROM {_DUCK_DEGREES})
"""
VERTEX_DEGREE_NAMED_SQL = f"SELECT d.id, d.degree, n.name FROM {_DUCK_DEGREES} d LEFT JOIN {_DUCK_NAMES} n USING (id)"
TOP_CONNECTED_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d.degree DESC, d.id) AS INTEGER) AS rank, d.id, d.degree, n.name
FROM {_DUCK_DEGREES} d LEFT JOIN {_DUCK_NAMES} n USING (id) QUALIFY rank <= 10
"""
DEGREE_DISTRIBUTION_SQL = f"SELECT degree, count(*) AS n_vertices FROM {_DUCK_DEGREES} GROUP BY degree ORDER BY degree"
IN_DEGREE_SQL = f"SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS n_sources FROM {_DUCK_ENTRIES} GROUP BY dst"
_DUCK_BFS = f"""
(WITH RECURSIVE walk(id, distance) AS (
   SELECT {SOURCE}::BIGINT, 0
   UNION
   SELECT e.dst, w.distance + 1 FROM walk w JOIN (SELECT DISTINCT src, dst FROM {_DUCK_ENTRIES}) e ON e.src = w.id
   WHERE w.distance < {MAX_DEPTH})
 SELECT id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY id)
"""
BFS_DISTANCES_SQL = f"SELECT * FROM {_DUCK_BFS}"
REACH_BY_DISTANCE_SQL = f"SELECT distance, count(*) AS n_vertices FROM {_DUCK_BFS} GROUP BY distance ORDER BY distance"
DEGREES_OF_SEPARATION_SQL = f"""
WITH hits AS (
  SELECT b.distance + 1 AS distance, count(*) AS hits
  FROM {_DUCK_BFS} b JOIN {_DUCK_ENTRIES} e ON e.src = b.id
  WHERE e.dst = {TARGET} AND b.distance < {MAX_DEPTH}
  GROUP BY b.distance)
SELECT CAST(distance AS INTEGER) AS distance, hits FROM hits ORDER BY distance LIMIT 1
"""
VERTEX_TRIANGLES_SQL = f"""
WITH both_ways AS (
  SELECT src AS a, dst AS b FROM {_DUCK_ENTRIES} WHERE src <> dst UNION SELECT dst, src FROM {_DUCK_ENTRIES} WHERE src <> dst),
ids AS (SELECT id FROM {_DUCK_PARSED} UNION SELECT dst FROM {_DUCK_ENTRIES}),
counts AS (SELECT a AS id, count(*) AS n FROM both_ways GROUP BY a),
closed AS (
  SELECT x.a AS id, count(*) AS n FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b
  JOIN both_ways z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(c.n, 0) AS n_neighbors, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN c.n > 1 THEN coalesce(t.n, 0) / (c.n * (c.n - 1) / 2) END AS clustering
FROM ids LEFT JOIN counts c USING (id) LEFT JOIN closed t USING (id)
"""
