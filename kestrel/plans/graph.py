"""Graph queries over a data folder's hero names and adjacency lines.

Each query takes ``(spark, data_dir)``; ``*_SQL`` constants give the same
results in plain SQL over the raw ``hero_names`` and ``hero_graph`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import graph as ops
from kestrel.plans import tables


def read_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hero_names(spark, data_dir)


def read_hero_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hero_graph(spark, data_dir)


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.node_degree(tables.hero_graph(spark, data_dir))


def most_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_connected(tables.hero_graph(spark, data_dir), tables.hero_names(spark, data_dir))


def most_connected_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse names and adjacency lines, sum neighbour entries, report the top node."""
    return most_connected(spark, data_dir)


def top_connected_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_connected_nodes(tables.hero_graph(spark, data_dir), tables.hero_names(spark, data_dir))


def hero_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hero_separation(tables.hero_graph(spark, data_dir))


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hero_components(tables.hero_graph(spark, data_dir))


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All heroes with their influence: the more, the more influential heroes list them."""
    return ops.hero_influence(tables.hero_graph(spark, data_dir), tables.hero_names(spark, data_dir))


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """All heroes with the share of their neighbours that are linked to each other."""
    return ops.hero_clustering(tables.hero_graph(spark, data_dir), tables.hero_names(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

ADJACENCY_CTE = r"""adj AS (
  SELECT ids[1] AS node_id, ids[2:] AS neighbors FROM (
    SELECT list_transform(regexp_extract_all(value, '[^ \t]+'),
                          lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS ids
    FROM hero_graph)
  WHERE len(ids) > 0 AND list_bool_and(list_transform(ids, lambda x: x IS NOT NULL)))"""

NAMES_CTE = r"""hn AS (
  SELECT node_id, max(name) AS name FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(split_part(value, '"', 1), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(split_part(value, '"', 1), '^\s+|\s+$', '', 'g') AS BIGINT) END AS node_id,
           split_part(value, '"', 2) AS name
    FROM hero_names WHERE contains(value, '"'))
  WHERE node_id IS NOT NULL GROUP BY node_id)"""

DEGREE_CTE = "deg AS (SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM adj GROUP BY node_id)"

READ_HERO_GRAPH_SQL = f"WITH {ADJACENCY_CTE} SELECT node_id, neighbors FROM adj"
READ_HERO_NAMES_SQL = f"WITH {NAMES_CTE} SELECT node_id, name FROM hn"
NODE_DEGREE_SQL = f"WITH {ADJACENCY_CTE}, {DEGREE_CTE} SELECT * FROM deg"
MOST_CONNECTED_SQL = f"""WITH {ADJACENCY_CTE}, {NAMES_CTE}, {DEGREE_CTE}
SELECT deg.node_id, hn.name, deg.degree FROM deg LEFT JOIN hn USING (node_id)
ORDER BY deg.degree DESC, deg.node_id DESC LIMIT 1"""
MOST_CONNECTED_HERO_JOB_SQL = MOST_CONNECTED_SQL
TOP_CONNECTED_NODES_SQL = f"""WITH {ADJACENCY_CTE}, {NAMES_CTE}, {DEGREE_CTE}
SELECT CAST(row_number() OVER (ORDER BY deg.degree DESC, deg.node_id DESC) AS INTEGER) AS rank,
       deg.node_id, hn.name, deg.degree
FROM deg LEFT JOIN hn USING (node_id) ORDER BY rank LIMIT 10"""
HERO_CLUSTERING_SQL = f"""WITH {ADJACENCY_CTE}, {NAMES_CTE},
listed AS (SELECT node_id AS a, unnest(neighbors) AS b FROM adj),
links AS (SELECT a, b FROM listed WHERE a <> b UNION SELECT b, a FROM listed WHERE a <> b),
nodes AS (SELECT node_id FROM adj UNION SELECT b FROM listed),
deg AS (SELECT a AS node_id, count(*) AS n FROM links GROUP BY a),
tri AS (SELECT x.a AS node_id, count(*) AS n
        FROM links x JOIN links y ON y.a = x.a AND y.b > x.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT nodes.node_id, hn.name, coalesce(deg.n, 0) AS n_neighbors, coalesce(tri.n, 0) AS n_triangles,
       CASE WHEN deg.n > 1 THEN coalesce(tri.n, 0) / (deg.n * (deg.n - 1) / 2) END AS clustering
FROM nodes LEFT JOIN deg USING (node_id) LEFT JOIN tri USING (node_id) LEFT JOIN hn USING (node_id)"""
