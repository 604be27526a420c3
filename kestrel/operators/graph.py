"""Degree, reachability and connected groups of an adjacency-list graph.

Input: ``adjacency`` rows ``node_id, neighbors`` (one per line, a node
possibly on several lines) from :func:`kestrel.sources.parse_adjacency`, and
``names`` rows ``node_id, name`` (one per id) from
:func:`kestrel.sources.parse_hero_names`.

The iterative searches keep the graph as an edge table and advance one
hop per round with a join; each round's result is written once as Parquet
to the shared checkpoint folder, and the size that decides whether to go
on is observed during that same write.  Plans stay short, a lost executor
re-reads the last round instead of replaying all of them, and a round
costs one job.  The number of rounds is the search depth, never the
number of nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.session import keep_table, keep_table_counted, keep_table_observed

TOP_NODES = 10
START_NODE = 1
# Share of a node's influence that it passes on along its links.
DAMPING = 0.85
# The ranking is done when no node's value changes by more than this share between two writes.
INFLUENCE_CHANGE = 1e-4
# Rounds of the ranking that are planned, run and written together.
ROUNDS_PER_WRITE = 4


def node_degree(adjacency: DataFrame) -> DataFrame:
    """``node_id, degree``: neighbour entries summed over all of a node's lines.

    Repeats, self-links and unnamed ids count; edges are not mirrored, so a
    node seen only as a neighbour has no row.
    """
    return adjacency.groupBy("node_id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def _names_for(keys: DataFrame, names: DataFrame) -> DataFrame:
    return names.join(keys.select("node_id").distinct(), "node_id", "left_semi")


def top_connected_nodes(adjacency: DataFrame, names: DataFrame, k: int = TOP_NODES) -> DataFrame:
    """``rank, node_id, name, degree``: the ``k`` highest degrees, larger id first on ties."""
    order = [F.col("degree").desc(), F.col("node_id").desc()]
    top = node_degree(adjacency).orderBy(*order).limit(k)
    # At most k rows: numbering them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return (ranked.join(_names_for(ranked, names), "node_id", "left")
            .select(F.col("rank").cast("int"), "node_id", "name", "degree")
            .orderBy("rank"))


def most_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """``node_id, name, degree`` of the highest degree; the larger id wins a tie."""
    best = node_degree(adjacency).agg(F.max(F.struct("degree", "node_id")).alias("b"))
    top = best.filter(F.col("b").isNotNull()).select(F.col("b.node_id").alias("node_id"),
                                                     F.col("b.degree").alias("degree"))
    return top.join(_names_for(top, names), "node_id", "left").select("node_id", "name", "degree")


def edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed links ``src, dst`` as listed (not mirrored)."""
    return (adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
            .distinct())


def hero_separation(adjacency: DataFrame, start: int = START_NODE) -> DataFrame:
    """``node_id, hops``: fewest links from ``start`` to every reachable node.

    Breadth-first search by rounds: the frontier (nodes first reached in the
    last round) is joined to the edge table, nodes already reached are
    removed with an anti-join, and the rest become the next frontier.  Links
    follow the listed direction.  Unreachable nodes have no row.  The
    result is the union of the rounds' written frontiers.
    """
    links = keep_table(edges(adjacency), "graph-links", ["src"])
    spark = adjacency.sparkSession
    rounds = [spark.range(1).select(F.lit(start).cast("bigint").alias("node_id"),
                                    F.lit(0).cast("bigint").alias("hops"))]
    frontier = rounds[0]
    hops = 0
    while True:
        hops += 1
        reached = reduce(DataFrame.unionByName, rounds).select("node_id")
        step = (frontier.join(links, frontier.node_id == links.src, "inner")
                .select(F.col("dst").alias("node_id")).distinct()
                .join(reached, "node_id", "left_anti")
                .select("node_id", F.lit(hops).cast("bigint").alias("hops")))
        frontier, found = keep_table_counted(step, "graph-frontier")
        if found == 0:
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(frontier)


def hero_components(adjacency: DataFrame) -> DataFrame:
    """``node_id, component``: each node labelled by the smallest id in its group.

    Links are undirected; repeats and self-links change nothing.  The number
    of rounds grows with the logarithm of a group's longest path.
    """
    groups = connected_components(edges(adjacency))
    nodes = (adjacency.select("node_id")
             .unionByName(adjacency.select(F.explode("neighbors").alias("node_id"))).distinct())
    return (nodes.join(groups, F.col("node_id") == F.col("node"), "left")
            .select("node_id", F.coalesce("component", "node_id").alias("component")))


def hero_clustering(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """``node_id, name, n_neighbors, n_triangles, clustering``: how many of a node's neighbours are linked to each other.

    Links are undirected; repeats and self-links change nothing.  ``clustering`` is the linked share of all
    pairs of neighbours, null with fewer than two.

    Every link is kept at the end with fewer neighbours, so that no node, however many link to it, keeps
    more than the square root of twice the number of links.  A triangle is then found
    once, as a node that both ends of a link keep, by comparing these two short lists.
    """
    listed = edges(adjacency).where("src != dst")
    links = keep_table(listed.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
                       "undirected-links")
    degree = keep_table(links.select(F.explode(F.array("a", "b")).alias("node_id"))
                        .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_neighbors")), "neighbor-counts")
    ends = [degree.select(F.col("node_id").alias(k), F.struct("n_neighbors", "node_id").alias(f"{k}_rank")) for k in ("a", "b")]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    kept = keep_table(ranked.select(F.least("a_rank", "b_rank")["node_id"].alias("src"),
                                    F.greatest("a_rank", "b_rank")["node_id"].alias("dst")), "links-by-smaller-end")
    lists = kept.groupBy("src").agg(F.collect_list("dst").alias("kept"))
    common = (kept.join(lists, "src").join(lists.select(F.col("src").alias("dst"), F.col("kept").alias("kept_by_dst")), "dst")
              .select("src", "dst", F.array_intersect("kept", "kept_by_dst").alias("third")).where(F.size("third") > 0))
    found = F.size("third").cast("bigint")
    corners = F.concat(F.array(F.struct(F.col("src").alias("node_id"), found.alias("n")), F.struct(F.col("dst").alias("node_id"), found.alias("n"))),
                       F.transform("third", lambda node: F.struct(node.alias("node_id"), F.lit(1).cast("bigint").alias("n"))))
    triangles = common.select(F.inline(corners)).groupBy("node_id").agg(F.sum("n").alias("n_triangles"))
    nodes = adjacency.select("node_id").unionByName(adjacency.select(F.explode("neighbors").alias("node_id"))).distinct()
    n = F.col("n_neighbors")
    return (nodes.join(degree, "node_id", "left").join(triangles, "node_id", "left").join(names, "node_id", "left")
            .na.fill(0, ["n_neighbors", "n_triangles"])
            .select("node_id", "name", "n_neighbors", "n_triangles",
                    F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).alias("clustering")))


def hero_influence(adjacency: DataFrame, names: DataFrame, damping: float = DAMPING,
                   change: float = INFLUENCE_CHANGE) -> DataFrame:
    """``node_id, name, influence``: a node counts for more when nodes that count for much list it.

    Each neighbour entry is a link, repeats and self-links included.  A node spreads
    ``damping`` of its influence evenly over its links (over all nodes if it has none), all
    nodes share the rest evenly, and influence adds up to 1.

    What nodes without links spread reaches all nodes alike, so it only scales the result: the
    rounds compute ``value = 1 + damping * sum(value of u / links of u)`` and the values are
    divided by their sum at the end.  Between writes they are scaled so that the sum of what
    nodes get equals what they spread, which leaves only the differences between nodes to settle.  Links into one node are
    summed up in each task before the shuffle, so a hub costs one row per task.
    """
    entries = adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
    degree = node_degree(adjacency).select(F.col("node_id").alias("src"), "degree")
    links = keep_table(entries.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(degree, "src")
                       .select("src", "dst", (F.lit(damping) * F.col("n") / F.col("degree")).alias("weight")), "weighted-links")

    def passed_on(values: DataFrame) -> DataFrame:
        """The values some rounds later.  Nodes that nobody lists have the value 1 and no row."""
        for _ in range(ROUNDS_PER_WRITE):
            value = 1 + F.sum(F.col("weight") * F.coalesce("value", F.lit(1.0)))
            values = links.join(values, "src", "left").groupBy("dst").agg(value.alias("value")).withColumnRenamed("dst", "src")
        return values

    listed = links.select(F.col("dst").alias("src")).distinct()
    values, seen = keep_table_observed(passed_on(listed.withColumn("value", F.lit(0.0))), "influence", total=F.sum("value"))
    own = seen["total"] or 0.0
    changed, scale = float(own > 0), 1.0
    while changed > change:
        before = values.withColumn("value", F.col("value") * F.lit(scale))
        following = passed_on(before).join(before.withColumnRenamed("value", "before"), "src")
        values, seen = keep_table_observed(following, "influence", total=F.sum("value"), before=F.sum("before"),
                                           changed=F.max(F.abs(F.col("value") / F.col("before") - 1)))
        values, changed = values.drop("before"), seen["changed"]
        # All values are off by much the same share.  ``own`` came without any start values; the rest of the
        # total is in proportion to them, and this scale makes it just what the scaled values would give again.
        rest = (seen["total"] - own) * own / (own + seen["before"] - seen["total"])
        scale = (own + rest) / seen["total"]
    nodes = adjacency.select("node_id").unionByName(entries.select(F.col("dst").alias("node_id"))).distinct()
    valued, seen = keep_table_observed(
        nodes.join(values.withColumnRenamed("src", "node_id"), "node_id", "left")
        .select("node_id", F.coalesce("value", F.lit(1.0)).alias("value")), "influence-of-nodes", total=F.sum("value"))
    return (valued.join(names, "node_id", "left")
            .select("node_id", "name", (F.col("value") / F.lit(seen["total"])).alias("influence")))
