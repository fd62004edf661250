"""Graph algorithms implemented as iterative joins and aggregations.

A node's neighbours are never collected into a single row. Sums and minima are partially aggregated
before each shuffle, every join is many-to-one so that skewed keys can be split, and each iteration
is checkpointed to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from postpulse.frames import cached, join_skewed_lookup
from postpulse.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

EDGES_PER_SHARD = 1_000_000
MAX_BROADCAST_NODES = 1_000_000

_HOPS_PER_ITERATION = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``node`` to ``parent`` edges until there is no parent.

    ``edges`` is a materialized table with one row per node. Returns ``node``, its root as ``top``
    and its depth as ``steps``; nodes that lead into a cycle are excluded. Pointer jumping
    quadruples the distance covered in each iteration, and only unresolved nodes are rewritten.
    """
    non_roots = edges.select(col("node").alias("parent"), lit(True).alias("goes_on"))
    pointers = edges.join(non_roots, "parent", "left").select(
        "node",
        col("parent").alias("top"),
        lit(1).cast("bigint").alias("steps"),
        col("goes_on").isNull().alias("done"),
    )
    resolved, n_resolved = None, 0
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, "jumps", done=count_if("done"), open=count_if(~col("done"))
        )
        resolved = (
            pointers.where("done")
            if resolved is None
            else resolved.union(pointers.where("done"))
        )
        n_resolved += metrics["done"]
        # Each iteration resolves a node on every acyclic path, so no progress leaves only cycles.
        if metrics["open"] == 0 or metrics["done"] == 0:
            return resolved.drop("done")

        pointers = pointers.where(~col("done"))
        reachable = resolved
        if metrics["open"] <= MAX_BROADCAST_NODES < n_resolved:
            # Avoid reshuffling all resolved nodes in every iteration for a few deep threads.
            frontier = broadcast(pointers.select(col("top").alias("node")))
            reachable = resolved.join(frontier, "node", "left_semi")
        jump_table = pointers.union(reachable).toDF("top", "next", "further", "done")
        for _ in range(_HOPS_PER_ITERATION):
            pointers = _advance_pointers(pointers, jump_table)


def _advance_pointers(pointers: DataFrame, jump_table: DataFrame) -> DataFrame:
    return (
        pointers.drop("done")
        .join(jump_table, "top", "left")
        .select(
            "node",
            coalesce("next", "top").alias("top"),
            (col("steps") + coalesce("further", lit(0))).alias("steps"),
            coalesce("done", lit(True)).alias("done"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its ``component``.

    ``edges`` has two columns and no self-loops. Edges are rewired towards smaller nodes until
    each component is a star, which takes about log(n) iterations even for a long chain (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    while True:
        rewired = _small_star(_large_star(edges.select("high", "low")))
        edges, metrics = checkpointer.save(rewired, moved=count_if("moved"))
        if metrics["moved"] == 0:
            break
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    return members.union(edges.select("low").distinct().select("low", "low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour."""
    return join_skewed_lookup(
        edges, _find_min_neighbours(edges).toDF("low", "least"), "low", "left"
    ).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    is_rewired = col("low") != col("least")
    return (
        join_skewed_lookup(edges, _find_min_neighbours(edges), "high")
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
        )
        .agg(F.max(col("moved") | is_rewired).alias("moved"))
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank over distinct edges (``source``, ``target``, ``weight``).

    Returns ``node``, ``score`` and ``in_degree``. Dangling nodes distribute their score evenly
    across all nodes. Edges are partitioned once and cached, so only the scores are shuffled.
    A source with more than ``edges_per_shard`` edges is split into shards.
    """
    edges = materialize(edges, "edges")
    nodes, node_metrics = materialize_with_metrics(
        _compute_degrees(edges, edges_per_shard), "nodes", n=count("*")
    )
    n_nodes = max(node_metrics["n"], 1)

    # Each score is a base value shared by all nodes plus the node's damped inflow.
    base = 1 / n_nodes
    inflow = nodes.select("id", "shards", lit(0.0).alias("inflow"))
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    checkpointer = IterationCheckpointer(edges.sparkSession, "page_rank")
    transitions = materialize(_compute_edge_shares(edges, nodes), "shares")
    with cached(
        transitions.repartition("id", "shard").sortWithinPartitions("id", "shard")
    ) as transitions:
        for _ in range(iterations):
            scores = inflow.select(
                "id", shard, (base + damping * col("inflow")).alias("score")
            )
            contributions = (
                transitions.join(scores, ["id", "shard"])
                .groupBy(col("target").alias("id"), "shards")
                .agg(F.sum(col("share") * col("score")).alias("inflow"))
            )
            inflow, metrics = checkpointer.save(contributions, inflow=F.sum("inflow"))
            base = (1 - damping * (metrics["inflow"] or 0.0)) / n_nodes
    score = (base + damping * col("inflow")).alias("score")
    return nodes.join(inflow, "id").select("node", score, "in_degree")


def _compute_degrees(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Compute node degrees and assign a numeric ``id`` that is stable once materialized."""
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        (floor(count("weight") / edges_per_shard) + 1).cast("int").alias("shards"),
        count_if(col("weight").isNull()).alias("in_degree"),
    )
    return degrees.withColumn("id", monotonically_increasing_id())


def _compute_edge_shares(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of its source's total outgoing weight.

    Rows also have the source's ``id`` and ``shard``, the ``target`` id and the target's ``shards``.
    Nodes with no incoming edges get a zero-weight self-loop, so every node has an inflow row.
    """
    outgoing_edges = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "id",
        pmod(F.hash("target"), "shards").alias("shard"),
        (col("weight") / col("out_weight")).alias("share"),
        col("target").alias("node"),
    )
    targets = nodes.select("node", col("id").alias("target"), "shards")
    self_loops = nodes.where(col("in_degree") == 0).select(
        "id", lit(0), lit(0.0), "id", "shards"
    )
    return outgoing_edges.join(targets, "node").drop("node").union(self_loops)
