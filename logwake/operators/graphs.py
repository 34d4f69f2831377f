"""Graph algorithms implemented as iterative joins and aggregations.

Nodes are the values of a ``node`` column and edges are rows of ``src`` and ``dst``. No step collects a node's
full adjacency list. Each iteration is checkpointed to a scratch folder on shared storage, which keeps query plans
short and limits recomputation after an executor failure to that iteration.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.operators.joins import join_summary
from logwake.sources.folders import materialised, scratch_folder

_STEPS_PER_PASS = 4

# The shortest-path search prunes unneeded edges after this many iterations, then whenever the iteration count doubles.
_FIRST_PRUNING = 4

# Broadcast scores up to this measured size, which avoids three of the four shuffles per step.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_SCORE = 48


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each node connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). In each iteration, a node merges into the node with the smallest hash among itself and its neighbours.
    This shrinks the graph by a constant factor regardless of topology, so even a long chain takes O(log n)
    iterations. The result is materialised in ``folder`` if one is given.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        mappings = []
        remaining_edges = materialised(_normalise_edges(edges), scratch_dir)
        while not remaining_edges.isEmpty():
            mapping = materialised(
                _choose_merge_targets(remaining_edges, seed=len(mappings)), scratch_dir
            )
            mappings.append(mapping)
            contracted_edges = _relabel_nodes(
                _relabel_nodes(remaining_edges, "src", mapping), "dst", mapping
            )
            remaining_edges = materialised(
                _normalise_edges(contracted_edges), scratch_dir
            )

        labels = (
            mappings.pop() if mappings else remaining_edges.toDF("node", "component")
        )
        for mapping in reversed(mappings):
            labels = _relabel_nodes(mapping, "component", labels)
        return materialised(labels, folder)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node``. Edges must be distinct, have a ``weight`` and not be self-loops.

    Dangling nodes redistribute their score uniformly across all nodes. The scores sum to 1, and iteration continues
    until each is within the relative ``tolerance`` of its limit.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_prob = damping * F.col("weight") / F.col("leaving")
    transitions = join_summary(edges, out_weights, ["src"]).select(
        "src", "dst", transition_prob.alias("chance")
    )
    # Zero-probability self-loops keep every node, and its previous score, in each step's result.
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("chance"),
    )

    with scratch_folder(edges.sparkSession) as scratch_dir:
        links = materialised(transitions.unionByName(self_loops), scratch_dir)
        scores = links.groupBy(F.col("src").alias("node")).agg(
            F.lit(1.0).alias("score"), F.sum("chance").alias("follows")
        )
        row_bytes = F.octet_length(F.col("node").cast("string")) + _BYTES_PER_SCORE
        n_nodes, size_in_bytes = nodes.agg(F.count("*"), F.sum(row_bytes)).first()
        if n_nodes == 0:
            return nodes.withColumn("score", F.lit(0.0))

        teleport_score = 1 - damping
        while True:
            for _ in range(_STEPS_PER_PASS):
                scores = _page_rank_step(
                    scores,
                    links,
                    teleport_score,
                    is_small=size_in_bytes <= BROADCAST_BYTES,
                )
            scores = materialised(scores, scratch_dir)
            max_relative_change, total_score, teleport_mass = scores.agg(
                F.max(F.abs(F.col("previous") / F.col("score") - 1)),
                F.sum("score"),
                F.sum(F.col("score") * (1 - F.col("follows"))),
            ).first()
            if max_relative_change * _error_bound_factor(n_nodes, damping) <= tolerance:
                return materialised(
                    scores.select("node", (F.col("score") / total_score).alias("score"))
                )
            teleport_score = teleport_mass / n_nodes


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``depth``, the minimum hop count from any source node.

    Chains are first contracted into single weighted edges, so the iteration count depends on the number of branch
    points along a path rather than its length. Each iteration writes only the nodes whose distance improved.
    Settled nodes and their incoming edges are pruned as the search proceeds, so in a deep subgraph the cost per
    iteration depends only on that subgraph's size.
    """
    spark = edges.sparkSession
    with scratch_folder(spark) as scratch_dir:
        frontier = materialised(
            sources.select("node", F.lit(0).alias("depth")).distinct(), scratch_dir
        )
        contracted_edges = _contract_chains(edges, frontier, scratch_dir)
        reader = spark.read.schema(frontier.schema).option("recursiveFileLookup", True)
        visited_dir = f"{scratch_dir}/reached"
        active_dir, next_pruning = f"{visited_dir}/0", _FIRST_PRUNING
        for iteration in count():
            frontier.write.parquet(f"{active_dir}/{iteration}")
            frontier, visited = reader.parquet(
                f"{active_dir}/{iteration}"
            ), reader.parquet(active_dir)
            if frontier.isEmpty():
                return materialised(
                    reader.parquet(visited_dir)
                    .groupBy("node")
                    .agg(F.min("depth").alias("depth"))
                )
            if iteration == next_pruning:
                active_dir, next_pruning = f"{visited_dir}/{iteration}", 2 * iteration
                # Every undiscovered path extends from the frontier, so these depths cannot improve.
                is_settled = (
                    F.col("depth") <= frontier.agg(F.min("depth")).first()[0] + 1
                )
                settled = visited.where(is_settled).select(F.col("node").alias("dst"))
                contracted_edges = materialised(
                    contracted_edges.join(settled, "dst", "left_anti"), scratch_dir
                )
                visited = materialised(visited.where(~is_settled), active_dir)
            frontier_edges = contracted_edges.join(
                frontier.withColumnRenamed("node", "src"), "src"
            )
            candidates = frontier_edges.groupBy("dst").agg(
                F.min(F.col("depth") + F.col("length")).alias("offer")
            )
            is_not_shorter = (F.col("dst") == F.col("node")) & (
                F.col("offer") >= F.col("depth")
            )
            frontier = candidates.join(visited, is_not_shorter, "left_anti").toDF(
                "node", "depth"
            )


def _contract_chains(
    edges: DataFrame, sources: DataFrame, scratch_dir: str
) -> DataFrame:
    """Extend each edge backwards while it has a unique predecessor, and return the edges with their ``length``.

    A shortest path never backtracks. So if an edge's ``src`` is not a source node and has only one in-neighbour
    other than ``dst``, the path must come from that neighbour. This covers one-way and bidirectional chains.
    Pointer jumping resolves them in O(log n) iterations: ``before`` is the edge that must precede a path, and is
    replaced by that edge's own path.
    """
    distinct_edges = materialised(
        edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(),
        scratch_dir,
    )
    in_neighbours = distinct_edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("n_entries"),
        F.array(F.min("src"), F.max("src")).alias("entries"),
    )
    low_degree_nodes = (
        in_neighbours.where(F.col("n_entries") <= 2)
        .join(sources, "node", "left_anti")
        .withColumnRenamed("node", "src")
    )
    predecessors = F.array_except("entries", F.array("dst"))
    preceding_edge = F.when(
        F.array_size(predecessors) == 1,
        F.struct(F.get(predecessors, 0).alias("src"), F.col("src").alias("dst")),
    )
    paths = join_summary(distinct_edges, low_degree_nodes, ["src"], "left").select(
        F.struct("src", "dst").alias("edge"),
        "src",
        F.lit(1).alias("length"),
        preceding_edge.alias("before"),
    )
    paths = materialised(paths, scratch_dir)

    is_unresolved = F.isnotnull("before")
    direct_paths = paths.where(~is_unresolved)
    chained_paths = paths.where(is_unresolved)
    # If an iteration resolves no paths, the remaining ones form cycles with no entry point.
    previous_n_unresolved = math.inf
    while (
        0
        < (n_unresolved := chained_paths.where(is_unresolved).count())
        < previous_n_unresolved
    ):
        previous_n_unresolved = n_unresolved
        preceding_paths = direct_paths.union(chained_paths).select(
            F.col("edge").alias("before"), F.struct("*").alias("earlier")
        )
        joined = chained_paths.where(is_unresolved).join(preceding_paths, "before")
        extended_paths = joined.select(
            "edge",
            "earlier.src",
            F.col("length") + F.col("earlier.length"),
            "earlier.before",
        )
        chained_paths = materialised(
            chained_paths.where(~is_unresolved).union(extended_paths), scratch_dir
        )
    return direct_paths.union(chained_paths.where(~is_unresolved)).select(
        "src", "edge.dst", "length"
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops."""
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.where(F.col("src") != F.col("dst")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_endpoint = F.when(
        hash_node("src") < hash_node("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def _page_rank_step(
    scores: DataFrame, links: DataFrame, teleport_score: float, is_small: bool
) -> DataFrame:
    """Run one PageRank step: propagate scores along the links and add ``teleport_score`` to every node."""
    is_self_loop = F.col("src") == F.col("dst")
    src_scores = scores.select(F.col("node").alias("src"), "score", "follows")
    contributions = (
        links.join(F.broadcast(src_scores), "src")
        if is_small
        else join_summary(links, src_scores, ["src"])
    )
    return contributions.groupBy(F.col("dst").alias("node")).agg(
        (F.sum(F.col("score") * F.col("chance")) + teleport_score).alias("score"),
        F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
        F.max(F.when(is_self_loop, F.col("follows"))).alias("follows"),
    )


def _error_bound_factor(n_nodes: int, damping: float) -> float:
    """Return the factor by which a score's relative error can exceed the last step's largest relative change.

    A node's error accumulates that change over the steps its random walks have taken since they last teleported.
    Walk lengths are geometrically distributed, which bounds their mean at any node. Normalising the scores to sum
    to 1 can double the error.
    """
    mean_walk_length = math.log(n_nodes / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    return 2 * mean_walk_length
