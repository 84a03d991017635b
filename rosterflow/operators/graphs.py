"""Connected components, shortest paths and flow propagation over an edge DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import join_many_to_many, lookup_join
from rosterflow.sources.scratch import materialize

# Path doubling starts at `_STRIDE_THRESHOLD` hops, a depth rarely reached outside long chains, and
# applies only while it costs at most `_STRIDE_COST` times as much as extending by one edge.
_STRIDE_THRESHOLD = 8
_STRIDE_COST = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum ID in its `component`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Chain lengths halve with each iteration, the edge count never
    grows, and a node's neighbours are aggregated rather than collected. Self-loops are ignored.
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(links.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    roots = links.select(F.col("low").alias("high"), "low").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("all"), F.count_if(F.col("end") == "high").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = lookup_join(edges, _lowest_neighbours(edges), ["high"])
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the `hops` and `first_hop` of the shortest directed path from each `source` to every
    other reachable `target`, breaking ties by lowest `first_hop`.

    Runs a breadth-first search from all sources at once, extending only the frontier by one edge
    per iteration. On long chains, while there are few known paths, the frontier is extended by
    those paths instead, which doubles the search depth with each iteration.
    """
    direct_paths = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target", F.lit(1).alias("hops"), F.col("target").alias("first_hop")
    )
    path_dfs = [materialize(direct_paths.distinct(), "paths")]
    edge_count = path_count = path_dfs[0].count()
    frontier = extensions = path_dfs[0]
    depth = stride = 1
    while True:
        known_paths = reduce(DataFrame.unionByName, path_dfs)
        if depth >= _STRIDE_THRESHOLD and path_count <= _STRIDE_COST * edge_count:
            extensions, stride = known_paths, depth
        path_dfs.append(
            materialize(_expand_frontier(frontier, extensions, known_paths), "paths")
        )
        depth += stride
        is_frontier = F.col("hops") == depth
        new_count, frontier_size = (
            path_dfs[-1].agg(F.count("*"), F.count_if(is_frontier)).first()
        )
        if not frontier_size:
            return known_paths.unionByName(path_dfs[-1])
        frontier = path_dfs[-1].filter(is_frontier)
        path_count = path_count + new_count


def _expand_frontier(
    frontier: DataFrame, extensions: DataFrame, known_paths: DataFrame
) -> DataFrame:
    path = F.struct((F.col("hops") + F.col("further")).alias("hops"), "first_hop")
    outgoing = extensions.select("source", "target", "hops").toDF(
        "via", "target", "further"
    )
    return (
        join_many_to_many(
            frontier.withColumnRenamed("target", "via"), outgoing, ["via"]
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.min(path).alias("path"))
        .join(known_paths, ["source", "target"], "left_anti")
        .select("source", "target", "path.*")
    )


def propagate(nodes: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Return the `amount` at each `node` after each `step`, from 1 to `steps`.

    `nodes` has `node`, the initial `amount` and a constant `inflow`. At each step, every edge moves
    the fraction `rate` of the amount at its `source` to its `target`. The remainder is discarded.
    """
    # A self-loop on each node adds the inflow and carries earlier amounts forward. Each step is
    # therefore read only once, so the query plan grows linearly rather than exponentially.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target"), "inflow"
    )
    flows = materialize(
        edges.unionByName(self_loops, allowMissingColumns=True), "flows"
    )
    is_self_loop = F.col("inflow").isNotNull()
    amounts = nodes.select(F.col("node").alias("source"), F.col("amount").alias("0"))
    for step in range(1, steps + 1):
        history = [
            F.sum(F.when(is_self_loop, F.col(str(n)))).alias(str(n))
            for n in range(1, step)
        ]
        incoming_amount = F.coalesce("inflow", F.col("rate") * F.col(str(step - 1)))
        amounts = (
            amounts.join(flows, "source")
            .groupBy(F.col("target").alias("source"))
            .agg(*history, F.sum(incoming_amount).alias(str(step)))
        )
    by_step = amounts.unpivot("source", None, "step", "amount")
    return by_step.select(
        F.col("source").alias("node"), F.col("step").cast("int"), "amount"
    )
