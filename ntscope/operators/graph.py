"""Graph algorithms over the statement graph.

Nodes are subjects and IRI or blank-node objects; a statement with such an
object is an edge from subject to object. The algorithms are iterative
DataFrame programs: each round is a few joins and aggregations, and the
state of a round is checkpointed to the session's reliable checkpoint folder
so lineage stays short and a lost executor costs one round, not the run.

Node strings are replaced by ``bigint`` ids before iterating. The ids
ascend with the byte order of the strings, so "smallest string" and
"smallest id" agree, and every join of the loop is on a fixed-width key.

Hub nodes (one subject holding a third of the edges) are aggregated map-side
before each shuffle. Their joins are split over tasks: by adaptive execution
where both sides are plain shuffles of saved tables, else by slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ntscope.functions.ntriples import is_resource

# A multiple of the most common lengths of short cycles, 1, 2 and 3.
LEAP_AFTER = 6


def resource_links(triples: DataFrame) -> DataFrame:
    """``(src, dst)`` per statement; ``dst`` is null unless the object is an IRI or blank node.

    Saved, so the statements are parsed once for nodes and edges.
    """
    dst = F.when(is_resource(F.col("object")), F.col("object"))
    return triples.select(F.col("subject").alias("src"), dst.alias("dst")).checkpoint()


def link_nodes(links: DataFrame) -> DataFrame:
    """Distinct nodes: every source and every target."""
    targets = links.where("dst is not null").select(F.col("dst").alias("node"))
    return links.select(F.col("src").alias("node")).union(targets).distinct()


def node_ids(nodes: DataFrame) -> DataFrame:
    """``(node, id)``: unique ids that ascend with the byte order of the node strings.

    After the sort each partition holds one range of nodes, and
    ``monotonically_increasing_id`` numbers the rows of a partition upwards
    under the partition index, so the ids follow the sort order. They are not
    consecutive, which no algorithm here needs. The table is checkpointed
    at once, so the ids stay fixed for the rest of the run.
    """
    return nodes.orderBy("node").select("node", F.monotonically_increasing_id().alias("id")).checkpoint()


def _to_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    a = ids.select(F.col("node").alias("src"), F.col("id").alias("a"))
    b = ids.select(F.col("node").alias("dst"), F.col("id").alias("b"))
    return edges.join(a, "src").join(b, "dst").select("a", "b")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint()
    return (
        both.where(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
        .checkpoint()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # every edge points from its larger to its smaller end here
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    to_min = edges.join(smallest, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return to_min.union(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def component_labels(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` for every end of ``edges (a, b)`` but the smallest of its component.

    ``component`` is the smallest id reachable over edges in either direction.
    Alternates the large-star and small-star operations of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) until the edges
    form stars around each component's smallest id, which takes a
    logarithmic number of rounds. Each node's smallest neighbour is saved
    before it is joined, so both sides of the join are plain shuffles, and
    adaptive execution can split the edges of a hub over several tasks.
    ``max_rounds`` only guards against a non-terminating loop; reaching it
    raises instead of returning a partial answer.
    """
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges))
        # a star forest: no node is both a leaf (a) and a centre (b)
        centres = edges.select(F.col("b").alias("x")).distinct()
        leaves = edges.select(F.col("a").alias("x")).distinct()
        if centres.join(leaves, "x", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    raise RuntimeError("connected components did not converge")


def connected_components(triples: DataFrame) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node string of its component."""
    pairs = resource_links(triples)
    ids = node_ids(link_nodes(pairs))
    labels = component_labels(_to_ids(pairs.where("dst is not null"), ids)).withColumnRenamed("component", "cid")
    labelled = ids.join(labels, "id", "left").select(
        "node", "id", F.coalesce("cid", "id").alias("cid")
    )
    names = ids.select(F.col("id").alias("cid"), F.col("node").alias("component"))
    return labelled.join(names, "cid").select("node", "component")


def pagerank(
    triples: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    rounds_per_job: int = 8,
    max_rounds: int = 2000,
    slice_links: int = 100_000,
) -> DataFrame:
    """``(node, rank)``: PageRank with dangling mass spread evenly, ranks summing to 1.

    Parallel edges add weight and self-links count. With uniform teleport and
    dangling nodes linking to every node, the PageRank vector is the solution
    x of ``x = d P x + 1/N``, scaled to sum to 1 (Del Corso, Gulli and Romani,
    "Fast PageRank Computation via a Sparse Linear System", 2005). Iterating
    that system needs no global sum per round: every node has a zero-weight
    link to itself, so one join of the weighted edges with the current vector
    and one sum per target produce the whole next vector, and each round reads
    the previous one only once. ``rounds_per_job`` rounds run as one Spark job
    and are then checkpointed, which cuts the lineage; the last round of a job
    also reports the largest relative change. The error shrinks by ``d`` per
    round, so stopping when no entry moves by more than ``tol`` of itself
    leaves each rank within about ``tol * d / (1 - d)`` of the exact value.
    Most links join their source's rank where its sum was made. Only those of a
    hub, a node with over ``slice_links`` targets, are dealt into slices, each
    joined with its own copy of the hub's rank, so no task holds a whole hub.
    Ranks then are read twice a round and saved after each.

    Where links lead round in a closed group of nodes, the error shrinks by only ``d`` a round.
    After ``LEAP_AFTER`` rounds, or the first job if that has more, this part of the error
    follows from the change since the start and is taken off at once (Haveliwala et al.,
    "Computing PageRank using Power Extrapolation", 2003). The test for stopping stays as above.
    ``max_rounds`` only guards against a non-terminating loop.
    """
    pairs = resource_links(triples)
    ids = node_ids(link_nodes(pairs))
    edges = _to_ids(pairs.where("dst is not null"), ids)
    weighted = edges.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    outdeg = weighted.groupBy("a").agg(
        F.sum("w").alias("deg"), F.ceil(F.count(F.lit(1)) / F.lit(slice_links)).alias("slices")
    ).checkpoint()
    shares = weighted.join(outdeg, "a").select(
        "a", "b", (F.col("w") / F.col("deg") * F.lit(damping)).alias("w"), "slices",
        F.pmod(F.xxhash64("b"), "slices").alias("slice"),
    ).checkpoint()
    selfs = ids.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("w"))
    links = shares.where("slices = 1").select("a", "b", "w").unionByName(selfs).checkpoint()
    hub_links = shares.where("slices > 1").select("a", "slice", "b", "w")
    each_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
    hub_slices = outdeg.where("slices > 1").select("a", each_slice.alias("slice")).checkpoint()
    has_hubs = not hub_slices.isEmpty()
    rounds_per_job = 1 if has_hubs else rounds_per_job
    n = ids.count()
    teleport = 1.0 / n

    def step(x: DataFrame) -> DataFrame:
        old = F.when(F.col("a") == F.col("b"), F.col("x")).alias("old")
        given = links.join(x, "a").select("b", (F.col("w") * F.col("x")).alias("given"), old)
        if has_hubs:
            sliced = hub_slices.join(x, "a").select("a", "slice", "x")
            given = given.unionByName(
                hub_links.join(sliced, ["a", "slice"]).select("b", (F.col("w") * F.col("x")).alias("given"), old)
            )
        return given.groupBy(F.col("b").alias("a")).agg(
            (F.lit(teleport) + F.sum("given")).alias("x"), F.max("old").alias("old")
        )

    x = ids.select(F.col("id").alias("a"), F.lit(teleport).alias("x")).checkpoint()
    done = 0
    while True:
        for _ in range(rounds_per_job):
            x = step(x)
        x = x.checkpoint()
        done += rounds_per_job
        change = x.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("old"))).first()[0]
        if change < tol:
            break
        if done >= max_rounds:
            raise RuntimeError("PageRank did not converge")
        if done >= LEAP_AFTER and done - rounds_per_job < LEAP_AFTER:
            rest = damping**done / (1 - damping**done)
            x = x.select("a", (F.col("x") + (F.col("x") - F.lit(teleport)) * F.lit(rest)).alias("x"))
    total = x.agg(F.sum("x")).first()[0]
    return ids.join(x.withColumnRenamed("a", "id"), "id").select("node", (F.col("x") / F.lit(total)).alias("rank"))
