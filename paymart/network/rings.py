"""Strongly connected components by forward and backward colouring."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.network.links import assign_group_ids
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import Checkpoint, ScratchSpace, save

BEST_RANK = -(2**63)

Rank = Callable[[str], Column]


def payment_rings(links: DataFrame) -> DataFrame:
    """Find rings: strongly connected components of two or more accounts.

    Each vertex gets two colours: the minimum rank among the vertices that reach it, and among those
    it reaches. If they match, it is in the same ring as the vertex with that rank. An edge whose
    endpoints differ in either colour cannot be in a ring, so the remaining graph splits into ever
    smaller subgraphs that are coloured in parallel. Rings with no outgoing link are flagged closed.
    """
    links = save(links.select("source", "target").distinct()).rows
    is_resolved = F.col("forward") == F.col("backward")
    with ScratchSpace(links.sparkSession) as scratch:
        edges, resolved = scratch.save(filter_to_intermediary_edges(links, scratch)), []
        while edges.count or not resolved:
            colours = scratch.save(_propagate_colours(edges.rows, scratch)).rows
            resolved.append(
                colours.where(is_resolved).withColumn("phase", F.lit(len(resolved)))
            )
            edges = scratch.save(
                _filter_same_colour_edges(edges.rows, colours.where(~is_resolved))
            )
            if edges.count:
                edges = scratch.save(filter_to_intermediary_edges(edges.rows, scratch))
        groups = assign_group_ids(
            reduce(DataFrame.union, resolved), ["phase", "forward"], "ring"
        )
    return _with_closed_flag(groups.where(F.col("ring_size") > 1), links)


def filter_to_intermediary_edges(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep only the edges between accounts that both send and receive.

    Those accounts are checkpointed first so adaptive query execution can split joins on hot keys.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("side", "vertex")
    )
    vertices = endpoints.groupBy("vertex").agg(
        (F.min("side") < F.max("side")).alias("relays")
    )
    intermediaries = scratch.save(vertices.where("relays").select("vertex")).rows
    outgoing_edges = edges.join(intermediaries.toDF("source"), "source", "left_semi")
    return outgoing_edges.join(intermediaries.toDF("target"), "target", "left_semi")


def _build_ranking(edges: DataFrame) -> Rank:
    """Build a pseudorandom one-to-one ranking with the highest out-degree sender first.

    That account is most likely in the largest ring, which is then resolved in the first phase.
    """
    out_degrees = edges.groupBy(F.xxhash64("source").alias("hash")).count()
    top_sender = out_degrees.orderBy(F.desc("count"), "hash").first()
    mask = top_sender.hash ^ BEST_RANK if top_sender else 0
    return lambda vertex: F.xxhash64(vertex).bitwiseXOR(mask)


def _propagate_colours(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Propagate the minimum rank forward and backward along the edges until convergence.

    A vertex is dropped from the state once it has propagated `BEST_RANK`. Most are dropped early,
    so later iterations shuffle and write little data.
    """
    rank = _build_ranking(edges)
    forward = edges.select(
        F.lit(True).alias("along"), "source", F.col("target").alias("vertex")
    )
    arcs = forward.union(edges.select(F.lit(False), "target", "source"))
    state = initial_state = _aggregate_messages(
        _build_initial_messages(arcs, rank), scratch
    )
    while state.figures["changes"]:
        state = _aggregate_messages(_build_next_messages(state, arcs, rank), scratch)
    return (
        state.rows.union(initial_state.rows.withColumn("colour", F.lit(BEST_RANK)))
        .groupBy("vertex")
        .agg(
            F.max(F.when(F.col("along"), F.col("colour"))).alias("forward"),
            F.max(F.when(~F.col("along"), F.col("colour"))).alias("backward"),
        )
    )


def _build_initial_messages(arcs: DataFrame, rank: Rank) -> DataFrame:
    """Initialise each arc's endpoints to their own ranks and send the source rank to the target."""
    messages = [
        F.struct(
            F.col(col).alias("vertex"),
            rank(col).alias("held"),
            rank("source").alias("heard"),
        )
        for col in ("source", "vertex")
    ]
    return arcs.select("along", F.inline(F.array(*messages)))


def _build_next_messages(state: Checkpoint, arcs: DataFrame, rank: Rank) -> DataFrame:
    """Send each vertex its neighbours' updated colours and its parent's colour.

    A vertex's parent is the vertex whose rank is its current colour. Parent messages implement
    pointer jumping, which skips paths already traversed. An updated parent pushes its colour to
    its children, and an updated vertex pulls the colour of its new parent.
    """
    active = state.rows.where(F.col("colour") != BEST_RANK)
    msg_cols = [
        "along",
        rank("vertex").alias("speaker"),
        F.col("colour").alias("heard"),
    ]
    children = active.withColumnRenamed("colour", "speaker")

    updates = broadcast_if_few_rows(
        state.rows.where("changed").select(msg_cols), state.figures["changes"]
    )
    neighbours = arcs.select("along", "vertex", rank("source").alias("speaker"))
    pushed = neighbours.unionByName(children.drop("changed")).join(
        updates, ["along", "speaker"]
    )
    pulled = (
        children.where("changed")
        .join(active.select(msg_cols), ["along", "speaker"], "left")
        .select("along", "vertex", F.coalesce("heard", F.lit(BEST_RANK)).alias("heard"))
    )
    current = active.select("along", "vertex", F.col("colour").alias("held"))
    return current.unionByName(
        pulled.unionByName(pushed.drop("speaker")), allowMissingColumns=True
    )


def _aggregate_messages(messages: DataFrame, scratch: ScratchSpace) -> Checkpoint:
    current, incoming = F.col("held"), F.col("heard")
    next_state = (
        messages.groupBy("along", "vertex")
        .agg(F.min(current).alias("held"), F.min(incoming).alias("heard"))
        .where(current.isNotNull())
        .withColumns(
            {"colour": F.least(current, incoming), "changed": incoming < current}
        )
        .drop("held", "heard")
    )
    return scratch.save(next_state, changes=F.count_if("changed"))


def _filter_same_colour_edges(edges: DataFrame, colours: DataFrame) -> DataFrame:
    return (
        edges.join(colours.withColumnRenamed("vertex", "source"), "source")
        .join(
            colours.withColumnRenamed("vertex", "target"),
            ["target", "forward", "backward"],
        )
        .select("source", "target")
    )


def _with_closed_flag(members: DataFrame, links: DataFrame) -> DataFrame:
    rings = members.select("account_number", "ring_id")
    closed_flags = (
        links.join(rings.toDF("source", "ring_id"), "source")
        .join(rings.toDF("target", "target_ring"), "target", "left")
        .groupBy("ring_id")
        .agg(F.bool_and(F.equal_null("ring_id", "target_ring")).alias("is_closed"))
    )
    return members.join(save(closed_flags).rows, "ring_id").select(
        *members.columns, "is_closed"
    )
