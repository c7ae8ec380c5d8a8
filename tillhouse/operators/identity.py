"""Identity resolution: group user ids that are connected by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, create_scratch_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max(col("end") == "high").alias("points_down")
    )
    return nodes.where(col("points_down") & (col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) of a two-column edge list to its component's minimum node (`low`).

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Paths shrink geometrically, the edge count never grows, and no adjacency list is
    collected in one task: a high-degree node's minimum is an aggregate, and its joins are salted.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    folder = create_scratch_folder(edge_list.sparkSession)
    edges = materialize(edges.where(col("high") > col("low")).distinct(), folder)
    while not _is_star_forest(edges):
        with folder as previous_folder:
            folder = create_scratch_folder(edge_list.sparkSession)
            edges = materialize(
                _small_star(materialize(_large_star(edges), previous_folder)), folder
            )
    return edges


def link_users_by_session(events: DataFrame) -> DataFrame:
    """Return each non-null user with the `group_id` (minimum user id) and `group_size` of their component."""
    user_events = events.where(isnotnull("user_id"))
    session_users = user_events.where(isnotnull("user_session")).select(
        "user_session", "user_id"
    )
    # Linking the users of a shared session to its minimum user id needs only one edge per user.
    shared_sessions = materialize(
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("low"), F.max("user_id").alias("greatest"))
        .where(col("low") < col("greatest"))
    )
    components = connected_components(
        lookup_join(session_users, shared_sessions, ["user_session"], "inner").select(
            "user_id", "low"
        )
    )

    sizes = components.groupBy("low").agg((count("*") + 1).alias("size"))
    user_groups = lookup_join(components, sizes, ["low"]).unionByName(
        sizes.withColumn("high", col("low"))
    )
    users = user_events.select("user_id").distinct()
    return users.join(
        user_groups.withColumnRenamed("high", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("low", "user_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
