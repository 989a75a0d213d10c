"""Connected components of the bipartite user-movie graph, where each rating is an edge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.graph import lowest_connected
from matinee.operators.joins import lookup, lookup_all
from matinee.runtime import materialize
from matinee.schemas import USER_MOVIE_KEYS


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie with its ``component`` (lowest user id) and the component's size.

    Each movie is first contracted into one of its users, leaving a user-only graph.
    """
    user_movie_pairs = ratings.select(USER_MOVIE_KEYS)
    anchors = materialize(
        user_movie_pairs.groupBy("movieid").agg(F.min("userid").alias("anchor")),
        "anchors",
    )
    edges = (
        lookup(user_movie_pairs, anchors, "movieid")
        .select("userid", "anchor")
        .toDF("a", "b")
    )
    labels = component_labels(edges)
    users = labels.select(
        F.lit("user").alias("side"), F.col("node").alias("id"), "label"
    )
    movies = lookup(anchors, labels.toDF("anchor", "label"), "anchor").select(
        F.lit("movie").alias("side"), F.col("movieid").alias("id"), "label"
    )
    members = materialize(users.unionByName(movies), "members")
    is_user = F.col("side") == "user"
    component_sizes = members.groupBy("label").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("user_count"),
        F.count_if(~is_user).alias("movie_count"),
    )
    return lookup(members, component_sizes, "label").drop("label")


def component_labels(edges: DataFrame, last_edges: int = 50_000) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes
    pseudo-randomly and maps each node to the lowest-ranked of itself and its neighbours. The graph
    is expected to shrink by a constant fraction per iteration, so even long chains converge quickly.
    Once at most ``last_edges`` edges remain, a single task labels the remaining graph.
    """
    merge_history = []
    while not merge_history or edges.count() > last_edges:
        merge_history.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_history)), "moves")
        )
        edges = materialize(_contract_edges(edges, merge_history[-1]), "edges")
    labels = edges.coalesce(1).mapInArrow(lowest_connected, "node bigint, label bigint")
    for merge_targets in reversed(merge_history):
        joined = lookup(merge_targets, labels.toDF("target", "label"), "target", "left")
        resolved_label = F.coalesce("label", "target").alias("label")
        labels = materialize(joined.select("node", resolved_label), "labels")
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", hash_node("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    endpoint_mappings = {
        "a": merge_targets.toDF("a", "new_a"),
        "b": merge_targets.toDF("b", "new_b"),
    }
    contracted = lookup_all(edges, endpoint_mappings).filter(
        F.col("new_a") != F.col("new_b")
    )
    return contracted.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
