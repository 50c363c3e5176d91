"""Find an approximate nearest neighbour for every set without comparing all pairs.

This is an LSH forest (Bawa, Condie and Ganesan, 2005). Each tree hashes the items with a different seed and orders the
sets by their sorted hashes. Sets with more overlap tend to share a longer prefix, so a set's best candidate in a tree
is adjacent to it in sort order. The cost is linear regardless of how many sets are similar or identical.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starmart.operators.cleaning import prevent_filter_pushdown
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_max
from starmart.settings import get_shuffle_partitions
from starmart.sources.scratch import materialize

MIN_TREES = 32
TREES_PER_DOUBLING = 3
# Sort by this many leading hashes, then by a hash of the full signature, to keep sort keys small for large sets.
TREE_DEPTH = 16


def find_nearest_sets(
    df: DataFrame,
    key: str,
    items_col: str,
    min_similarity: float,
    num_trees: int | None = None,
) -> DataFrame:
    """Return each ``key`` with the best ``peer`` found, their ``shared`` item count and exact Jaccard ``similarity``.

    ``items_col`` must hold non-empty arrays without duplicates. Increasing ``num_trees`` improves match quality;
    by default it grows logarithmically with the number of sets.
    """
    sets = materialize(df.select(key, items_col), "sets")
    num_sets = sets.count()
    num_trees = num_trees or max(
        MIN_TREES, math.ceil(TREES_PER_DOUBLING * math.log2(num_sets + 1))
    )

    signature = sort_array(transform(items_col, lambda item: xxhash64("tree", item)))
    entries = (
        sets.repartition(get_shuffle_partitions(df.sparkSession), key)
        .withColumn("tree", explode(sequence(lit(1), lit(num_trees))))
        .select(key, "tree", signature.alias("signature"))
        .withColumn("branch", col("signature")[0])
        .withColumn(
            "path",
            array_append(F.slice("signature", 1, TREE_DEPTH), xxhash64("signature")),
        )
    )
    branches = prepare_ordered_groups(
        entries, ["tree", "branch"], ["path", key], stored=True, at_most=num_sets
    )
    adjacent_pairs = branches.running(
        previous=running_max(struct("path", key, "signature"), WindowFrame.BEFORE)
    ).rows

    overlaps = adjacent_pairs.select(
        array(key, f"previous.{key}").alias("pair"),
        array_size(array_intersect("signature", "previous.signature")).alias("shared"),
        (array_size("signature") + array_size("previous.signature")).alias("sizes"),
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    similar_pairs = prevent_filter_pushdown(overlaps, ["shared"]).filter(
        similarity >= min_similarity
    )
    symmetric_pairs = similar_pairs.select("*", posexplode("pair").alias("side", key))
    candidate = struct(
        similarity.alias("similarity"),
        col("pair")[1 - col("side")].alias("peer"),
        "shared",
    )
    best_matches = symmetric_pairs.groupBy(key).agg(F.max(candidate).alias("best"))
    return best_matches.select(key, "best.peer", "best.shared", "best.similarity")
