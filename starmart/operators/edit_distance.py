"""Find all string pairs within an edit distance without comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shift it by a bounded offset
(Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore serve as blocking keys. When many strings share one,
such as a common first name, it is removed and the remainder is split again, until the blocks are small or the
remainder is too short to split. Blocking never drops a true match, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from starmart.operators.cleaning import prevent_filter_pushdown
from starmart.operators.joins import join_many_to_many, lookup, measure_bytes
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize


def find_pairs_within_distance(
    df: DataFrame,
    group_col: str,
    text_col: str,
    max_distance: int,
    small_block: int = 16,
) -> DataFrame:
    """Return ``group_col``, ``text_a``, ``text_b`` and ``distance`` for same-group pairs within ``max_distance``.

    Each pair occurs once, with ``text_a <= text_b``, and self-pairs are included. ``df`` is read more than
    once. A block is not split further once its index or probe side has at most ``small_block`` entries.
    """
    entries = _split_blocks(
        _build_index_and_probe_entries(df, group_col, text_col, max_distance),
        max_distance,
    )
    finalized_entries = []
    while True:
        block_stats = entries.groupBy("block").agg(
            least(count_if("probes"), count_if(~col("probes"))).alias("smaller_side"),
            F.max("length").alias("length"),
        )
        needs_split = (col("smaller_side") > small_block) & (
            col("length") > max_distance
        )
        oversized_blocks = materialize(
            block_stats.filter(needs_split).select("block"), "blocks"
        )
        size_bytes = measure_bytes(oversized_blocks)
        if size_bytes == 0:
            return _compare_candidates(
                union_all([*finalized_entries, entries]), max_distance
            ).withColumnRenamed("group", group_col)
        finalized_entries.append(
            lookup(
                entries,
                oversized_blocks,
                ["block"],
                "anti",
                spread_by=["text"],
                table_bytes=size_bytes,
            )
        )
        entries_to_split = lookup(
            entries,
            oversized_blocks,
            ["block"],
            "semi",
            spread_by=["text"],
            table_bytes=size_bytes,
        )
        entries = materialize(
            _split_blocks(entries_to_split, max_distance).distinct(), "pieces"
        )


def _build_index_and_probe_entries(
    df: DataFrame, group_col: str, text_col: str, max_distance: int
) -> DataFrame:
    """Emit one index entry per string, plus one probe entry per possible match ``length`` up to its own."""
    texts = (
        df.select(col(group_col).alias("group"), col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    entry_specs = [(False, 0)] + [
        (True, length_diff) for length_diff in range(max_distance + 1)
    ]
    entries = [
        struct(
            lit(is_probe).alias("probes"),
            (F.length("text") - length_diff).alias("length"),
        )
        for is_probe, length_diff in entry_specs
    ]
    return texts.select(
        "*",
        xxhash64("group").alias("block"),
        col("text").alias("rest"),
        inline(array(*entries)),
    ).filter(col("length") >= 0)


def _split_blocks(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one sub-block per segment of ``rest``. Probe entries cover every feasible shift."""
    length, remainder, segment, shift = map(col, ("length", "rest", "piece", "shift"))
    segment_shifts = [
        struct(lit(index).alias("piece"), lit(offset).alias("shift"))
        for index in range(max_distance + 1)
        for offset in range(-index, index + 1)
    ]
    start = floor(segment * length / (max_distance + 1)) + shift
    end = floor((segment + 1) * length / (max_distance + 1)) + shift
    min_suffix_edits = F.abs(F.length(remainder) - length - shift)
    is_feasible = when(
        col("probes"), min_suffix_edits <= max_distance - segment
    ).otherwise(shift == 0)
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(is_feasible & (start >= 0) & (end <= F.length(remainder)))
        .select(
            "group",
            "text",
            "probes",
            xxhash64(
                "block", length, segment, substr(remainder, start + 1, end - start)
            ).alias("block"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            (length - (end - start)).alias("length"),
        )
    )


def _compare_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    index_entries = entries.filter(~col("probes")).select(
        "group", "block", col("text").alias("a")
    )
    probe_entries = entries.filter("probes").select(
        "group", "block", col("text").alias("b")
    )
    a, b = col("text_a"), col("text_b")
    # Deduplicate pairs first: similar strings share several blocks, and Levenshtein is expensive on long strings.
    candidates = join_many_to_many(index_entries, probe_entries, ["group", "block"])
    pairs = candidates.select(
        "group", least("a", "b").alias("text_a"), greatest("a", "b").alias("text_b")
    ).distinct()
    distances = pairs.withColumn(
        "distance", when(a == b, 0).otherwise(levenshtein(a, b, max_distance))
    )
    return prevent_filter_pushdown(distances, ["distance"]).filter(col("distance") >= 0)
