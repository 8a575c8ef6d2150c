"""An exact edit-distance self-join that avoids all-pairs comparison in large blocks.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged
at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join"). Oversized groups are therefore
split into subgroups that share a segment. That segment is then removed, and groups that are still
oversized are split again on the remainder, which also separates strings with a long common part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from tillhouse.operators.joins import aggregate_by_key, union_by_name, tiled_join
from tillhouse.session import materialize

# Direct comparison is cheaper than splitting for groups with at most this many strings on one side.
CROWD = 48


def find_similar_text_pairs(
    df: DataFrame, block_by: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Return all pairs of distinct strings in a block that are at most `max_edits` edits apart.

    `df` must have no duplicate rows. The result has the blocking keys, `text_a` < `text_b`,
    and their Levenshtein `distance` in code points.
    """
    block_keys = list(block_by)
    # Emit each string twice: as the shorter side of a pair, which is segmented, and as the longer.
    entries_df = df.select(
        *block_keys,
        lit(0).cast("bigint").alias("group"),
        explode(array(lit(True), lit(False))).alias("is_shorter"),
        col(text).alias("text"),
        col(text).alias("rest"),
    )
    keys = [*block_keys, "group"]
    small_group_dfs, unsplittable_dfs = [], []
    while True:
        group_stats_df = aggregate_by_key(
            entries_df,
            keys,
            least(count_if("is_shorter"), count_if(~col("is_shorter"))).alias("fewer"),
            F.max(when(col("is_shorter"), length("rest"))).alias("longest"),
        )
        with_stats_df = materialize(
            entries_df.join(group_stats_df.filter("fewer > 0"), keys)
        )
        small_group_dfs.append(with_stats_df.filter(col("fewer") <= CROWD))
        oversized_df = with_stats_df.filter(col("fewer") > CROWD)
        if oversized_df.isEmpty():
            break
        # These remainders are too short to segment, so nearly every pair is a match.
        max_length = when(col("is_shorter"), max_edits).otherwise(2 * max_edits)
        unsplittable_dfs.append(oversized_df.filter(length("rest") <= max_length))
        splittable_df = oversized_df.filter(
            least("longest", length("rest")) > max_edits
        )
        entries_df = materialize(
            _regroup_by_segment(splittable_df, block_keys, max_edits)
        )

    shorter_df, longer_df = _split_shorter_and_longer(
        union_by_name(*small_group_dfs), keys
    )
    candidates_df = shorter_df.join(longer_df, keys)
    if unsplittable_dfs:
        candidates_df = union_by_name(
            candidates_df,
            tiled_join(
                *_split_shorter_and_longer(union_by_name(*unsplittable_dfs), keys), keys
            ),
        )
    return (
        candidates_df.filter("shorter != longer")
        .select(
            *block_keys,
            least("shorter", "longer").alias("text_a"),
            greatest("shorter", "longer").alias("text_b"),
            levenshtein("shorter", "longer", max_edits).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _split_shorter_and_longer(
    entries_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    return (
        entries_df.filter("is_shorter").select(*keys, col("text").alias("shorter")),
        entries_df.filter("NOT is_shorter").select(*keys, col("text").alias("longer")),
    )


def _regroup_by_segment(
    entries_df: DataFrame, block_keys: list[str], max_edits: int
) -> DataFrame:
    """Assign each entry to one subgroup per segment (shorter) or candidate substring (longer)."""
    num_segments = max_edits + 1
    # Some unchanged segment i has at most i edits before it and max_edits - i after it.
    alignments = [
        struct(
            lit(segment).alias("piece"),
            lit(length_diff).alias("extra"),
            lit(shift).alias("shift"),
        )
        for segment in range(num_segments)
        for length_diff in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    remainder, segment = col("rest"), col("piece")
    shorter_length = length(remainder) - col("extra")
    start = floor(shorter_length * segment / num_segments).cast("int") + col("shift")
    end = floor(shorter_length * (segment + 1) / num_segments).cast("int") + col(
        "shift"
    )
    segment_text = substring(remainder, start + 1, end - start)
    return (
        entries_df.select("*", inline(array(*alignments)))
        .filter("NOT is_shorter OR (extra = 0 AND shift = 0)")
        .filter(
            (shorter_length >= num_segments) & (start >= 0) & (end <= length(remainder))
        )
        .select(
            *block_keys,
            xxhash64("group", shorter_length, segment, segment_text).alias("group"),
            "is_shorter",
            "text",
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
        )
        .distinct()
    )
