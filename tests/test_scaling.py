"""Test the group-splitting and salting code paths against plain Python reference results."""

import datetime as dt
import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.scaling.graphs import connected_components, resolve_chains
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import salted_join, point_in_time_join, lookup
from barwright.scaling.matrices import sum_matrices
from barwright.scaling.medians import compute_exact_medians
from barwright.scaling.series import Series
from barwright.session import checkpoint
from tests.comparing import collect_row_counts

# Skewed data: a hot key with many values, a null key with many duplicate rows, and many small groups.
ROWS = random.Random(1).sample(
    [("hot", value % 400) for value in range(1000)]
    + [(None, 7)] * 1000
    + [(f"k{value % 90}", value) for value in range(1000)],
    3000,
)
GROUPS = {
    key: sorted(value for _, value in rows)
    for key, rows in groupby(
        sorted(ROWS, key=lambda row: str(row[0])), key=lambda row: row[0]
    )
}


@pytest.fixture(scope="module")
def rows(strained_spark):
    return (
        strained_spark.createDataFrame(ROWS, "key string, value long")
        .repartition(8)
        .cache()
    )


def max_partition_share(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_find_hot_keys_flags_only_oversized_groups(spark, rows):
    assert set(find_hot_keys(rows, ["key"]).lanes) == {"hot", None}
    assert len(find_hot_keys(rows, ["key", "value"]).lanes) == 1
    assert not find_hot_keys(spark.createDataFrame(ROWS, rows.schema), ["key"])


def test_window_frames_span_preceding_and_following_blocks(rows):
    windowed_series = Series.of(rows, ["key"], ["value"]).with_columns(
        lambda w: {"around": F.sum("value").over(w.rowsBetween(-45, 3))},
        behind=45,
        ahead=3,
    )
    assert collect_row_counts(windowed_series.select("*")) == Counter(
        (key, value, sum(values[max(0, i - 45) : i + 4]))
        for key, values in GROUPS.items()
        for i, value in enumerate(values)
    )
    assert max_partition_share(windowed_series.select("*").where("around >= 0")) < 0.25


def test_duplicate_rows_from_single_partition_are_distributed_across_tasks(
    strained_spark,
):
    skewed_df = strained_spark.createDataFrame(
        [("a", 1)] * 4000, "key string, value long"
    ).coalesce(1)
    lookup_df = strained_spark.createDataFrame([("a", 2)], "key string, tag long")
    sorted_df = Series.of(skewed_df, ["key"], ["value"]).select_sorted("*")
    assert max_partition_share(checkpoint(sorted_df)) < 0.3
    assert max_partition_share(lookup(skewed_df, lookup_df, ["key"])) < 0.5


def test_filtered_rows_are_excluded_from_row_numbers_totals_and_windows(rows):
    result_df = (
        Series.of(rows, ["key"], ["value"])
        .where(~F.col("value").between(50, 300))
        .with_running_total("total", F.col("value"))
        .with_row_number("place", "size")
        .with_columns(lambda w: {"before": F.lag("value").over(w)}, behind=1)
        .select("key", "place", "size", "total", "before")
    )
    filtered_groups = {
        key: [v for v in values if not 50 <= v <= 300] for key, values in GROUPS.items()
    }
    assert collect_row_counts(result_df) == Counter(
        (key, row_number, len(values), total, prev_value)
        for key, values in filtered_groups.items()
        for row_number, (total, prev_value) in enumerate(
            zip(accumulate(values), [None, *values]), 1
        )
    )


def test_medians_are_exact_for_odd_even_and_split_groups(rows):
    medians = dict(compute_exact_medians(rows, ["key"], "value").collect())
    assert medians == {key: statistics.median(values) for key, values in GROUPS.items()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained_spark, rows, how):
    tags = [("hot", 1), ("k3", 2), (None, 3)]
    lookup_df = strained_spark.createDataFrame(tags, "key string, tag int")
    assert collect_row_counts(
        lookup(rows, lookup_df, ["key"], how)
    ) == collect_row_counts(rows.join(lookup_df, "key", how))


def test_salted_join_is_complete_and_balanced_when_both_sides_are_skewed(rows):
    left_df = rows.where("value < 100")
    right_df = rows.withColumnRenamed("value", "other")
    joined_df = salted_join(
        left_df,
        right_df,
        ["key"],
        *(find_hot_keys(df, ["key"]) for df in (left_df, right_df)),
    )
    checksum_exprs = [F.count("*"), F.sum(F.hash("key", "value", "other"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key").agg(*checksum_exprs).first()
    )
    assert max_partition_share(joined_df) < 0.3


def test_point_in_time_join_matches_version_valid_at_each_timestamp(spark):
    start = dt.datetime(2025, 1, 1)
    microsecond = dt.timedelta(microseconds=1)
    boundaries = [
        start + microsecond * offset
        for offset in accumulate([0, 0, *(3**n for n in range(32))])
    ]
    version_rows = [
        ("A", n, *interval)
        for n, interval in enumerate(zip([None, *boundaries], [*boundaries, None]))
    ]
    timestamps = sorted(
        {
            boundary + microsecond * shift
            for boundary in boundaries
            for shift in (-1, 0, 1)
        }
    )
    probes_df = spark.createDataFrame(
        [("A", as_of) for as_of in timestamps], "key string, at timestamp_ntz"
    )
    versions_df = spark.createDataFrame(
        version_rows,
        "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    hot_keys = [find_hot_keys(df, ["key"]) for df in (probes_df, versions_df)]
    joined_df = point_in_time_join(
        probes_df, versions_df, ["key"], "at", *hot_keys
    ).select("at", "version")
    assert collect_row_counts(joined_df) == Counter(
        (as_of, sum(boundary <= as_of for boundary in boundaries))
        for as_of in timestamps
    )


def test_long_chains_resolve_to_terminal_node(spark):
    edges_df = spark.range(100).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("target")
    )
    assert collect_row_counts(resolve_chains(edges_df)) == Counter(
        (node, 100, 100 - node) for node in range(100)
    )


def test_connected_components_handles_long_paths_and_star_graphs(strained_spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((leaf, 999) for leaf in range(100, 400)), (50, 50)]
    components_df = connected_components(
        strained_spark.createDataFrame(edges, "a long, b long")
    )
    expected = {node: 0 for node in range(1, 40)} | {
        node: 100 for node in [*range(101, 400), 999]
    }
    assert dict(components_df.select("node", "root").collect()) == expected


def test_sum_matrices_handles_matrices_larger_than_one_chunk(spark):
    base_matrix = np.arange(500 * 900.0).reshape(500, 900)
    total = sum_matrices(
        spark.range(10),
        lambda batch: base_matrix * batch["id"].sum(),
        base_matrix.shape,
    )
    assert np.array_equal(total, 45 * base_matrix)
