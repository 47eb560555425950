"""Detection and salting of hot keys that would overload a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.session import get_shuffle_partitions

GROUP_ROWS_SETTING = "spark.barwright.groupRows"
DEFAULT_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.barwright.taskRows"
DEFAULT_TASK_ROWS = 300_000

# Salt buckets are hashed to tasks, so several small ones per task balance better than a large one.
_SALTS_PER_TASK = 4

# Sampled rows expected for the smallest hot key, enough to estimate its size to about 5 percent.
_SAMPLES_PER_HOT_KEY = 400


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and the number of salt buckets each needs. Falsy if there are none."""

    key: Column
    lanes: dict
    bunched: bool
    table_rows: float

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def only(self, key: str | None) -> "HotKeys":
        """Return a copy for use with a table filtered to a single string key."""
        return replace(self, lanes={k: n for k, n in self.lanes.items() if k == key})

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into a (non-hot, hot) pair of DataFrames."""
        is_hot = self._among(list(self.lanes))
        return rows.where(~F.coalesce(is_hot, F.lit(False))), rows.where(is_hot)

    def in_bounded_tasks(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply ``repartition_by_row_count`` using the sampled table's estimated row count."""
        return repartition_by_row_count(self.table_rows, rows, keys)

    def dispersed(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` if a hot key is concentrated in too few input partitions.

        Exact duplicates are distinguished by their input partition ID, which unlike a random
        number is stable across retries. That fails if many were compressed into one file split.
        """
        return (
            rows.repartition(get_shuffle_partitions(rows.sparkSession))
            if self.bunched
            else rows
        )

    def in_one_lane(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each hot-key row to one of its key's salt buckets. All other rows get salt 0."""
        row_hash = F.hash(F.spark_partition_id(), *rows.columns)
        return self.dispersed(rows).withColumn(
            salt_col, F.pmod(row_hash, self._lane_count())
        )

    def in_every_lane(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row for every salt of its key, to match rows salted by ``in_one_lane``."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
        )

    def _lane_count(self) -> Column:
        """Return the number of salt buckets for each row's key.

        Uses set lookups because a join would inflate Spark's size estimates and prevent broadcasts.
        """
        cases = (
            F.when(
                self._among([key for key, n in self.lanes.items() if n == count]), count
            )
            for count in set(self.lanes.values())
        )
        return F.coalesce(*cases, F.lit(1))

    def _among(self, values: list) -> Column:
        is_match = self.key.isin([value for value in values if value is not None])
        return is_match | self.key.isNull() if None in values else is_match


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    row_count: float, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``ceil(row_count / taskRows)`` partitions.

    Spark never increases the session's partition count, and coalesces partitions by compressed
    size, although sorts and hash tables need many times that much memory. A table that already
    has fewer rows per core is returned unchanged. Use the same count for both sides of a join.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / _get_rows_per_task(spark))
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1, ceiling: float = math.inf
) -> HotKeys:
    """Estimate the row count per key, reading only the key columns, and return the hot keys.

    A key is hot if its row count exceeds both ``spark.barwright.groupRows`` and the average
    shuffle partition size. Fewer keys than partitions can exceed that average, which bounds what
    is collected to the driver. ``fan_out`` is the expected number of output rows per input row.
    ``ceiling`` caps the partition size threshold at that many rows; when it is set, at most one
    key per ``groupRows`` rows is collected.

    The result only selects between two equivalent plans, so it is safe to rely on a sample and to
    identify composite keys by their hash.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_rows = (
        int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
        / fan_out
    )
    is_string_key = len(keys) == 1 and dict(rows.dtypes)[keys[0]] == "string"
    key = F.col(keys[0]) if is_string_key else F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        rows.select(key.alias("key"))
        .sample(fraction, seed=0)
        .withColumn("source", F.spark_partition_id())
        .rollup("key")
        .agg(
            F.count("*").alias("size"),
            F.approx_count_distinct("source", rsd=0.2).alias("sources"),
            F.grouping("key").alias("is_total"),
        )
        .where(F.col("size") > min_rows * fraction)
    )
    if math.isinf(ceiling):
        key_counts = key_counts.orderBy(F.desc("is_total"), F.desc("size")).limit(
            num_partitions
        )
    top_groups = sorted(key_counts.collect(), key=lambda group: -group.is_total)
    sample_size = top_groups[0].size if top_groups else 0
    threshold = max(
        min_rows * fraction, min(sample_size / num_partitions, ceiling * fraction)
    )
    rows_per_core = max(
        threshold, sample_size / rows.sparkSession.sparkContext.defaultParallelism
    )
    hot_groups = [group for group in top_groups[1:] if group.size > threshold]

    def get_salt_count(size: int) -> int:
        return _SALTS_PER_TASK * 2 ** math.ceil(math.log2(size / threshold))

    return HotKeys(
        key,
        lanes={group.key: get_salt_count(group.size) for group in hot_groups},
        bunched=any(group.size > rows_per_core * group.sources for group in hot_groups),
        table_rows=sample_size / fraction,
    )


def apply_with_single_shuffle(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Shuffle once by ``keys`` and apply ``transform``.

    Every grouping and window in ``transform`` must include ``keys``. Hot keys bypass the shuffle:
    for them, each step aggregates partially and shuffles by its own, finer-grained key. That works
    for transforms that reduce a group immediately. Others need ``hot_transform``, which distributes
    the same work across tasks and also receives every group too large for a single task.
    """
    ceiling = _get_rows_per_task(rows.sparkSession) if hot_transform else math.inf
    hot = find_hot_keys(rows, keys, ceiling=ceiling)
    regular_df, hot_df = hot.split(rows) if hot else (rows, None)
    result = transform(hot.in_bounded_tasks(regular_df.repartition(*keys), keys))
    return result.unionByName((hot_transform or transform)(hot_df)) if hot else result
