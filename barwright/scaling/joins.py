"""Skew-aware joins and temporal joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import expanding_window
from barwright.functions.times import to_epoch_micros
from barwright.scaling.hot_keys import HotKeys, find_hot_keys
from barwright.schemas import BAR_KEY
from barwright.session import get_shuffle_partitions

SALT_COLUMN = "_lane"
_RIGHT_SALT_COLUMN = "_right_lane"

# Validity intervals are bucketed into time cells of 2**0, 2**5, ..., 2**60 microseconds.
_CELL_STEP = 5
_TIME_BITS = 60


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys of ``df``.

    Adaptive query execution cannot split a skewed join whose other side was just grouped by the
    join key, which is the usual case here. ``how`` must not keep unmatched rows of ``lookup_df``.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup_df, list(keys), how)
    df = hot.in_one_lane(df, SALT_COLUMN)
    lookup_df = hot.in_every_lane(lookup_df, SALT_COLUMN)
    return df.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot: HotKeys,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on either side.

    The result includes ``SALT_COLUMN``, which is constant for each left row. A window partitioned
    by the join keys, the salt and the left row's ID reuses the join's partitioning, which avoids
    shuffling the much larger output.
    """
    salt_cols = []
    if left_hot:
        left, right = left_hot.in_one_lane(left, SALT_COLUMN), left_hot.in_every_lane(
            right, SALT_COLUMN
        )
        salt_cols.append(SALT_COLUMN)
    if right_hot:
        left = right_hot.in_every_lane(left, _RIGHT_SALT_COLUMN)
        right = right_hot.in_one_lane(right, _RIGHT_SALT_COLUMN)
        salt_cols.append(_RIGHT_SALT_COLUMN)
    if salt_cols:
        # A fixed count stops Spark from coalescing partitions with small input but large output.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            df.repartition(num_partitions, *keys, *salt_cols) for df in (left, right)
        )
    joined = left.join(right, [*keys, *salt_cols]).drop(_RIGHT_SALT_COLUMN)
    return joined if left_hot else joined.withColumn(SALT_COLUMN, F.lit(0))


def point_in_time_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    probes_hot: HotKeys,
    versions_hot: HotKeys,
) -> DataFrame:
    """Join each probe row to the versions where ``valid_from <= time_col < valid_to``.

    Null bounds are treated as unbounded.

    Comparing every probe of a key with every version would be quadratic. Instead, each version is
    bucketed into one or two time cells of the smallest width that covers its interval, and each
    probe checks one cell per width. Successive versions of a record do not overlap, so a cell
    holds at most a few dozen of them, however often the record was revised.
    """

    def to_unsigned_micros(timestamp_col: str) -> Column:
        return to_epoch_micros(timestamp_col) + 2 ** (_TIME_BITS - 1)

    def get_cell_id(micros_col: str) -> Column:
        return F.call_function("shiftright", F.col(micros_col), F.col("_width"))

    interval_bits = F.log2(F.col("_last") - F.col("_first") + 1)
    bucketed_versions = (
        versions.withColumns(
            {
                "_first": F.coalesce(to_unsigned_micros("valid_from"), F.lit(0)),
                "_last": F.coalesce(
                    to_unsigned_micros("valid_to"), F.lit(2**_TIME_BITS)
                )
                - 1,
            }
        )
        .where(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_width",
            F.least(
                F.ceil(interval_bits / _CELL_STEP) * _CELL_STEP, F.lit(_TIME_BITS)
            ).cast("int"),
        )
        .withColumn(
            "_cell", F.explode(F.sequence(get_cell_id("_first"), get_cell_id("_last")))
        )
    )
    bucketed_probes = (
        probes.withColumn("_tick", to_unsigned_micros(time_col))
        .withColumn(
            "_width",
            F.explode(F.sequence(F.lit(0), F.lit(_TIME_BITS), F.lit(_CELL_STEP))),
        )
        .withColumn("_cell", get_cell_id("_tick"))
    )
    return (
        salted_join(
            bucketed_probes,
            bucketed_versions,
            [*keys, "_width", "_cell"],
            probes_hot,
            versions_hot,
        )
        .where(F.col("_tick").between(F.col("_first"), F.col("_last")))
        .drop("_tick", "_first", "_last", "_width", "_cell", SALT_COLUMN)
    )


def as_of_join(left: DataFrame, right: DataFrame, forward: bool = False) -> DataFrame:
    """Join each ``left`` row to the nearest strictly earlier ``right`` row for the same symbol.

    With ``forward``, use the nearest strictly later row. ``right`` has one row per symbol and date
    and ``left`` only a few, so they are unioned and scanned once to avoid an inequality join.
    """
    value_cols = [name for name in right.columns if name not in BAR_KEY]
    right_structs = right.select(*BAR_KEY, F.struct(*value_cols).alias("_mark"))
    is_right = F.col("_mark").isNotNull()
    window = Window.partitionBy("symbol").orderBy(
        F.desc("date") if forward else "date", is_right
    )
    return (
        left.unionByName(right_structs, allowMissingColumns=True)
        .withColumn(
            "_nearest", F.last("_mark", ignorenulls=True).over(expanding_window(window))
        )
        .where(~is_right)
        .select(*left.columns, "_nearest.*")
    )
