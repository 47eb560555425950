"""Pipeline that lands and loads watchlist quotes, then builds the dashboard's comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators import features
from barwright.operators.charts import comparison_metrics
from barwright.operators.profiles import coverage
from barwright.operators.universe import join_watchlists
from barwright.plans.loading import write_landing_bars, reload_table
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import lookup
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY
from barwright.session import stage_as_parquet
from barwright.sources import vendor
from barwright.sources.landing import encode_symbol
from barwright.sources.tables import Table

_WATCHLIST_KEY = ["list_id", "symbol"]


def watchlist_to_comparison(
    watchlists: DataFrame, frames: DataFrame, landing_path: str, table_path: str
) -> DataFrame:
    """Land all watchlist quotes, load them into a table, and compare each watchlist's tickers.

    Returns one row per watchlist and ticker. ``status`` is ``loaded`` or the reason data is
    missing: ``no_download``, ``unusable`` (no usable download) or ``outside_period`` (no quotes in
    range). A rerun replaces the files and their rows in the table. Tickers that cannot be written
    verbatim to a landing file, such as those with a comma, are stored under their
    ``landing.encode_symbol`` name.
    """
    spark = frames.sparkSession
    entries = watchlists.where(F.col("symbol").isNotNull())
    quotes = stage_as_parquet(
        vendor.get_current_bars(
            frames.join(_get_distinct_tickers(entries), "ticker", "left_semi")
        )
    )
    combined_watchlist = entries.withColumn("list_id", F.lit(0))
    bars = join_watchlists(
        quotes, combined_watchlist, find_hot_keys(quotes, ["symbol"])
    ).drop("list_id")
    write_landing_bars(
        _encode_symbols(bars),
        _get_distinct_tickers(_encode_symbols(entries)),
        landing_path,
    )
    if (
        not reload_table(spark, landing_path, table_path)
        .where("status = 'malformed'")
        .isEmpty()
    ):
        raise ValueError(
            f"{landing_path} holds malformed lines, so the table is out of date"
        )

    comparison = _compare_watchlist_symbols(
        Table(spark, table_path).read(), _encode_symbols(entries)
    )
    comparison = comparison.withColumnRenamed("symbol", "landed_as")
    watchlist_symbols = lookup(
        entries.select(*_WATCHLIST_KEY).distinct(),
        _summarize_downloads(frames),
        ["symbol"],
    )
    status = (
        F.when(F.col("rows") > 0, "loaded")
        .when(F.isnull("is_usable"), "no_download")
        .when(F.col("is_usable"), "outside_period")
        .otherwise("unusable")
    )
    return (
        watchlist_symbols.withColumn("landed_as", encode_symbol(F.col("symbol")))
        .join(comparison, ["list_id", "landed_as"], "left")
        .select(
            *_WATCHLIST_KEY,
            status.alias("status"),
            *comparison.columns[len(_WATCHLIST_KEY) :],
        )
        .fillna({"rows": 0})
    )


def _compare_watchlist_symbols(
    stored_bars: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Compute coverage and comparison metrics per watchlist and symbol.

    Bars are filtered by date first, so a return spans any gap between a watchlist's date ranges.
    """
    hot_symbols = find_hot_keys(stored_bars, ["symbol"])
    watchlist_bars = join_watchlists(
        stored_bars.select(*BAR_KEY, "close_price", "volume"), watchlists, hot_symbols
    )
    series = features.with_returns(
        Series.of(watchlist_bars, _WATCHLIST_KEY, ["date", "close_price"], hot_symbols)
    )
    return (
        series.select("*")
        .groupBy(*_WATCHLIST_KEY)
        .agg(*coverage(), *comparison_metrics())
    )


def _summarize_downloads(frames: DataFrame) -> DataFrame:
    is_usable = F.bool_or(vendor.is_usable()).alias("is_usable")
    return frames.groupBy(F.col("ticker").alias("symbol")).agg(is_usable)


def _get_distinct_tickers(watchlists: DataFrame) -> DataFrame:
    return watchlists.select(F.col("symbol").alias("ticker")).distinct()


def _encode_symbols(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", encode_symbol(F.col("symbol")))
