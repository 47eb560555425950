"""Market statistics for very large groups, computed with mergeable sketches and counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.times import explode_periods
from barwright.operators.indicators import daily_returns
from barwright.operators.market import with_sector
from barwright.operators.tape import is_valid_trade, distinct_valid_trades
from barwright.session import stage_as_parquet


def return_quantiles(
    bars: DataFrame,
    listings: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate daily return percentiles by sector and year, plus a yearly rollup (null sector).

    Each estimate is an observed return with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(100 * F.col("daily_return"), fractions, accuracy)
    return (
        with_sector(daily_returns(bars), listings)
        .withColumn("year", F.year("date"))
        .groupingSets([["sector", "year"], ["year"]], "sector", "year")
        .agg(F.count("*").alias("returns"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "return_pct"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("sector", "year", "percentile", "returns", "return_pct")
    )


def active_symbols(trades: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct symbols traded per venue by day, week and month.

    Trades are scanned once to build a HyperLogLog sketch per venue and day, and those are unioned
    for longer periods. The default precision has a standard error of 0.8 percent. Duplicates do not
    affect a sketch, so no shuffle is needed to deduplicate redelivered trades.
    """
    daily_sketches = (
        trades.where(is_valid_trade())
        .groupBy("venue", F.col("traded_at").cast("date").alias("date"))
        .agg(F.hll_sketch_agg(F.xxhash64("symbol"), precision).alias("sketch"))
    )
    return (
        daily_sketches.select(
            "venue", "sketch", explode_periods("day", "week", "month")
        )
        .groupBy("venue", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_symbols"))
    )


def most_traded(trades: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` symbols by trade count.

    Counts are exact because a frequent-items sketch finds no heavy hitters when trades are spread
    evenly over many symbols. Spark uses partial aggregation and keeps only each task's top rows
    before shuffling by week.
    """
    by_week_and_symbol = distinct_valid_trades(trades).groupBy(
        F.trunc("date", "week").alias("week"), "symbol"
    )
    counts = stage_as_parquet(by_week_and_symbol.agg(F.count("*").alias("trade_count")))
    weekly_totals = counts.groupBy("week").agg(
        F.sum("trade_count").alias("week_trades")
    )
    rank_window = Window.partitionBy("week").orderBy(F.desc("trade_count"), "symbol")
    return (
        counts.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .join(weekly_totals, "week")
        .select("week", "rank", "symbol", "trade_count", "week_trades")
    )
