"""Daily indicators for bars that are unique by symbol and date.

Each series has at most one row per calendar day, and all windows reuse the partitioning from the
cleaning step, so none of these functions adds a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window, trailing_stddev, trailing_mean
from barwright.functions.indicators import (
    close_change,
    daily_return_pct,
    previous_close,
    simple_rsi,
)
from barwright.functions.rounding import round_half_up
from barwright.functions.times import explode_periods
from barwright.schemas import BAR_KEY

MAX_LOOKBACK_BARS = 50


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` as a fraction; null on a symbol's first bar."""
    return bars.withColumn(
        "daily_return", F.col("close_price") / previous_close(symbol_window()) - 1
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` and drop the bars where it is null."""
    return with_daily_return(bars).where(F.col("daily_return").isNotNull())


def rounded_average(length: int, window_spec: WindowSpec | None = None) -> Column:
    """Return the moving average of the close, rounded to the published 2 decimals."""
    return round_half_up(
        trailing_mean("close_price", length, window_spec or symbol_window()), 2
    )


def rounded_rsi(period: int = 14) -> Column:
    """Return the simple RSI, rounded to the published 2 decimals; null on a symbol's first bar."""
    return round_half_up(
        simple_rsi(close_change(symbol_window()), period, symbol_window()), 2
    )


def rounded_averages(bars: DataFrame) -> DataFrame:
    """Return each close with its rounded ``ma_20`` and ``ma_50``."""
    averages = [rounded_average(length).alias(f"ma_{length}") for length in (20, 50)]
    return bars.select(*BAR_KEY, "close_price", *averages)


def _price_indicators() -> dict[str, Column]:
    window_spec = symbol_window()
    return {
        "ma_20": trailing_mean("close_price", 20, window_spec),
        "ma_50": trailing_mean("close_price", 50, window_spec),
        "daily_return_pct": daily_return_pct(window_spec),
        "volatility_20d": trailing_stddev(
            daily_return_pct(window_spec), 20, window_spec
        ),
        "rsi_14": simple_rsi(close_change(window_spec), 14, window_spec),
    }


def feature_table(bars: DataFrame) -> DataFrame:
    """Build a wide table with one row per bar and every core indicator, unrounded."""
    baseline = trailing_mean("volume", 30, symbol_window())
    return (
        bars.select(*BAR_KEY, "close_price", "volume")
        .withColumns({**_price_indicators(), "avg_vol_30d": baseline})
        .withColumn("vol_ratio", F.try_divide("volume", "avg_vol_30d"))
    )


def with_recency_rank(bars: DataFrame) -> DataFrame:
    """Add ``age``, the row number within each symbol by descending date (1 is the latest bar)."""
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return bars.withColumn("age", F.row_number().over(recency_window))


def latest_indicators(closes: DataFrame) -> DataFrame:
    """Compute price indicators for each symbol's latest bar, using only its lookback window."""
    return (
        with_recency_rank(closes)
        .where(F.col("age") <= MAX_LOOKBACK_BARS)
        .withColumns(_price_indicators())
        .where(F.col("age") == 1)
        .select(*BAR_KEY, "close_price", "ma_20", "ma_50", "volatility_20d", "rsi_14")
    )


def volatility_bands(
    bars: DataFrame, window: int = 20, num_stddevs: float = 2, atr_window: int = 14
) -> DataFrame:
    """Compute Bollinger Bands at ``num_stddevs`` standard deviations and the average true range."""
    window_spec = symbol_window()
    high = F.col("high_price")
    low = F.col("low_price")
    prev_close = previous_close(window_spec)
    true_range = F.when(
        (high - low).isNotNull(),
        F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    )
    middle = F.col("middle_band")
    spread = F.col("spread")
    return bars.withColumns(
        {
            "middle_band": trailing_mean("close_price", window, window_spec),
            "spread": num_stddevs * trailing_stddev("close_price", window, window_spec),
            "true_range": true_range,
        }
    ).select(
        *BAR_KEY,
        "close_price",
        middle,
        (middle + spread).alias("upper_band"),
        (middle - spread).alias("lower_band"),
        trailing_mean("true_range", atr_window, window_spec).alias(f"atr_{atr_window}"),
    )


def rolling_year_range(bars: DataFrame, weeks: int = 52) -> DataFrame:
    """Compute the rolling high and low close over ``weeks`` calendar weeks and flag new extremes.

    A sliding frame would rescan a year of bars for every row. Instead, dates are bucketed into
    blocks of the window length. A bar's window is then a prefix of its own block plus a suffix of
    the previous block, and each part is a running min/max that costs O(1) per row.
    """
    window_days = 7 * weeks
    close = F.col("close_price")
    is_prev_block = F.col("blocks_ago") == 1
    bucketed = bars.select(
        *BAR_KEY, close, F.explode(F.array(F.lit(0), F.lit(1))).alias("blocks_ago")
    ).withColumns(
        {
            "block": F.floor(F.unix_date("date") / window_days) + F.col("blocks_ago"),
            "offset": F.pmod(F.unix_date("date"), F.lit(window_days)),
        }
    )
    block_window = Window.partitionBy("symbol", "block")
    prefix = block_window.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    suffix = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_close = F.when(~is_prev_block, close)
    prev_block_close = F.when(is_prev_block, close)
    prior_extremes = bucketed.withColumns(
        {
            "high": F.greatest(
                F.max(block_close).over(prefix), F.max(prev_block_close).over(suffix)
            ),
            "low": F.least(
                F.min(block_close).over(prefix), F.min(prev_block_close).over(suffix)
            ),
        }
    )
    return prior_extremes.where(~is_prev_block).select(
        *BAR_KEY,
        close,
        F.greatest(close, "high").alias(f"high_{weeks}w"),
        F.least(close, "low").alias(f"low_{weeks}w"),
        F.coalesce(close > F.col("high"), F.lit(False)).alias("new_high"),
        F.coalesce(close < F.col("low"), F.lit(False)).alias("new_low"),
    )


def resample_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Resample OHLCV bars to each period and add each symbol's period-over-period return."""
    has_open = F.col("open_price").isNotNull()
    resampled = (
        bars.select("*", explode_periods(*periods))
        .groupBy("period", "symbol", "period_start")
        .agg(
            F.min_by("open_price", F.when(has_open, F.col("date"))).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )
    window_spec = Window.partitionBy("symbol", "period").orderBy("period_start")
    return resampled.withColumn("return_pct", daily_return_pct(window_spec))
