"""Per-symbol trading signals and their backtested returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import (
    unbounded_window,
    symbol_window,
    expanding_window,
    trailing_mean,
)
from barwright.functions.indicators import (
    daily_return_pct,
    percent_change,
    previous_close,
    rsi_zone,
)
from barwright.operators.indicators import rounded_averages, rounded_rsi
from barwright.schemas import BAR_KEY


def forward_return_pct(bars_ahead: int) -> Column:
    """Return the percent change to the close ``bars_ahead`` bars later, or null if there is none."""
    return percent_change(
        F.lead("close_price", bars_ahead).over(symbol_window()), F.col("close_price")
    )


def ma_crossovers(bars: DataFrame) -> DataFrame:
    """Find days when the 20-day MA crosses above (``golden``) or below (``death``) the 50-day MA.

    Days on which the rounded averages are equal are ignored.
    """
    signal = F.when(F.col("ma_20") > F.col("ma_50"), "golden").otherwise("death")
    return (
        rounded_averages(bars)
        .where(F.col("ma_20") != F.col("ma_50"))
        .withColumns(
            {"signal": signal, "side_before": F.lag(signal).over(symbol_window())}
        )
        .where(F.col("signal") != F.col("side_before"))
        .select(*BAR_KEY, "signal", "close_price", "ma_20", "ma_50")
    )


def crossover_strategy_returns(bars: DataFrame) -> DataFrame:
    """Backtest a moving average crossover strategy against buy-and-hold for each symbol.

    The strategy is long only while the 20-day average is above the 50-day average. Positions use
    the previous bar's averages to avoid look-ahead bias. Trading costs are ignored.
    """
    window = symbol_window()
    is_bullish = F.col("ma_20") > F.col("ma_50")
    is_held = F.col("held")
    positions = rounded_averages(bars).withColumns(
        {
            "held": F.lag(is_bullish, 1, False).over(window),
            "held_before": F.lag(is_bullish, 2, False).over(window),
            "growth": F.col("close_price") / previous_close(window),
        }
    )
    return positions.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if(is_held).alias("held_bars"),
        F.count_if(is_held & ~F.col("held_before")).alias("entries"),
        F.product(F.when(is_held, F.col("growth")).otherwise(1.0)).alias(
            "strategy_growth"
        ),
        (F.max_by("close_price", "date") / F.min_by("close_price", "date")).alias(
            "hold_growth"
        ),
    )


def rsi_episodes(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive overbought or oversold bars per symbol."""
    window, zone = symbol_window(), F.col("zone")
    zone_changed = ~zone.eqNullSafe(F.lag(zone).over(window))
    return (
        bars.withColumns(
            {"rsi": rounded_rsi(), "is_last": F.lead("date").over(window).isNull()}
        )
        .withColumn("zone", rsi_zone(F.col("rsi")))
        .withColumn(
            "start_date",
            F.max(F.when(zone_changed, F.col("date"))).over(expanding_window(window)),
        )
        .where(zone != "neutral")
        .groupBy("symbol", "start_date", "zone")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.when(zone == "overbought", F.max("rsi"))
            .otherwise(F.min("rsi"))
            .alias("extreme_rsi"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .select(
            "symbol", "start_date", "end_date", "zone", "bars", "extreme_rsi", "ongoing"
        )
    )


def spike_forward_returns(
    bars: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    window_size: int = 30,
    factor: float = 2,
) -> DataFrame:
    """Return each volume spike with its same-day return and its forward return per horizon."""
    baseline = F.col("baseline")
    return_columns = {"day_pct": daily_return_pct(symbol_window())} | {
        f"next_{horizon}_pct": forward_return_pct(horizon) for horizon in horizons
    }
    return (
        bars.withColumns(
            {
                "baseline": trailing_mean("volume", window_size, symbol_window()),
                **return_columns,
            }
        )
        .where((baseline > 0) & (F.col("volume") > factor * baseline))
        .select(
            *BAR_KEY,
            F.try_divide("volume", baseline).alias("vol_ratio"),
            *return_columns,
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    window = symbol_window()
    close = F.col("close_price")
    date = F.col("date")
    drawdown = F.struct((close / F.col("peak")).alias("ratio"), "date", "peak")
    has_drawdown = F.col("trough.ratio") < 1
    at_or_above_peak = has_drawdown & (close >= F.col("trough.peak"))
    return (
        bars.withColumn("peak", F.max(close).over(expanding_window(window)))
        .withColumn("trough", F.min(drawdown).over(unbounded_window(window)))
        .groupBy("symbol")
        .agg(
            (100 * (1 - F.min("trough.ratio"))).alias("drawdown_pct"),
            F.min(F.when(at_or_above_peak, date)).alias("peak_date"),
            F.min(F.when(has_drawdown, F.col("trough.date"))).alias("trough_date"),
            F.min(F.when(at_or_above_peak & (date > F.col("trough.date")), date)).alias(
                "recovery_date"
            ),
        )
    )
