"""Indicators with recursive smoothing, where each value depends on the symbol's full history."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window, expanding_window
from barwright.functions.indicators import close_change
from barwright.scaling.whole_series import map_whole_series
from barwright.schemas import BAR_KEY


def _ewma(values: pd.Series, symbols: pd.Series, alpha: float) -> pd.Series:
    """Compute each symbol's exponentially weighted moving average, seeded with its first value."""
    averages = values.groupby(symbols, sort=False).ewm(alpha=alpha, adjust=False).mean()
    return averages.droplevel(0)


def ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, their difference (MACD) and its signal line."""

    def compute_emas(pdf: pd.DataFrame) -> pd.DataFrame:
        def ema(values: pd.Series, span: int) -> pd.Series:
            return _ewma(values, pdf["symbol"], 2 / (span + 1))

        fast_ema = ema(pdf["close_price"], fast)
        slow_ema = ema(pdf["close_price"], slow)
        return pdf[["symbol", "day"]].assign(
            fast=fast_ema, slow=slow_ema, macd_signal=ema(fast_ema - slow_ema, signal)
        )

    schema = "symbol string, day int, fast double, slow double, macd_signal double"
    return map_whole_series(
        bars.select(*BAR_KEY, "close_price"), compute_emas, schema
    ).select(
        "symbol",
        F.date_from_unix_date("day").alias("date"),
        F.col("fast").alias(f"ema_{fast}"),
        F.col("slow").alias(f"ema_{slow}"),
        (F.col("fast") - F.col("slow")).alias("macd"),
        "macd_signal",
    )


def wilder_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI, seeded with the mean gain and loss of the first ``period`` changes."""
    cumulative_window = expanding_window(symbol_window())
    change = F.col("change")
    change_count = F.col("changes_seen")
    gain_loss_columns = {
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.greatest(-change, F.lit(0.0)),
    }
    seeded = (
        bars.withColumn("change", close_change(symbol_window()))
        .withColumn("changes_seen", F.count(change).over(cumulative_window))
        .withColumns(
            {
                name: F.when(
                    change_count == period,
                    F.sum(column).over(cumulative_window) / period,
                ).otherwise(column)
                for name, column in gain_loss_columns.items()
            }
        )
        .where(change_count >= period)
        .select(*BAR_KEY, *gain_loss_columns)
    )

    def smooth_gains_and_losses(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[["symbol", "day"]].assign(
            avg_gain=_ewma(pdf["gain"], pdf["symbol"], 1 / period),
            avg_loss=_ewma(pdf["loss"], pdf["symbol"], 1 / period),
        )

    avg_gain = F.col("avg_gain")
    avg_loss = F.col("avg_loss")
    schema = "symbol string, day int, avg_gain double, avg_loss double"
    return map_whole_series(seeded, smooth_gains_and_losses, schema).select(
        "symbol",
        F.date_from_unix_date("day").alias("date"),
        avg_gain,
        avg_loss,
        F.when(avg_loss == 0, 100.0)
        .otherwise(100 * avg_gain / (avg_gain + avg_loss))
        .alias("rsi_wilder"),
    )
