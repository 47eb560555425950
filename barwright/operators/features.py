"""The five core features computed from a raw bar table.

The input is not cleaned. Rows are partitioned by symbol (null is its own group) and ordered by
date and then by the measured value, so duplicates are counted and input order does not matter.
Callers computing several features can detect hot keys once and pass them as ``hot``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import trailing_stddev, trailing_mean
from barwright.functions.indicators import close_change, daily_return_pct, simple_rsi
from barwright.functions.rounding import round_half_up
from barwright.functions.times import DateLike, day
from barwright.scaling.hot_keys import HotKeys
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY


def with_moving_averages(series: Series, windows: Sequence[int]) -> Series:
    """Add ``ma_<n>``, the mean of the last n closes rounded to 2 decimals, for each window size."""
    return series.with_columns(
        lambda w: {
            f"ma_{n}": round_half_up(trailing_mean("close_price", n, w), 2)
            for n in windows
        },
        behind=max(windows) - 1,
    )


def with_returns(series: Series) -> Series:
    """Add the unrounded ``return_pct``; null if either close is null or the previous one is 0."""
    return series.with_columns(lambda w: {"return_pct": daily_return_pct(w)}, behind=1)


def with_volatility(series: Series, window: int) -> Series:
    """Keep rows with a non-null ``return_pct`` and add the unrounded rolling ``volatility``."""
    return (
        with_returns(series)
        .where(F.col("return_pct").isNotNull())
        .with_columns(
            lambda w: {"volatility": trailing_stddev("return_pct", window, w)},
            behind=window - 1,
        )
    )


def with_rsi(series: Series, period: int) -> Series:
    """Keep rows with a non-null close change and add ``rsi_<period>``, rounded to 2 decimals."""
    return (
        series.with_columns(lambda w: {"change": close_change(w)}, behind=1)
        .where(F.col("change").isNotNull())
        .with_columns(
            lambda w: {
                f"rsi_{period}": round_half_up(
                    simple_rsi(F.col("change"), period, w), 2
                )
            },
            behind=period - 1,
        )
    )


def with_volume_baseline(series: Series, window: int) -> Series:
    """Add ``baseline``, the unrounded trailing mean volume, including the current row."""
    return series.with_columns(
        lambda w: {"baseline": trailing_mean("volume", window, w)}, behind=window - 1
    )


def price_summary(stored: DataFrame) -> DataFrame:
    """Return the mean, min and max close and row count per symbol, highest mean close first."""
    return (
        stored.groupBy("symbol")
        .agg(
            round_half_up(F.avg("close_price"), 2).alias("avg_close"),
            round_half_up(F.min("close_price"), 2).alias("min_close"),
            round_half_up(F.max("close_price"), 2).alias("max_close"),
            F.count("*").alias("trading_days"),
        )
        .orderBy(F.desc("avg_close"), F.asc_nulls_last("symbol"))
    )


def moving_averages(
    stored: DataFrame, windows: Sequence[int] = (20, 50), hot: HotKeys | None = None
) -> DataFrame:
    """Return every close with its moving averages, sorted by symbol and date."""
    return with_moving_averages(
        _build_close_series(stored, hot), windows
    ).select_sorted("*")


def returns_volatility(
    stored: DataFrame, window: int = 20, hot: HotKeys | None = None
) -> DataFrame:
    """Compute simple daily returns and their rolling sample stddev, in percent to 4 decimals."""
    return with_volatility(_build_close_series(stored, hot), window).select_sorted(
        *BAR_KEY,
        "close_price",
        round_half_up(F.col("return_pct"), 4).alias("daily_return_pct"),
        round_half_up(F.col("volatility"), 4).alias(f"volatility_{window}d"),
    )


def rsi(stored: DataFrame, period: int = 14, hot: HotKeys | None = None) -> DataFrame:
    """Return the close and simple-average Relative Strength Index, both rounded to 2 decimals."""
    return with_rsi(_build_close_series(stored, hot), period).select_sorted(
        *BAR_KEY,
        round_half_up(F.col("close_price"), 2).alias("close_price"),
        f"rsi_{period}",
    )


def volume_spikes(
    stored: DataFrame,
    after: DateLike = "2022-01-01",
    window: int = 30,
    factor: float = 2,
    limit: int = 20,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the top ``limit`` volume spikes across all symbols, ranked by ratio to baseline.

    A spike is a volume above ``factor`` times its baseline. Only rows dated strictly after
    ``after`` are used, including for the baselines.
    """
    recent = stored.where(F.col("date") > day(after)).select(*BAR_KEY, "volume")
    series = with_volume_baseline(
        Series.of(recent, ["symbol"], ["date", "volume"], hot), window
    )
    baseline_col = f"avg_vol_{window}d"
    spikes = series.where(F.col("volume") > factor * F.col("baseline")).select(
        *BAR_KEY,
        "volume",
        round_half_up(F.col("baseline"), 0).alias(baseline_col),
        round_half_up(F.try_divide("volume", "baseline"), 2).alias("vol_ratio"),
    )
    tie_breakers = [
        F.asc_nulls_last(name) for name in (*BAR_KEY, "volume", baseline_col)
    ]
    return spikes.orderBy(F.desc("vol_ratio"), *tie_breakers).limit(limit)


def _build_close_series(stored: DataFrame, hot: HotKeys | None) -> Series:
    closes = stored.select(*BAR_KEY, "close_price")
    return Series.of(closes, ["symbol"], ["date", "close_price"], hot).in_key_ranges()
