"""Source tables for dashboard charts.

A symbol's raw rows are filtered to the chart's period before any window function runs, so
indicators restart with each period and the same date can have different values in different charts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.frames import trailing_stddev
from barwright.functions.indicators import (
    OVERBOUGHT,
    OVERSOLD,
    SESSIONS_PER_YEAR,
    annualise_volatility,
    close_change,
    rsi_zone,
    simple_rsi,
)
from barwright.functions.rounding import round_half_up
from barwright.functions.times import DateLike, in_period, in_requested_period
from barwright.operators import features
from barwright.scaling.hot_keys import HotKeys, find_hot_keys
from barwright.scaling.joins import SALT_COLUMN, salted_join
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY


@dataclass(frozen=True)
class Charts:
    """Builds the four chart tables for one symbol and period, or for a table of requests."""

    stored: DataFrame
    long_symbols: HotKeys
    requests: DataFrame | None = None
    popular_symbols: HotKeys | None = None
    in_date_order: bool = False

    @classmethod
    def for_symbol(
        cls,
        stored: DataFrame,
        symbol: str | None,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> "Charts":
        """Build date-sorted charts for one symbol, pushing symbol and date filters down to the scan."""
        filtered = chart_slice(stored, symbol, start, end)
        return cls(filtered, find_hot_keys(filtered, ["symbol"]), in_date_order=True)

    @classmethod
    def for_requests(cls, stored: DataFrame, requests: DataFrame) -> "Charts":
        """Build charts per ``request_id`` from its ``symbol``, ``start_date`` and ``end_date``."""
        return cls(
            stored,
            find_hot_keys(stored, ["symbol"]),
            requests.select("request_id", "symbol", "start_date", "end_date"),
            find_hot_keys(requests, ["symbol"], fan_out=SESSIONS_PER_YEAR),
        )

    def price_view(self, windows: Sequence[int] = (20, 50)) -> DataFrame:
        """Return the close price and its moving averages."""
        series = features.with_moving_averages(self._slices("close_price"), windows)
        return self._table(
            series, "close_price", *(f"ma_{length}" for length in windows)
        )

    def volatility_view(self, window: int = 20) -> DataFrame:
        """Return daily returns and rolling volatility, both to 3 decimals, with return direction."""
        series = features.with_volatility(self._slices("close_price"), window)
        return return_direction(self._table(series, *_volatility_columns(window)))

    def rsi_view(self, period: int = 14) -> DataFrame:
        """Return the unrounded close price with its RSI and RSI zone."""
        series = features.with_rsi(self._slices("close_price"), period)
        return rsi_zones(
            self._table(series, "close_price", f"rsi_{period}"), period=period
        )

    def volume_view(self, window: int = 30, factor: float = 2) -> DataFrame:
        """Return volume and its baseline, flagging a spike if the rounded ratio exceeds ``factor``."""
        series = features.with_volume_baseline(self._slices("volume"), window)
        return self._table(series, "volume", *_volume_columns(window, factor))

    def all_views(self) -> DataFrame:
        """Compute all four charts in one pass over a table with one row per symbol and date.

        Rows with no return or price change get nulls for the corresponding indicators. They go in a
        separate window partition so that they do not count towards other rows' window frames.
        """
        series = features.with_moving_averages(
            self._slices("close_price", "volume"), (20, 50)
        )
        series = features.with_returns(features.with_volume_baseline(series, 30))
        series = series.with_columns(lambda w: {"change": close_change(w)}, behind=1)

        def null_partitioned_window(name: str) -> WindowSpec:
            return Window.partitionBy(*series.keys, F.isnull(name)).orderBy("date")

        indicators = {
            "volatility": trailing_stddev(
                "return_pct", 20, null_partitioned_window("return_pct")
            ),
            "rsi_14": round_half_up(
                simple_rsi(F.col("change"), 14, null_partitioned_window("change")), 2
            ),
        }
        series = Series(
            series.keys, series.order, series.select("*").withColumns(indicators)
        )
        price_cols = [
            "close_price",
            "volume",
            "ma_20",
            "ma_50",
            *_volatility_columns(20),
            "rsi_14",
        ]
        return self._table(series, *price_cols, *_volume_columns(30, factor=2))

    def _slices(self, *value_cols: str) -> Series:
        df = self.stored.select(*BAR_KEY, *value_cols)
        order_cols = ["date", *value_cols]
        if self.requests is None:
            series = Series.of(df, ["symbol"], order_cols, self.long_symbols)
            return series.in_key_ranges() if self.in_date_order else series
        keys = ["symbol", SALT_COLUMN, "request_id"]
        slices = (
            salted_join(
                self.requests, df, ["symbol"], self.popular_symbols, self.long_symbols
            )
            .where(in_requested_period())
            .select(*keys, *order_cols)
        )
        return Series.of(slices, keys, order_cols, self.long_symbols)

    def _table(self, series: Series, *columns: Column | str) -> DataFrame:
        if self.requests is not None:
            return series.select("request_id", "date", *columns)
        return (series.select_sorted if self.in_date_order else series.select)(
            "date", *columns
        )


def chart_slice(
    stored: DataFrame, symbol: str | None, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Filter the raw rows to one symbol and period."""
    return stored.where((F.col("symbol") == F.lit(symbol)) & in_period(start, end))


def return_direction(returns: DataFrame) -> DataFrame:
    """Add ``direction`` based on the rounded return, so a loss that rounds to 0 is ``up``."""
    return returns.withColumn(
        "direction", F.when(F.col("daily_return_pct") >= 0, "up").otherwise("down")
    )


def rsi_zones(
    rsi: DataFrame, low: float = OVERSOLD, high: float = OVERBOUGHT, period: int = 14
) -> DataFrame:
    """Add ``zone``: ``overbought``, ``oversold`` or ``neutral``."""
    return rsi.withColumn("zone", rsi_zone(F.col(f"rsi_{period}"), low, high))


def compare_symbols(
    stored: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    periods_per_year: int = SESSIONS_PER_YEAR,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Summarise price, volume and annualised volatility per symbol, highest average close first."""
    filtered = stored.where(in_period(start, end)).select(
        *BAR_KEY, "close_price", "volume"
    )
    series = features.with_returns(
        Series.of(filtered, ["symbol"], ["date", "close_price"], hot)
    )
    summary = (
        series.select("*").groupBy("symbol").agg(*comparison_metrics(periods_per_year))
    )
    return summary.orderBy(F.desc("avg_close"), F.asc_nulls_last("symbol"))


def comparison_metrics(periods_per_year: int = SESSIONS_PER_YEAR) -> list[Column]:
    """Return the price, volume and volatility aggregates used to compare series."""
    volatility = annualise_volatility(F.stddev_samp("return_pct"), periods_per_year)
    return [
        round_half_up(F.avg("close_price"), 2).alias("avg_close"),
        round_half_up(F.max("close_price"), 2).alias("max_close"),
        round_half_up(F.min("close_price"), 2).alias("min_close"),
        F.sum("volume").alias("total_volume"),
        round_half_up(volatility, 2).alias("annualised_vol_pct"),
    ]


def _volatility_columns(window: int) -> list[Column]:
    return [
        round_half_up(F.col("return_pct"), 3).alias("daily_return_pct"),
        round_half_up(F.col("volatility"), 3).alias(f"vol_{window}d"),
    ]


def _volume_columns(window: int, factor: float) -> list[Column]:
    ratio = round_half_up(F.try_divide("volume", "baseline"), 2)
    return [
        round_half_up(F.col("baseline"), 0).alias(f"avg_vol_{window}d"),
        ratio.alias("ratio"),
        F.coalesce(ratio > factor, F.lit(False)).alias("spike"),
    ]
