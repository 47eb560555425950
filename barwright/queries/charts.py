"""Jobs that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.times import DateLike
from barwright.operators import charts, features, market, revisions
from barwright.operators.indicators import MAX_LOOKBACK_BARS
from barwright.plans import dashboard, upkeep, watchlists
from barwright.queries.inputs import (
    COMPARISON_END,
    COMPARISON_START,
    read_clean_closes,
    read_stored_bars,
    resolve_work_folder,
    get_or_create_working_copy,
)
from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.inputs import read_input


def _build_charts(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None,
    start: DateLike | None,
    end: DateLike | None,
    bars: DataFrame | None = None,
) -> charts.Charts:
    bars = read_stored_bars(spark, data_dir) if bars is None else bars
    if symbol is not None:
        return charts.Charts.for_symbol(bars, symbol, start, end)
    if start or end:
        raise ValueError("A period needs a symbol; chart requests bring their own")
    return charts.Charts.for_requests(
        bars, read_input(spark, data_dir, "view_requests")
    )


def _load_watchlists(
    spark: SparkSession,
    data_dir: str,
    tickers: str | None,
    start: DateLike | None,
    end: DateLike | None,
) -> DataFrame:
    if tickers is not None:
        requested_tickers = spark.range(1).select(
            F.col("id"), F.explode(F.lit(tickers.split(",")))
        )
        date_bounds = (F.lit(bound).cast("date") for bound in (start, end))
        return requested_tickers.select("*", *date_bounds).toDF(
            *TABLE_SCHEMAS["watchlists"].names
        )
    if start or end:
        raise ValueError("A period needs tickers; watchlists bring their own")
    return read_input(spark, data_dir, "watchlists")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Build the home page data: symbols, date bounds, four charts and the comparison."""
    return dashboard.dashboard_refresh(
        read_stored_bars(spark, data_dir), symbol, start, end
    )


def price_view(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return closes with 20-day and 50-day moving averages, for a symbol or all requests."""
    return _build_charts(spark, data_dir, symbol, start, end).price_view()


def volatility_view(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Compute daily return, direction and 20-day volatility, for a symbol or all requests."""
    return _build_charts(spark, data_dir, symbol, start, end).volatility_view()


def rsi_view(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return the RSI with its overbought and oversold zones, for a symbol or all requests."""
    return _build_charts(spark, data_dir, symbol, start, end).rsi_view()


def volume_view(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Return volume with its 30-day baseline and spike flag, for a symbol or all requests."""
    return _build_charts(spark, data_dir, symbol, start, end).volume_view()


def compare_symbols(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = COMPARISON_START,
    end: DateLike = COMPARISON_END,
) -> DataFrame:
    """Compare all symbols by price, total volume and annualised volatility over a date range."""
    return charts.compare_symbols(read_stored_bars(spark, data_dir), start, end)


def updates_to_charts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Apply landing files and updates to a copy of the bar table, then build all four charts."""
    folder = resolve_work_folder(spark, work_dir)
    files, updates = (
        read_input(spark, data_dir, name) for name in ("landing_files", "bar_updates")
    )
    bars = upkeep.update_bar_table(
        get_or_create_working_copy(spark, data_dir, folder), files, updates, folder
    )
    return _build_charts(spark, data_dir, symbol, start, end, bars).all_views()


def watchlist_to_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tickers: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Land, load and compare each watchlist's tickers, reporting those with no data."""
    folder = resolve_work_folder(spark, work_dir)
    entries = _load_watchlists(spark, data_dir, tickers, start, end)
    frames = read_input(spark, data_dir, "vendor_frames")
    return watchlists.watchlist_to_comparison(
        entries, frames, f"{folder}/landing", f"{folder}/bars"
    )


def return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the daily returns of all symbols as up or down."""
    return charts.return_direction(
        features.returns_volatility(read_stored_bars(spark, data_dir))
    )


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the RSI values of all symbols as overbought, oversold or neutral."""
    return charts.rsi_zones(features.rsi(read_stored_bars(spark, data_dir)))


def latest_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, trend and RSI zone, ranked within its sector."""
    listings = read_input(spark, data_dir, "listings")
    return market.latest_screener(
        read_clean_closes(spark, data_dir, latest=MAX_LOOKBACK_BARS), listings
    )


def point_in_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes known as of each chart request's timestamp."""
    return revisions.point_in_time_view(
        read_clean_closes(spark, data_dir),
        read_input(spark, data_dir, "bar_updates"),
        read_input(spark, data_dir, "view_requests"),
    )
