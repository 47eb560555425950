"""Market-wide, sector and user watchlist analytics."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import (
    corporate_actions,
    correlations,
    market,
    sketches,
    universe,
)
from barwright.operators.indicators import daily_returns
from barwright.queries.inputs import read_clean_closes, read_stored_bars
from barwright.sources.inputs import read_input


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's advancers, decliners and symbols above their 50-day moving average."""
    return market.market_breadth(read_clean_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(read_clean_closes(spark, data_dir))


def rsi_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-day returns by month and cross-sectional RSI quintile."""
    return market.rsi_quintile_returns(read_clean_closes(spark, data_dir))


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total volume and median volatility at the sector-year, sector and market levels."""
    listings = read_input(spark, data_dir, "listings")
    return market.sector_comparison(read_clean_closes(spark, data_dir), listings)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the market return."""
    return market.market_beta(read_clean_closes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles (value at risk) of daily returns by sector and year."""
    listings = read_input(spark, data_dir, "listings")
    return sketches.return_quantiles(read_clean_closes(spark, data_dir), listings)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each industry's symbols into connected components linked by correlated returns."""
    listings = read_input(spark, data_dir, "listings")
    return correlations.correlation_clusters(
        read_clean_closes(spark, data_dir), listings
    )


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbol to its current ticker and the start date of its combined history."""
    return corporate_actions.symbol_lineage(
        read_input(spark, data_dir, "listings"),
        read_input(spark, data_dir, "corporate_actions"),
        read_stored_bars(spark, data_dir),
    )


def continuous_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each company's closes across ticker changes into one series under its current ticker."""
    actions = read_input(spark, data_dir, "corporate_actions")
    return corporate_actions.continuous_history(
        read_clean_closes(spark, data_dir), actions
    )


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored bars matching each watchlist's tickers and date range."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return universe.select_universe(read_stored_bars(spark, data_dir), watchlists)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watchlist tickers that have no bars in their date range, with a reason for each."""
    return universe.missing_symbols(
        read_stored_bars(spark, data_dir),
        read_input(spark, data_dir, "watchlists"),
        read_input(spark, data_dir, "listings"),
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each watchlist."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return correlations.watchlist_correlations(
        read_clean_closes(spark, data_dir), watchlists
    )


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each watchlist, rebalanced daily."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return universe.watchlist_index(
        daily_returns(read_clean_closes(spark, data_dir)), watchlists
    )
