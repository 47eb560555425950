"""Cross-sectional analytics that compare symbols by day, by sector and against the market.

Day and sector groups grow with the number of symbols, so they are always partially aggregated,
filtered before the shuffle, or ranked with a distributed sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window, expanding_window
from barwright.functions.indicators import (
    annualise_volatility,
    close_change,
    daily_return_pct,
    rsi_zone,
)
from barwright.functions.rounding import round_half_up
from barwright.operators.indicators import (
    daily_returns,
    latest_indicators,
    rounded_average,
    rounded_rsi,
)
from barwright.operators.signals import forward_return_pct
from barwright.scaling.joins import lookup
from barwright.scaling.medians import compute_exact_medians
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint


def with_sector(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each symbol's ``sector``; ``unknown`` if it has none or is not listed."""
    joined = df.join(listings.select("symbol", "sector"), "symbol", "left")
    return joined.withColumn("sector", F.coalesce("sector", F.lit("unknown")))


def latest_screener(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each symbol's latest close, 50-day average, RSI zone and RSI rank within its sector.

    The rounded RSI has at most 10,001 distinct values, so ranks come from a per-sector histogram.
    """
    latest = checkpoint(
        latest_indicators(bars)
        .where(F.col("rsi_14").isNotNull())
        .join(listings, "symbol", "left")
        .select(
            "symbol",
            "company_name",
            "sector",
            "date",
            "close_price",
            round_half_up(F.col("ma_50"), 2).alias("ma_50"),
            round_half_up(F.col("rsi_14"), 2).alias("rsi_14"),
        )
    )
    join_key = F.struct("sector", "rsi_14").alias("score")
    rank_window = expanding_window(
        Window.partitionBy("sector").orderBy(F.desc("rsi_14"))
    )
    ranks = (
        latest.groupBy("sector", "rsi_14")
        .agg(F.count("*").alias("tied"))
        .select(
            join_key,
            (F.sum("tied").over(rank_window) - F.col("tied") + 1).alias("sector_rank"),
        )
    )
    return lookup(latest.select("*", join_key), ranks, ["score"]).select(
        *latest.columns, rsi_zone(F.col("rsi_14")).alias("zone"), "sector_rank"
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count the symbols that advanced, declined or closed above their 50-day average each day."""
    change = F.col("change")
    daily_counts = (
        bars.withColumns(
            {"change": close_change(symbol_window()), "ma_50": rounded_average(50)}
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.count_if(round_half_up(F.col("close_price"), 2) > F.col("ma_50")).alias(
                "above_ma_50"
            ),
        )
    )
    # The unpartitioned window is safe: it reads one row per day regardless of market size.
    ad_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        expanding_window(Window.orderBy("date"))
    )
    return daily_counts.withColumn("advance_decline_line", ad_line)


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each day.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its local top N.
    """
    return_pct = F.col("daily_return_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(return_pct).desc(), "symbol"
    )
    return (
        daily_returns(bars)
        .withColumn("daily_return_pct", round_half_up(100 * F.col("daily_return"), 4))
        .where(return_pct != 0)
        .withColumn("side", F.when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .select("date", "side", "rank", "symbol", "close_price", return_pct)
    )


def rsi_quintile_returns(bars: DataFrame) -> DataFrame:
    """Bucket symbols into daily RSI quintiles and aggregate their next-bar returns by month."""
    scored = checkpoint(
        bars.select(
            *BAR_KEY, rounded_rsi().alias("rsi"), forward_return_pct(1).alias("outcome")
        ).dropna()
    )
    quintile = 1 + F.floor(5 * (F.col("rank") - 1) / F.col("ranked"))
    bucketed = checkpoint(
        Series.of(scored, ["date"], ["rsi", "symbol"])
        .with_row_number("rank", "ranked")
        .select(
            F.trunc("date", "month").alias("month"),
            quintile.cast("int").alias("quintile"),
            "outcome",
        )
    )
    return compute_exact_medians(
        bucketed,
        ["month", "quintile"],
        "outcome",
        F.count("*").alias("bars"),
        F.avg("outcome").alias("mean_next_pct"),
    ).withColumnRenamed("median", "median_next_pct")


def sector_comparison(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up symbol count, volume and median yearly volatility by sector-year, sector and market."""
    same_year = F.year(F.lag("date").over(symbol_window())) == F.year("date")
    yearly = (
        bars.withColumn("change", F.when(same_year, daily_return_pct(symbol_window())))
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.sum("volume").alias("volume"),
            annualise_volatility(F.stddev_samp("change")).alias("volatility"),
        )
    )

    def build_key(
        level: str, sector: Column | None = None, year: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            F.lit(sector).cast("string").alias("sector"),
            F.lit(year).cast("int").alias("year"),
        ).alias("group")

    sector = F.col("sector")
    year = F.col("year")
    market_key = build_key("market")
    sector_keys = [build_key("sector_year", sector, year), build_key("sector", sector)]
    yearly = checkpoint(with_sector(yearly, listings))
    agg_exprs = [
        F.count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("total_volume"),
    ]
    totals = (
        yearly.withColumn("group", F.explode(F.array(*sector_keys)))
        .groupBy("group")
        .agg(*agg_exprs)
        .unionByName(yearly.agg(market_key, *agg_exprs))
    )
    volatilities = yearly.select(
        F.explode(F.array(*sector_keys, market_key)).alias("group"), "volatility"
    )
    medians = compute_exact_medians(volatilities, ["group"], "volatility")
    return totals.join(medians, "group", "left").select(
        "group.*", "symbols", "total_volume", F.col("median").alias("median_vol_pct")
    )


def market_beta(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the market's median daily return."""
    returns = checkpoint(daily_returns(bars).select(*BAR_KEY, "daily_return"))
    daily_medians = compute_exact_medians(
        returns.drop("symbol"), ["date"], "daily_return"
    )
    symbol_return = F.col("daily_return")
    market_return = F.col("median")

    def variance(column: Column) -> Column:
        return F.when(F.min(column) < F.max(column), F.var_pop(column))

    covariance = F.covar_pop(symbol_return, market_return)
    beta = F.try_divide(covariance, variance(market_return))
    # The daily medians are safe to broadcast: one row per day regardless of market size.
    return (
        returns.join(F.broadcast(daily_medians), "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            beta.alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            F.try_divide(
                covariance, F.sqrt(variance(symbol_return) * variance(market_return))
            ).alias("correlation"),
        )
        .where(F.col("days") >= min_days)
    )
