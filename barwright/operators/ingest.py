"""Normalize vendor data to the standard seven-column bar schema."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.schemas import PRICE_COLUMNS

# Maps vendor price column names to the standard names.
VENDOR_PRICES = {price.removesuffix("_price"): price for price in PRICE_COLUMNS}

_FIRST_LEVEL = re.compile(r"""\(\s*(['"])(?P<name>.*?)\1\s*,""")


def normalize_header(header: str) -> str:
    """Convert a header to snake case, keeping only the first level of a multi-level header.

    ``Adj Close`` and ``('Adj Close', 'AAA')`` both become ``adj_close``.
    """
    match = _FIRST_LEVEL.match(header)
    return (match["name"] if match else header).lower().replace(" ", "_")


def normalize_bars(
    raw: DataFrame, symbol: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast vendor columns, in any order and case, to the bar schema, replacing NaN with null.

    Pass ``symbol`` for input that has no symbol column. Extra columns are dropped unless their
    normalized names are listed in ``keep``.
    """
    names = [normalize_header(header) for header in raw.columns]
    renamed = raw.toDF(*(VENDOR_PRICES.get(name, name) for name in names))

    def nan_to_null(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    return renamed.select(
        (F.col("symbol") if symbol is None else F.lit(symbol))
        .cast("string")
        .alias("symbol"),
        F.col("date").cast("date").alias("date"),
        *(nan_to_null(price).cast("double").alias(price) for price in PRICE_COLUMNS),
        nan_to_null("volume").cast("long").alias("volume"),
        *keep,
    )


def adjust_prices(
    bars: DataFrame, adj_close: str = "adj_close", where: Column | None = None
) -> DataFrame:
    """Replace the close with the vendor's adjusted close and scale open, high and low to match.

    Prices become null where the adjustment factor is unknown. Volume is unchanged. Rows that do not
    match ``where`` are also unchanged, for tables that mix adjusted and unadjusted downloads.
    """
    adjusted = F.when(~F.isnan(adj_close), F.col(adj_close))
    factor = F.try_divide(adjusted, F.col("close_price"))
    prices = {price: F.col(price) * factor for price in PRICE_COLUMNS} | {
        "close_price": adjusted
    }
    if where is not None:
        prices = {
            name: F.when(where, expr).otherwise(F.col(name))
            for name, expr in prices.items()
        }
    return bars.withColumns(prices).drop(adj_close)


def combine_bars(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name without deduplicating."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
