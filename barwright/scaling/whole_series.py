"""Vectorized processing of whole series, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_whole_series(
    bars: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to pandas DataFrames that each hold several complete series sorted by date.

    ``bars`` has one row per symbol and date, so the calendar bounds the series length. Batching
    many symbols avoids the per-group overhead of ``applyInPandas``, which exceeds the work on a
    typical series. Dates are passed as the integer column ``day``, which pandas handles natively.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            pdf = pd.concat([pending, batch], ignore_index=True)
            is_last_symbol = pdf["symbol"] == pdf["symbol"].iloc[-1]
            pending = pdf[is_last_symbol]
            if not is_last_symbol.all():
                yield func(pdf[~is_last_symbol])
        if pending is not None:
            yield func(pending)

    return (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .withColumn("day", F.unix_date("date"))
        .drop("date")
        .mapInPandas(process_partition, schema)
    )
