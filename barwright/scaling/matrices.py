"""Distributed summation of fixed-size matrices over a table of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRIPE_CELLS = 200_000
_TASKS_PER_REDUCE_GROUP = 256


def sum_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_to_matrix(batch)``, a matrix of the given ``shape``, over all batches of ``df``.

    Each task sums its own batches. The partial sums are split into stripes and combined in a
    two-level tree reduction, so no task receives all of them and only the final sum is collected.
    """
    size = shape[0] * shape[1]

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape)).ravel()
        for start in range(0, size, _STRIPE_CELLS):
            yield pd.DataFrame(
                {"start": [start], "cells": [total[start : start + _STRIPE_CELLS]]}
            )

    def sum_stripes(stripes: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"start": [stripes["start"].iloc[0]], "cells": [sum(stripes["cells"])]}
        )

    schema = "start long, cells array<double>"
    stripes = (
        df.mapInPandas(sum_partition, schema)
        .withColumn("team", F.floor(F.spark_partition_id() / _TASKS_PER_REDUCE_GROUP))
        .groupBy("start", "team")
        .applyInPandas(sum_stripes, schema)
        .groupBy("start")
        .applyInPandas(sum_stripes, schema)
    )
    result = np.zeros(size)
    for start, cells in stripes.toArrow().to_pandas().itertuples(index=False):
        result[start : start + len(cells)] = cells
    return result.reshape(shape)
