"""Estimate the leading common factor in daily returns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.return_vectors import (
    collect_distinct_days,
    to_dense_matrix,
    clipped_return_vectors,
    iter_chunks,
)
from barwright.scaling.matrices import sum_matrices
from barwright.session import checkpoint

# Maximum number of matrix cells that a task accumulates per pass (32 MB).
STRIPE_CELLS = 4_000_000


def market_factor_loadings(
    bars: DataFrame, stripe_cells: int = STRIPE_CELLS
) -> DataFrame:
    """Compute each symbol's ``loading`` in the leading singular vector of the returns matrix.

    The loadings have unit norm and a non-negative sum. ``explained_share`` is the fraction of the
    total sum of squared returns that the factor explains.

    The day-by-symbol matrix can have many symbols but only a bounded number of days. The factor is
    therefore computed along the day axis, and each symbol's loading is its projection onto it.
    """
    vectors = checkpoint(clipped_return_vectors(bars))
    days = collect_distinct_days(vectors)
    factor = _top_eigenvector(vectors, days, stripe_cells)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in iter_chunks(batches, len(days)):
            returns = to_dense_matrix(batch, days)
            yield batch[["symbol"]].assign(
                score=returns @ factor, energy=(returns**2).sum(axis=1)
            )

    scores = checkpoint(
        vectors.mapInPandas(project, "symbol string, score double, energy double")
    )
    score = F.col("score")
    num_symbols, score_sum, explained_sum_sq, total_sum_sq = scores.agg(
        F.count("*"), F.sum(score), F.sum(score * score), F.sum("energy")
    ).first()
    if explained_sum_sq:
        loading = score / float(np.copysign(np.sqrt(explained_sum_sq), score_sum))
        share = explained_sum_sq / total_sum_sq
    else:
        # If all returns are zero, any unit vector is a leading singular vector.
        loading = F.lit(max(num_symbols, 1) ** -0.5)
        share = None
    return scores.select(
        "symbol",
        loading.alias("loading"),
        F.lit(share).cast("double").alias("explained_share"),
    )


def _top_eigenvector(
    vectors: DataFrame, days: np.ndarray, stripe_cells: int
) -> np.ndarray:
    """Compute the top eigenvector of the day-by-day Gram matrix.

    The size of the matrix depends only on the number of days, not on the number of symbols.
    """
    if not len(days):
        return np.zeros(0)
    width = max(1, stripe_cells // len(days))
    stripes = (slice(start, start + width) for start in range(0, len(days), width))
    gram_matrix = np.hstack(
        [_gram_matrix_stripe(vectors, days, stripe) for stripe in stripes]
    )
    return np.linalg.eigh(gram_matrix).eigenvectors[:, -1]


def _gram_matrix_stripe(
    vectors: DataFrame, days: np.ndarray, stripe: slice
) -> np.ndarray:
    """Compute the Gram matrix columns in ``stripe``, summing over all symbols in one pass."""

    def compute_partial_sum(batch: pd.DataFrame) -> np.ndarray:
        matrices = (
            to_dense_matrix(chunk, days) for chunk in iter_chunks([batch], len(days))
        )
        return sum(returns.T @ returns[:, stripe] for returns in matrices)

    return sum_matrices(vectors, compute_partial_sum, (len(days), len(days[stripe])))
