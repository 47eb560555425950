"""Jobs that compute the five core features, standalone or after the landing and loading stages."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.rounding import round_half_up
from barwright.functions.times import DateLike
from barwright.operators import features, profiles
from barwright.operators.indicators import MAX_LOOKBACK_BARS
from barwright.operators.ingest import combine_bars
from barwright.plans.loading import land_vendor_downloads, read_landing_bars
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint
from barwright.sources.commits import CommitLog
from barwright.sources.exports import CsvExport
from barwright.sources.tables import SYMBOL_DATE_LAYOUT, Table

# Maps each core feature to its function and a column that is summed as a quick check for changes.
CORE_FEATURES = {
    "price_summary": (lambda stored, hot: features.price_summary(stored), "avg_close"),
    "moving_averages": (features.moving_averages, "ma_50"),
    "returns_volatility": (features.returns_volatility, "volatility_20d"),
    "volume_spikes": (features.volume_spikes, "vol_ratio"),
    "rsi": (features.rsi, "rsi_14"),
}


def write_features(
    stored: DataFrame, output_path: str, label: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite one table per core feature under ``output_path`` and return the written tables.

    The five jobs are independent and run concurrently. The call fails if any job fails. If a
    ``label`` is given, retrying with the same label reruns only the unfinished jobs.
    """
    spark = stored.sparkSession
    hot_keys = find_hot_keys(stored, ["symbol"])

    @inheritable_thread_target(spark)
    def write_feature(name: str) -> DataFrame:
        compute_feature, _ = CORE_FEATURES[name]
        table = Table(spark, f"{output_path}/{name}")
        if not table.holds(label):
            table.replace(compute_feature(stored, hot=hot_keys), label)
        return table.read()

    with ThreadPoolExecutor(len(CORE_FEATURES)) as pool:
        return dict(zip(CORE_FEATURES, pool.map(write_feature, CORE_FEATURES)))


def feature_batch_run(stored: DataFrame, output_path: str) -> DataFrame:
    """Write all core features and summarise each written ``result`` per symbol."""

    def select_summary_columns(name: str, result: DataFrame) -> DataFrame:
        _, checksum_column = CORE_FEATURES[name]
        date = F.col("date") if "date" in result.columns else F.lit(None).cast("date")
        return result.select(
            F.lit(name).alias("result"),
            "symbol",
            date.alias("date"),
            F.col(checksum_column).alias("value"),
        )

    results = write_features(stored, output_path)
    return (
        combine_bars(
            *(select_summary_columns(name, result) for name, result in results.items())
        )
        .groupBy("result", "symbol")
        .agg(
            F.count("*").alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("value").alias("value_sum"),
        )
    )


def download_to_features(
    downloads: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    landing_path: str,
    table_path: str,
    features_path: str,
    run_id: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Land the downloads, load the files, write the features, and summarise every symbol.

    Each stage's commit is labelled with the run ID, period and tickers, so a call with the same
    values resumes after the last completed stage. Without a ``run_id``, an interrupted run is
    resumed; if the last run completed, a new one starts and overwrites every output.
    """
    spark = downloads.sparkSession
    run_log = CommitLog(spark, features_path)
    run_id = run_id or (run_log.latest() or {}).get("unfinished") or uuid.uuid4().hex
    run_log.commit(None, unfinished=run_id)
    label = f"{run_id}:{start}:{end}:{tickers and sorted(tickers)}"

    if CsvExport(spark, landing_path).log.label() != label:
        land_vendor_downloads(downloads, landing_path, start, end, tickers, label)
    export = CsvExport(spark, landing_path)
    table = Table(spark, table_path, SYMBOL_DATE_LAYOUT)
    if not table.holds(label):
        bars = checkpoint(read_landing_bars(export))
        if (landed_count := export.rows_written()) != (loaded_count := bars.count()):
            raise RuntimeError(f"Landed {landed_count} rows but loaded {loaded_count}")
        table.replace(bars, label)

    stored = table.read()
    results = write_features(stored, features_path, label)
    run_log.commit(None, unfinished=None)
    latest_indicators = _get_latest_indicators(
        _get_trailing_rows(stored, results["returns_volatility"])
    )
    summary = stored.groupBy("symbol").agg(*profiles.coverage())
    for metrics in (
        results["price_summary"].select("symbol", "avg_close"),
        *latest_indicators,
    ):
        summary = summary.join(metrics, "symbol", "left")
    return summary


def _get_trailing_rows(stored: DataFrame, returns: DataFrame) -> DataFrame:
    """Select enough recent closes per symbol for every row in the longest window to have a return."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    ranked_dates = returns.select(
        "symbol", F.col("date").alias("start"), recency_rank.alias("age")
    )
    joined = stored.join(
        ranked_dates.where(F.col("age") == MAX_LOOKBACK_BARS + 1), "symbol", "left"
    )
    recent_bars = joined.where(F.col("date") >= F.coalesce("start", "date"))
    return checkpoint(recent_bars.select(*BAR_KEY, "close_price"))


def _get_latest_indicators(trailing_rows: DataFrame) -> list[DataFrame]:
    """Compute each indicator's value on the last row of each symbol.

    The feature tables cannot identify that row, because duplicates of the last day share a date and
    close but have different indicator values. Recomputing from the ordered series resolves this.
    """

    def keep_last_row(series: Series) -> Series:
        return series.with_columns(
            lambda w: {"is_last": F.lead(F.lit(False), 1, True).over(w)}, ahead=1
        ).where(F.col("is_last"))

    closes = Series.of(trailing_rows, ["symbol"], ["date", "close_price"])
    volatility = round_half_up(F.col("volatility"), 4).alias("volatility_20d")
    return [
        keep_last_row(features.with_moving_averages(closes, (20, 50))).select(
            "symbol", "ma_20", "ma_50"
        ),
        keep_last_row(features.with_volatility(closes, 20)).select(
            "symbol", volatility
        ),
        keep_last_row(features.with_rsi(closes, 14)).select("symbol", "rsi_14"),
    ]
