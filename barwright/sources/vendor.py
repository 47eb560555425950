"""Vendor downloads: one row (frame) per response, with its own header and an array of quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.times import DateLike, in_period
from barwright.operators.ingest import VENDOR_PRICES, adjust_prices, normalize_bars
from barwright.scaling.joins import lookup
from barwright.schemas import BAR_KEY

REQUIRED_COLUMNS = [*VENDOR_PRICES, "volume"]


def _normalize_column_names() -> Column:
    """Lowercase the first level of each header column and replace spaces with underscores."""
    return F.transform(
        "header", lambda levels: F.translate(F.lower(F.get(levels, 0)), " ", "_")
    )


def _rejection_reason() -> Column:
    """Return why a frame is rejected, or null if usable. Reads quote dates but not their cells."""
    missing_columns = F.array_except(F.lit(REQUIRED_COLUMNS), _normalize_column_names())
    return F.when(F.size("quotes.date") == 0, "empty").when(
        F.size(missing_columns) > 0, "missing_columns"
    )


def is_usable() -> Column:
    """Return whether a frame has quotes and all required columns."""
    return _rejection_reason().isNull()


def filter_usable_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that can be converted to bars."""
    return frames.where(is_usable())


def _get_latest_frame_ids(frames: DataFrame) -> DataFrame:
    """Return the ID of each ticker's latest usable frame, without shuffling the quotes."""
    latest_frame_id = F.max(F.struct("fetched_at", "frame_id"))["frame_id"].alias(
        "frame_id"
    )
    return (
        filter_usable_frames(frames)
        .groupBy("ticker")
        .agg(latest_frame_id)
        .select("frame_id")
    )


def explode_vendor_quotes(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode frames to one row per quote, resolving vendor columns by name from each header."""
    value_columns = [*REQUIRED_COLUMNS, "adj_close"]
    indexed_frames = frames.withColumn("names", _normalize_column_names()).select(
        "frame_id",
        F.col("ticker").alias("symbol"),
        "quotes",
        *(
            (F.array_position("names", name) - 1).cast("int").alias(name)
            for name in value_columns
        ),
    )
    return indexed_frames.select(
        "frame_id", "symbol", *value_columns, F.inline("quotes")
    ).select(
        "frame_id",
        "symbol",
        "date",
        *keep,
        (F.col("adj_close") >= 0).alias("has_adj_close"),
        *(F.get("cells", F.col(name)).alias(name) for name in value_columns),
    )


def to_adjusted_bars(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert quotes to standard bars with their ``frame_id``, adjusting any unadjusted prices.

    ``keep`` lists additional quote fields to pass through.
    """
    passthrough_columns = ["frame_id", *keep, "adj_close", "has_adj_close"]
    bars = normalize_bars(explode_vendor_quotes(frames, keep), keep=passthrough_columns)
    return adjust_prices(bars, where=F.col("has_adj_close")).drop("has_adj_close")


def get_current_bars(
    frames: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return adjusted bars in the date range from each ticker's latest usable download."""
    latest_frames = frames.join(_get_latest_frame_ids(frames), "frame_id", "left_semi")
    return to_adjusted_bars(latest_frames).where(in_period(start, end)).drop("frame_id")


def download_audit(frames: DataFrame) -> DataFrame:
    """Report each frame's ``status``, date range, and total and incomplete quote counts.

    A quote is incomplete if it is missing a date or a value.
    The status is ``empty``, ``missing_columns``, ``current`` or ``superseded``.
    """

    def is_incomplete(quote: Column) -> Column:
        has_missing_value = F.exists(
            quote["cells"], lambda cell: cell.isNull() | F.isnan(cell)
        )
        return quote["date"].isNull() | F.coalesce(has_missing_value, F.lit(True))

    metrics = {
        "rows": F.size("quotes").cast("long"),
        "incomplete_rows": F.size(F.filter("quotes", is_incomplete)).cast("long"),
        "earliest": F.array_min("quotes.date"),
        "latest": F.array_max("quotes.date"),
    }
    current_ids = _get_latest_frame_ids(frames).withColumn("standing", F.lit("current"))
    status = F.coalesce("defect", "standing", F.lit("superseded"))
    return (
        frames.withColumns({"defect": _rejection_reason(), **metrics})
        .join(current_ids, "frame_id", "left")
        .select("frame_id", "ticker", status.alias("status"), *metrics)
    )


def vendor_restatements(frames: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Compare each superseded download's adjusted closes with its ticker's current download.

    Adjusted history is rescaled after every split and dividend, so results built on an older
    download may need rebuilding. A close is restated if its relative change exceeds ``tolerance``.
    Downloads with no priced date in common with the current one are excluded. Duplicate dates
    within a download resolve to the last priced quote, so identical downloads always match.
    """
    current_ids = _get_latest_frame_ids(frames)

    def get_closes(join_type: str) -> DataFrame:
        selected_frames = filter_usable_frames(frames).join(
            current_ids, "frame_id", join_type
        )
        indexed_quotes = F.transform(
            "quotes", lambda quote, index: quote.withField("place", index)
        )
        return (
            to_adjusted_bars(
                selected_frames.withColumn("quotes", indexed_quotes), keep=["place"]
            )
            .where(F.col("close_price") > 0)
            .groupBy("frame_id", *BAR_KEY)
            .agg(F.max_by("close_price", "place").alias("close_price"))
        )

    current_closes = get_closes("left_semi").select(
        *BAR_KEY, F.col("close_price").alias("current_close")
    )
    relative_change = F.abs(F.col("current_close") / F.col("close_price") - 1)
    restated_date = F.when(relative_change > tolerance, F.col("date"))
    superseded_closes = get_closes("left_anti")
    return (
        lookup(superseded_closes, current_closes, BAR_KEY, "inner")
        .groupBy("frame_id", F.col("symbol").alias("ticker"))
        .agg(
            F.count("*").alias("shared_rows"),
            F.count(restated_date).alias("restated_rows"),
            F.max(restated_date).alias("last_restated"),
            (100 * F.max(relative_change)).alias("max_change_pct"),
        )
    )
