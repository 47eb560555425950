"""What to know about landing folders before loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.cleaning import has_key
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import lookup
from barwright.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barwright.session import checkpoint, stage_as_parquet
from barwright.sources import landing
from barwright.sources.landing import FILE_KEY


def load_audit(files: DataFrame, root: str | None = None) -> DataFrame:
    """Report whether each file would be loaded and, if so, its good/bad row and symbol counts."""
    is_valid = F.col("is_good")
    count_cols = ["good_rows", "bad_rows", "symbols"]
    counts = (
        landing.read_data_lines(files, root)
        .groupBy(*FILE_KEY)
        .agg(
            F.count_if(is_valid).alias("good_rows"),
            F.count_if(~is_valid).alias("bad_rows"),
            F.count_distinct(F.when(is_valid, F.col("symbol"))).alias("symbols"),
            F.min(F.when(~is_valid, F.col("line_number"))).alias("first_bad_line"),
        )
    )
    selected_files = (
        landing.select_files_to_load(files)
        .select(*FILE_KEY)
        .join(counts, FILE_KEY, "left")
    )
    return (
        files.where(F.col("file_name").isNotNull())
        .join(selected_files.fillna(0, count_cols), FILE_KEY, "left")
        .withColumn("chosen", F.col("good_rows").isNotNull())
        .select(*FILE_KEY, "chosen", *count_cols, "first_bad_line")
    )


def combined_file_check(files: DataFrame) -> DataFrame:
    """Reconcile the combined file against the ticker files, per folder and symbol.

    Lines are compared as exact text and duplicates are counted. Folders missing either file type
    are skipped.
    """
    is_ticker = landing.is_ticker_file()
    is_combined = landing.is_combined_file()
    folders_with_both = (
        files.groupBy("folder")
        .agg((F.bool_or(is_ticker) & F.bool_or(is_combined)).alias("has_both"))
        .where("has_both")
    )
    files_to_compare = lookup(
        files.where(is_ticker | is_combined), folders_with_both, ["folder"], "left_semi"
    )
    count_diff = F.col("ticker_lines") - F.col("combined_lines")
    return (
        landing.explode_archive_lines(files_to_compare)
        .where(landing.is_data_line())
        .groupBy("folder", "line")
        .agg(
            F.count_if(~is_combined).alias("ticker_lines"),
            F.count_if(is_combined).alias("combined_lines"),
        )
        .groupBy("folder", F.substring_index("line", ",", 1).alias("symbol"))
        .agg(
            F.sum("ticker_lines").alias("ticker_lines"),
            F.sum("combined_lines").alias("combined_lines"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_ticker"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_combined"),
        )
    )


def reload_diff(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new, unchanged and restated rows relative to ``stored``, per folder and symbol."""
    quote = F.struct(
        *(F.col(name).cast("double").alias(name) for name in BAR_VALUE_COLUMNS)
    )
    incoming = stage_as_parquet(
        landing.select_valid_bars(landing.read_data_lines(files))
        .where(has_key())
        .select("folder", *BAR_KEY, quote.alias("quote"))
    )
    matched = lookup(stored, incoming.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi")
    existing = checkpoint(matched.select(*BAR_KEY, quote.alias("quote")))
    hot_keys = find_hot_keys(incoming, BAR_KEY)

    def flag_matches(df: DataFrame, flag_col: str, join_keys: list[str]) -> DataFrame:
        existing_keys = (
            existing.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
        )
        return lookup(df, existing_keys, join_keys, hot=hot_keys)

    flagged = flag_matches(
        flag_matches(incoming, "is_stored", BAR_KEY), "is_same", [*BAR_KEY, "quote"]
    )
    restated_date = F.when(F.col("is_stored") & F.isnull("is_same"), F.col("date"))
    return flagged.groupBy("folder", "symbol").agg(
        F.count_if(F.isnull("is_stored")).alias("new_rows"),
        F.count("is_same").alias("same_rows"),
        F.count(restated_date).alias("restated_rows"),
        F.min(restated_date).alias("first_restated"),
        F.max(restated_date).alias("last_restated"),
    )


def select_latest_file_bars(incoming: DataFrame, files: DataFrame) -> DataFrame:
    """Return the bars with a valid key from each symbol's most recently modified file."""
    keyed_bars = incoming.where(has_key())
    symbol_files = keyed_bars.select("symbol", *FILE_KEY).distinct()
    latest_files = (
        symbol_files.join(files.select(*FILE_KEY, "modified_at"), FILE_KEY)
        .groupBy("symbol")
        .agg(F.max(F.struct("modified_at", *FILE_KEY)).alias("file"))
        .select("symbol", "file.folder", "file.file_name")
    )
    return lookup(keyed_bars, latest_files, latest_files.columns, "left_semi").drop(
        *FILE_KEY
    )
