"""Input readers, defaults and work folder helpers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import cleaning
from barwright.schemas import BAR_COLUMNS
from barwright.session import new_work_folder
from barwright.sources.inputs import read_input
from barwright.sources.tables import SYMBOL_DATE_LAYOUT, Table

BAR_TABLE_SETTING = "spark.barwright.bars"

# Date range of the downloaded history, and the subrange used to compare symbols.
HISTORY_START = "2020-01-01"
HISTORY_END = "2024-12-31"
COMPARISON_START = "2021-01-01"
COMPARISON_END = "2024-06-30"


def read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bar table without cleaning it.

    Sources in order of precedence: the table configured in ``spark.barwright.bars``, a table that
    a job has loaded or merged into ``<data_dir>/bars``, then the ``stock_bars`` input.
    """
    configured_path = spark.conf.get(BAR_TABLE_SETTING, None)
    table = Table(spark, configured_path or f"{data_dir}/bars")
    if configured_path or table.exists():
        return table.read().select(*BAR_COLUMNS)
    return read_input(spark, data_dir, "stock_bars")


def read_clean_closes(
    spark: SparkSession, data_dir: str, latest: int | None = None
) -> DataFrame:
    """Read one positive close, with its volume, per symbol and date."""
    return cleaning.closing_bars(read_stored_bars(spark, data_dir), latest)


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one OHLCV bar with a positive close per symbol and date."""
    return cleaning.full_bars(read_stored_bars(spark, data_dir))


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if provided, otherwise a new work folder."""
    return str(work_dir) if work_dir else new_work_folder(spark)


def get_or_create_working_copy(
    spark: SparkSession, data_dir: str, folder: str
) -> Table:
    """Return the writable bar table in ``folder``, creating it from the stored bars if needed."""
    table = Table(spark, f"{folder}/bars", SYMBOL_DATE_LAYOUT)
    if not table.exists():
        table.replace(read_stored_bars(spark, data_dir))
    return table
