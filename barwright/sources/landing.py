"""File selection, parsing and validation for landing CSV files.

``files`` is a DataFrame with ``folder``, ``file_name`` and ``modified_at``. It is either a file
system listing under ``root``, or an archive that stores each file in a ``content`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.schemas import BAR_COLUMNS, BAR_SCHEMA, PRICE_COLUMNS
from barwright.sources.folders import COMBINED_NAME, number_lines, scan_lines

FILE_KEY = ["folder", "file_name"]

# Valid field formats. Spark's casts alone would also accept values such as 1d, Infinity or 2024.
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_FIELD_PATTERNS = {
    "symbol": r"[^,]++",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    **{price: rf"{_NUMBER_PATTERN}|(?i:NaN)" for price in PRICE_COLUMNS},
    "volume": _NUMBER_PATTERN,
}
_LINE_PATTERN = (
    r"\A" + ",".join(f"(?:{_FIELD_PATTERNS[name]})?" for name in BAR_COLUMNS) + r"\z"
)


def encode_symbol(symbol: Column) -> Column:
    """Encode a symbol so that it needs no CSV quoting, which landing files do not support.

    Ordinary symbols are unchanged. All others are percent-encoded and prefixed with a tilde.
    """
    needs_encoding = symbol.rlike(r'[,"\x00-\x1f]|\A(?:[~#]|\z)')
    return F.when(needs_encoding, F.concat(F.lit("~"), F.url_encode(symbol))).otherwise(
        symbol
    )


def is_ticker_file() -> Column:
    """Check whether a file is a CSV other than a combined copy. The match is case-sensitive."""
    name = F.col("file_name")
    return name.endswith(".csv") & ~name.contains(COMBINED_NAME)


def is_combined_file() -> Column:
    """Check whether a file is its folder's current combined copy or an exported part of it."""
    name = F.col("file_name")
    return (name == f"{COMBINED_NAME}.csv") | name.startswith(f"{COMBINED_NAME}/")


def select_files_to_load(files: DataFrame) -> DataFrame:
    """Select each folder's ticker files, or else its combined file, so no row is read twice."""
    ticker_files = files.where(is_ticker_file())
    ticker_folders = ticker_files.select("folder").distinct()
    fallback_files = files.where(is_combined_file()).join(
        ticker_folders, "folder", "left_anti"
    )
    return ticker_files.unionByName(fallback_files)


def explode_archive_lines(files: DataFrame) -> DataFrame:
    """Split archived files on LF or CRLF into one row per ``line``, with ``line_number`` from 1."""
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    numbered = files.select(*FILE_KEY, F.posexplode(lines).alias("line_number", "line"))
    return numbered.withColumn("line_number", F.col("line_number").cast("long") + 1)


def read_parsed_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Read, number and parse every line of the files."""
    if root is None:
        return parse_lines(explode_archive_lines(files))
    return number_lines(parse_lines(scan_lines(files, root)), files, root)


def is_data_line() -> Column:
    """Check whether a line is neither empty nor a header. Line 1 always counts as the header."""
    return (F.col("line_number") > 1) & (F.col("line") != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line by position into the seven bar columns and add an ``is_good`` validity flag.

    A valid line has a valid date, finite prices and an integer volume (``12.0`` is accepted). Empty
    fields and NaN prices become null. The parsed values of an invalid line are undefined.
    """
    raw_fields = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(BAR_COLUMNS)
    }
    types = {field.name: field.dataType for field in BAR_SCHEMA} | {
        "volume": "decimal(38, 18)"
    }
    parsed = F.struct(
        F.col("line").rlike(_LINE_PATTERN).alias("has_shape"),
        raw_fields["date"].isNotNull().alias("has_date"),
        raw_fields["volume"].isNotNull().alias("has_volume"),
        *(raw_fields[name].try_cast(types[name]).alias(name) for name in BAR_COLUMNS),
    )
    long_volume = F.col("volume").try_cast("long")
    max_abs_price = F.greatest(
        F.lit(0.0), *(F.abs(F.nanvl(price, F.lit(0.0))) for price in PRICE_COLUMNS)
    )
    is_valid = (
        F.col("has_shape")
        & (F.col("has_date") == F.col("date").isNotNull())
        & (
            F.col("has_volume")
            == F.coalesce(F.col("volume") == long_volume, F.lit(False))
        )
        & (max_abs_price < float("inf"))
    )
    # Expand the struct with a generator so that downstream filters do not re-parse each line.
    return (
        lines.withColumn("fields", F.split("line", ","))
        .withColumn("typed", parsed)
        .select(*lines.columns, F.inline(F.array("typed")))
        .withColumn("is_good", is_valid)
        .withColumns({price: F.nanvl(price, F.lit(None)) for price in PRICE_COLUMNS})
        .withColumn("volume", long_volume)
        .select(*lines.columns, *BAR_COLUMNS, "is_good")
    )


def read_data_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Read and parse the data lines of the files selected for loading."""
    return read_parsed_lines(select_files_to_load(files), root).where(is_data_line())


def select_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the bars parsed from valid lines, with their folder and file name."""
    return lines.where("is_good").select(*FILE_KEY, *BAR_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text of invalid lines, with their folder and file name."""
    return lines.where(~F.col("is_good")).select(*FILE_KEY, "line")
