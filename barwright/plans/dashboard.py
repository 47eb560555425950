"""All data for a dashboard's home page, as a single long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barwright.functions.times import DateLike
from barwright.operators.charts import Charts, chart_slice, compare_symbols
from barwright.operators.ingest import combine_bars
from barwright.operators.profiles import coverage
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.series import Series
from barwright.session import checkpoint


def dashboard_refresh(
    stored_bars: DataFrame,
    symbol: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Build the symbol list, date bounds, four chart tables and market comparison.

    The charts default to the first symbol and the full history. Rows have a ``section``, a
    ``symbol``, a ``date``, a ``measure`` and its ``value``. The file listing of ``stored_bars`` is
    fixed when it is opened, so all sections see the same table snapshot. The chart data is read
    once and shared by all four charts.
    """
    symbol_coverage = checkpoint(stored_bars.groupBy("symbol").agg(*coverage()))
    if symbol is None:
        (symbol,) = symbol_coverage.agg(F.min("symbol")).first()

    symbols = symbol_coverage.select("symbol", F.lit("all").alias("list")).dropna()
    numbered_symbols = Series.of(symbols, ["list"], ["symbol"]).with_row_number(
        "position"
    )
    date_bounds = symbol_coverage.agg(
        F.min("earliest").alias("min_date"), F.max("latest").alias("max_date")
    ).unpivot([], None, "measure", "date")
    projected_bars = stored_bars.select("symbol", "date", "close_price", "volume")
    chart_bars = chart_slice(projected_bars, symbol, start, end)
    hot_keys = find_hot_keys(stored_bars, ["symbol"])
    charts = Charts(checkpoint(chart_bars), hot_keys.only(symbol))
    views = {
        "price": charts.price_view(),
        "volatility": charts.volatility_view(),
        "rsi": charts.rsi_view(),
        "volume": charts.volume_view(),
    }
    symbol_column = F.lit(symbol).cast("string").alias("symbol")
    return combine_bars(
        _build_section(
            "symbols", _unpivot_measures(numbered_symbols.select("symbol", "position"))
        ),
        _build_section("bounds", date_bounds),
        *(
            _build_section(name, _unpivot_measures(view.select("*", symbol_column)))
            for name, view in views.items()
        ),
        _build_section(
            "compare",
            _unpivot_measures(compare_symbols(stored_bars, start, end, hot=hot_keys)),
        ),
    )


def _unpivot_measures(df: DataFrame) -> DataFrame:
    """Unpivot numeric columns into ``measure`` and ``value`` rows, keeping nulls."""
    id_columns = [name for name in ("symbol", "date") if name in df.columns]
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    cast_df = df.withColumns(
        {name: F.col(name).cast("double") for name in numeric_columns}
    )
    return cast_df.unpivot(id_columns, numeric_columns, "measure", "value")


def _build_section(name: str, df: DataFrame) -> DataFrame:
    def get_column_or_null(column: str, data_type: str) -> Column:
        value = F.col(column) if column in df.columns else F.lit(None).cast(data_type)
        return value.alias(column)

    return df.select(
        F.lit(name).alias("section"),
        get_column_or_null("symbol", "string"),
        get_column_or_null("date", "date"),
        "measure",
        get_column_or_null("value", "double"),
    )
