"""Explicit table schemas. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BAR_KEY = ["symbol", "date"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUE_COLUMNS]


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_BAR_TYPES = {
    "symbol": StringType(),
    "date": DateType(),
    **{column: DoubleType() for column in PRICE_COLUMNS},
    "volume": LongType(),
}

BAR_SCHEMA = _build_schema(**_BAR_TYPES)

ALERT_SCHEMA = _build_schema(
    symbol=StringType(),
    date=DateType(),
    trade_id=LongType(),
    traded_at=TimestampNTZType(),
    volume_so_far=LongType(),
    avg_vol_30d=DoubleType(),
)

_DOWNLOAD_SCHEMA = _build_schema(
    frame_id=LongType(),
    ticker=StringType(),
    fetched_at=TimestampNTZType(),
    header=ArrayType(ArrayType(StringType())),
    quotes=ArrayType(_build_schema(date=DateType(), cells=ArrayType(DoubleType()))),
)

TABLE_SCHEMAS = {
    "stock_bars": BAR_SCHEMA,
    "trades": _build_schema(
        trade_id=LongType(),
        symbol=StringType(),
        traded_at=TimestampNTZType(),
        price=DoubleType(),
        shares=LongType(),
        venue=StringType(),
        reported_at=TimestampNTZType(),
    ),
    "bar_updates": _build_schema(
        update_id=LongType(),
        published_at=TimestampNTZType(),
        kind=StringType(),
        **_BAR_TYPES
    ),
    "vendor_frames": _DOWNLOAD_SCHEMA,
    "vendor_refetches": _DOWNLOAD_SCHEMA,
    "landing_files": _build_schema(
        folder=StringType(),
        file_name=StringType(),
        modified_at=TimestampNTZType(),
        content=StringType(),
    ),
    "listings": _build_schema(
        symbol=StringType(),
        company_name=StringType(),
        sector=StringType(),
        industry=StringType(),
        listed_on=DateType(),
        delisted_on=DateType(),
    ),
    "corporate_actions": _build_schema(
        action_id=LongType(),
        symbol=StringType(),
        kind=StringType(),
        ex_date=DateType(),
        split_ratio=DoubleType(),
        cash_amount=DoubleType(),
        new_symbol=StringType(),
        announced_at=TimestampNTZType(),
    ),
    "watchlists": _build_schema(
        list_id=LongType(),
        symbol=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
    "view_requests": _build_schema(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        symbol=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
    "market_sessions": _build_schema(
        date=DateType(), opens_at=TimestampNTZType(), closes_at=TimestampNTZType()
    ),
}
