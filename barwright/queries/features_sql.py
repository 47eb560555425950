"""Reference SQL for the core features and table profiles."""

from barwright.queries import inputs_sql
from barwright.queries.inputs_sql import COVERAGE_AGGREGATES, last, round_sql


def steps(source: str, partition_key: str) -> str:
    """Build a subquery adding per-partition row number, price change and return to raw rows."""
    return f"""(
    SELECT *, close_price - previous AS change, change / nullif(previous, 0) AS ret
    FROM (
        SELECT *, lag(close_price) OVER (PARTITION BY {partition_key} ORDER BY place) AS previous
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY date, close_price) AS place
            FROM {source}
        )
    )
)"""


WINDOW_BY_POSITION = "WINDOW series AS (PARTITION BY symbol ORDER BY place)"

AVERAGES = f"""
{round_sql(f"avg(close_price) {last(20)}", 2)} AS ma_20,
{round_sql(f"avg(close_price) {last(50)}", 2)} AS ma_50"""

VOLATILITY = f"100 * stddev_samp(ret) {last(20)}"

PRICE_SUMMARY = f"""
SELECT symbol, {round_sql("avg(close_price)", 2)} AS avg_close,
       {round_sql("min(close_price)", 2)} AS min_close,
       {round_sql("max(close_price)", 2)} AS max_close, count(*) AS trading_days
FROM stock_bars GROUP BY ALL"""

MOVING_AVERAGES = f"""
SELECT symbol, date, close_price, {AVERAGES} FROM {steps("stock_bars", "symbol")} {WINDOW_BY_POSITION}"""

RETURNS_VOLATILITY = f"""
SELECT symbol, date, close_price, {round_sql("100 * ret", 4)} AS daily_return_pct,
       {round_sql(VOLATILITY, 4)} AS volatility_20d
FROM {steps("stock_bars", "symbol")} WHERE ret IS NOT NULL {WINDOW_BY_POSITION}"""

VOLUME_SPIKES = f"""
SELECT symbol, date, volume, {round_sql("baseline", 0)} AS avg_vol_30d,
       {round_sql("volume / nullif(baseline, 0)", 2)} AS vol_ratio
FROM (
    SELECT *, avg(volume) {last(30)} AS baseline FROM stock_bars WHERE date > DATE '2022-01-01'
    WINDOW series AS (PARTITION BY symbol ORDER BY date, volume)
    QUALIFY volume > 2 * baseline
)
ORDER BY vol_ratio DESC, symbol, date, volume, avg_vol_30d LIMIT 20"""

RSI = f"""
SELECT symbol, date, {round_sql("close_price", 2)} AS close_price,
       {round_sql(inputs_sql.RSI, 2)} AS rsi_14
FROM {steps("stock_bars", "symbol")} WHERE change IS NOT NULL {WINDOW_BY_POSITION}"""

FEATURE_BATCH_RUN = f"""
SELECT result, symbol, count(*) AS "rows", min(date) AS first_date, max(date) AS last_date,
       sum(value) AS value_sum
FROM (
    SELECT 'price_summary' AS result, symbol, NULL::DATE AS date, avg_close AS value
    FROM ({PRICE_SUMMARY})
    UNION ALL SELECT 'moving_averages', symbol, date, ma_50 FROM ({MOVING_AVERAGES})
    UNION ALL SELECT 'returns_volatility', symbol, date, volatility_20d FROM ({RETURNS_VOLATILITY})
    UNION ALL SELECT 'volume_spikes', symbol, date, vol_ratio FROM ({VOLUME_SPIKES})
    UNION ALL SELECT 'rsi', symbol, date, rsi_14 FROM ({RSI})
)
GROUP BY ALL"""

SYMBOL_COVERAGE = f"SELECT symbol, {COVERAGE_AGGREGATES} FROM stock_bars GROUP BY ALL"

TABLE_PROFILE = """
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS symbols,
       min(date) AS min_date, max(date) AS max_date
FROM stock_bars"""

ROW_COUNT = f"SELECT total_rows FROM ({TABLE_PROFILE})"

LIST_SYMBOLS = f"SELECT symbol FROM ({SYMBOL_COVERAGE})"

DATE_BOUNDS = f"SELECT min_date, max_date FROM ({TABLE_PROFILE})"
