"""Shared SQL fragments for the reference queries that define each job's expected output.

The queries favor readability and deliberately omit the jobs' optimizations and skew handling.
"""


def round_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds to ``decimals + 4`` places, then to ``decimals``, half away from zero."""
    return f"(round(round(({expr}) * 1e{decimals} * 1e4) / 1e4) / 1e{decimals} + 0.0)"


def last(num_rows: int) -> str:
    """Build an OVER clause for the trailing ``num_rows`` rows of the named window ``series``."""
    return f"OVER (series ROWS {num_rows - 1} PRECEDING)"


VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume"
COLUMNS = f"symbol, date, {VALUE_COLUMNS}"
COVERAGE_AGGREGATES = 'count(*) AS "rows", min(date) AS earliest, max(date) AS latest'

WINDOW_BY_DATE = "WINDOW series AS (PARTITION BY symbol ORDER BY date)"

IN_PERIOD = "date >= coalesce(start_date, date) AND date <= coalesce(end_date, date)"

RSI_ZONE = "CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END"

RSI = f"""
CASE WHEN change IS NULL THEN NULL
     WHEN min(change) {last(14)} >= 0 THEN 100
     ELSE 100 * sum(greatest(change, 0)) {last(14)} / sum(abs(change)) {last(14)} END"""

BARS_CTE = """
bars AS (
    SELECT * FROM stock_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY volume DESC, close_price DESC, high_price DESC, low_price DESC, open_price DESC
    ) = 1
)"""


def indicators(source_table: str) -> str:
    """Build the ``moves`` and ``indicators`` CTEs from a table with one close per symbol and date."""
    return f"""
moves AS (
    SELECT *, lag(close_price) OVER series AS previous,
           close_price - previous AS change,
           close_price / previous - 1 AS ret
    FROM {source_table} {WINDOW_BY_DATE}
), indicators AS (
    SELECT *, avg(close_price) {last(20)} AS mean_20, avg(close_price) {last(50)} AS mean_50,
           100 * stddev_samp(ret) {last(20)} AS deviation_20, {RSI} AS strength
    FROM moves {WINDOW_BY_DATE}
)"""


INDICATORS_CTE = f"""{BARS_CTE}, {indicators("bars")}, published AS (
    SELECT *, {round_sql("mean_20", 2)} AS ma_20, {round_sql("mean_50", 2)} AS ma_50,
           {round_sql("strength", 2)} AS rsi_14
    FROM indicators
)"""

VALID_TRADES_CTE = """
valid AS (
    SELECT DISTINCT *, traded_at::DATE AS date FROM trades
    WHERE symbol IS NOT NULL AND price > 0 AND shares > 0
)"""

OHLCV_AGGREGATES = """
first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price,
min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price,
sum(shares)::BIGINT AS volume"""

LATEST_UPDATES_CTE = """
deciding AS (
    SELECT * FROM bar_updates
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY published_at DESC, update_id DESC
    ) = 1
)"""

REVISED_CLOSES_CTE = f"""{BARS_CTE}, {LATEST_UPDATES_CTE}, revised AS (
    SELECT symbol, date, close_price FROM bars ANTI JOIN deciding USING (symbol, date)
    UNION ALL
    SELECT symbol, date, close_price FROM deciding WHERE kind = 'upsert' AND close_price > 0
)"""
