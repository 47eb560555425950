"""Reference SQL for the streaming jobs' output tables after the entire feed has been processed."""

from barwright.queries.inputs_sql import (
    BARS_CTE,
    WINDOW_BY_DATE,
    COLUMNS,
    LATEST_UPDATES_CTE,
    REVISED_CLOSES_CTE,
    OHLCV_AGGREGATES,
    VALID_TRADES_CTE,
    indicators,
    last,
)
from barwright.queries.loading_sql import LANDING_LINES_CTE

STREAM_LANDING_INGEST = f"""
WITH {LANDING_LINES_CTE}
SELECT symbol, count(*) AS "rows", count(DISTINCT (folder, file_name)) AS files,
       min(date) AS earliest, max(date) AS latest
FROM good WHERE file_name <> 'all_stocks.csv' GROUP BY ALL"""

STREAM_DAILY_BARS = f"""
WITH {VALID_TRADES_CTE}
SELECT symbol, date, {OHLCV_AGGREGATES}, count(*) AS trade_count,
       sum(price * shares) / sum(shares) AS vwap
FROM valid GROUP BY ALL"""

STREAM_VOLUME_ALERTS = f"""
WITH {VALID_TRADES_CTE}, {BARS_CTE},
baselines AS (SELECT symbol, date, avg(volume) {last(30)} AS avg_vol_30d FROM bars {WINDOW_BY_DATE}),
running AS (
    SELECT *, sum(shares) OVER (PARTITION BY symbol, date ORDER BY traded_at, trade_id) AS total
    FROM valid
)
SELECT t.symbol, t.date, trade_id, traded_at, total::BIGINT AS volume_so_far, avg_vol_30d
FROM running t ASOF JOIN baselines b ON t.symbol = b.symbol AND t.date > b.date
WHERE avg_vol_30d > 0 AND total > 2 * avg_vol_30d
QUALIFY total = min(total) OVER (PARTITION BY t.symbol, t.date)"""

STREAM_FEED_HEALTH = """
WITH windowed AS (
    SELECT *, epoch_us(reported_at) - epoch_us(traded_at) AS delay,
           time_bucket(INTERVAL 15 MINUTES, reported_at) - to_minutes(unnest([0, 15, 30, 45]))
           AS window_start
    FROM (SELECT DISTINCT * FROM trades)
)
SELECT venue, window_start, count(*) AS trade_count,
       count(*) FILTER ((symbol IS NOT NULL AND price > 0 AND shares > 0) IS NOT TRUE)
       AS invalid_count,
       count(*) FILTER (delay > 10000000) AS late_count, max(delay) AS max_delay_us
FROM windowed GROUP BY ALL"""

STREAM_BAR_UPSERTS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT {COLUMNS}, update_id, published_at FROM deciding WHERE kind = 'upsert'"""

STREAM_INDICATORS = f"""
WITH {REVISED_CLOSES_CTE}, {indicators("revised")}
SELECT symbol, date, close_price, mean_20 AS ma_20, mean_50 AS ma_50,
       deviation_20 AS volatility_20d, strength AS rsi_14
FROM indicators WHERE symbol IN (SELECT symbol FROM bar_updates)
QUALIFY date = max(date) OVER (PARTITION BY symbol)"""
