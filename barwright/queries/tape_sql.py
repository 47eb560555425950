"""Reference SQL for the batch jobs over the trade tape."""

from barwright.queries.inputs_sql import (
    BARS_CTE,
    INDICATORS_CTE,
    OHLCV_AGGREGATES,
    VALID_TRADES_CTE,
    last,
)

_FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTES, traded_at) AS bar_start"
_WINDOW_BY_INTERVAL = "WINDOW series AS (PARTITION BY symbol, date ORDER BY bar_start)"

DAILY_BARS = f"WITH {VALID_TRADES_CTE} SELECT symbol, date, {OHLCV_AGGREGATES} FROM valid GROUP BY ALL"

INTRADAY_BARS = f"""
WITH {VALID_TRADES_CTE}, cut AS (
    SELECT symbol, date, {_FIVE_MINUTE_BUCKET}, {OHLCV_AGGREGATES}, count(*) AS trade_count,
           sum(price * shares) AS turnover
    FROM valid GROUP BY ALL
)
SELECT * EXCLUDE (date, turnover), turnover / volume AS vwap,
       sum(turnover) OVER series / sum(volume) OVER series AS day_vwap
FROM cut {_WINDOW_BY_INTERVAL}"""

REALIZED_VOLATILITY = f"""
WITH {VALID_TRADES_CTE}, cut AS (
    SELECT symbol, date, {_FIVE_MINUTE_BUCKET}, {OHLCV_AGGREGATES} FROM valid JOIN market_sessions USING (date)
    WHERE traded_at >= opens_at AND traded_at < closes_at GROUP BY ALL
)
SELECT symbol, date, count(*) AS intervals, 100 * sqrt(sum(ret * ret)) AS realized_vol_pct
FROM (SELECT *, close_price / lag(close_price) OVER series - 1 AS ret FROM cut {_WINDOW_BY_INTERVAL})
GROUP BY ALL"""

TRADE_MOVING_AVERAGES = f"""
WITH {VALID_TRADES_CTE}
SELECT trade_id, symbol, traded_at, price, avg(price) {last(20)} AS ma_20,
       avg(price) {last(50)} AS ma_50, shares > 2 * avg(shares) {last(30)} AS spike
FROM valid WINDOW series AS (PARTITION BY symbol ORDER BY traded_at, trade_id)"""

TRADE_OUTLIERS = f"""
WITH {VALID_TRADES_CTE}
SELECT *, price / median_price AS ratio FROM (
    SELECT trade_id, symbol, traded_at, price, median(price) OVER around AS median_price FROM valid
    WINDOW around AS (
        PARTITION BY symbol ORDER BY traded_at, trade_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )
) WHERE ratio > 2 OR ratio < 0.5"""

TRADES_AGAINST_PRIOR_BAR = f"""
WITH {VALID_TRADES_CTE}, {INDICATORS_CTE}
SELECT trade_id, t.symbol, price, b.date AS prior_date, close_price AS prior_close,
       mean_20 AS prior_ma_20, 100 * (price / close_price - 1) AS change_pct
FROM valid t ASOF LEFT JOIN indicators b ON t.symbol = b.symbol AND t.date > b.date"""

RECONCILE_TRADES_TO_BARS = f"""
WITH {BARS_CTE}, traded AS ({DAILY_BARS})
SELECT symbol, date,
       CASE WHEN t.symbol IS NULL THEN 'bar_only' WHEN b.symbol IS NULL THEN 'trades_only'
            ELSE 'both' END AS status,
       t.close_price AS trade_close, b.close_price AS bar_close, t.volume AS trade_volume,
       b.volume AS bar_volume, t.volume / nullif(b.volume, 0) AS volume_ratio
FROM traded t FULL JOIN bars b USING (symbol, date)
WHERE symbol IN (SELECT symbol FROM bars)
  AND date BETWEEN (SELECT min(date) FROM traded) AND (SELECT max(date) FROM traded)"""

BACK_ADJUST_CLOSES = f"""
WITH traded AS ({DAILY_BARS}), actions AS (
    SELECT * FROM corporate_actions
    QUALIFY action_id = max(action_id) OVER (PARTITION BY symbol, kind, ex_date)
), steps AS (
    SELECT a.symbol, ex_date,
           CASE WHEN kind = 'split' AND split_ratio > 0 THEN 1 / split_ratio
                WHEN kind = 'dividend' AND cash_amount > 0 AND cash_amount < close_price
                THEN 1 - cash_amount / close_price END AS step
    FROM actions a ASOF LEFT JOIN traded t ON a.symbol = t.symbol AND ex_date > date
)
SELECT t.symbol, date, close_price, coalesce(product(step), 1) AS factor,
       close_price * factor AS adj_close
FROM traded t LEFT JOIN steps s ON t.symbol = s.symbol AND ex_date > date
GROUP BY t.symbol, date, close_price"""
