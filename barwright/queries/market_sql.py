"""Reference SQL for the market, sector and watchlist jobs."""

from barwright.queries.inputs_sql import (
    BARS_CTE,
    COLUMNS,
    IN_PERIOD,
    INDICATORS_CTE,
    round_sql,
)

MARKET_BREADTH = f"""
WITH {INDICATORS_CTE}, daily AS (
    SELECT date, count(*) AS symbols, count(*) FILTER (close_price > previous) AS advancers,
           count(*) FILTER (close_price < previous) AS decliners,
           count(*) FILTER (close_price = previous) AS unchanged,
           count(*) FILTER ({round_sql("close_price", 2)} > ma_50) AS above_ma_50
    FROM published GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM daily"""

TOP_MOVERS = f"""
WITH {INDICATORS_CTE}, moved AS (
    SELECT *, {round_sql("100 * ret", 4)} AS pct, if(pct > 0, 'gainer', 'loser') AS side FROM moves
)
SELECT date, side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(pct) DESC, symbol))::INT AS rank,
       symbol, close_price, pct AS daily_return_pct
FROM moved WHERE pct <> 0 QUALIFY rank <= 10"""

RSI_QUINTILE_RETURNS = f"""
WITH {INDICATORS_CTE}, outcomes AS (
    SELECT *, 100 * lead(ret) OVER (PARTITION BY symbol ORDER BY date) AS outcome FROM published
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY rsi_14, symbol) AS place,
           count(*) OVER (PARTITION BY date) AS n
    FROM outcomes WHERE rsi_14 IS NOT NULL AND outcome IS NOT NULL
)
SELECT date_trunc('month', date)::DATE AS month, (1 + 5 * (place - 1) // n)::INT AS quintile,
       count(*) AS bars, avg(outcome) AS mean_next_pct, median(outcome) AS median_next_pct
FROM ranked GROUP BY ALL"""

SECTOR_COMPARISON = f"""
WITH {BARS_CTE}, changes AS (
    SELECT *, year(date)::INT AS year,
           close_price / lag(close_price) OVER same_year AS growth
    FROM bars WINDOW same_year AS (PARTITION BY symbol, year(date) ORDER BY date)
), yearly AS (
    SELECT symbol, coalesce(sector, 'unknown') AS sector, year, sum(volume) AS volume,
           sqrt(252) * stddev_samp(100 * (growth - 1)) AS volatility
    FROM changes LEFT JOIN listings USING (symbol) GROUP BY ALL
)
SELECT CASE grouping(sector, year) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector'
            ELSE 'market' END AS level,
       sector, year, count(DISTINCT symbol) AS symbols, sum(volume)::BIGINT AS total_volume,
       median(volatility) AS median_vol_pct
FROM yearly GROUP BY ROLLUP (sector, year)"""

MARKET_BETA = f"""
WITH {INDICATORS_CTE}, paired AS (
    SELECT *, median(ret) OVER (PARTITION BY date) AS market FROM moves WHERE ret IS NOT NULL
)
SELECT symbol, count(*) AS days, nullif(regr_slope(ret, market), 'NaN'::DOUBLE) AS beta,
       nullif(regr_intercept(ret, market), 'NaN'::DOUBLE) AS alpha,
       nullif(corr(ret, market), 'NaN'::DOUBLE) AS correlation
FROM paired GROUP BY symbol HAVING days >= 20"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {INDICATORS_CTE}, peers AS (
    SELECT symbol, industry, date, ret FROM moves JOIN listings USING (symbol) WHERE ret IS NOT NULL
), linked AS (
    SELECT a.symbol, b.symbol AS peer
    FROM peers a JOIN peers b USING (industry, date) WHERE a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 60 AND corr(a.ret, b.ret) BETWEEN 0.7 AND 2
), reached AS (
    SELECT symbol, symbol AS member FROM bars
    UNION SELECT r.symbol, l.peer FROM reached r JOIN linked l ON r.member = l.symbol
)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) AS links
FROM reached r GROUP BY symbol"""

_RENAMES_CTE = """renames AS (
    SELECT symbol, ex_date, arg_max(new_symbol, action_id) AS new_symbol,
           lag(ex_date, 1, '-infinity'::DATE) OVER (PARTITION BY symbol ORDER BY ex_date) AS since
    FROM corporate_actions WHERE kind = 'rename' AND new_symbol IS NOT NULL GROUP BY symbol, ex_date
)"""

SYMBOL_LINEAGE = f"""
WITH RECURSIVE {_RENAMES_CTE}, walk AS (
    SELECT symbol, symbol AS reached, '-infinity'::DATE AS reached_on, 0::BIGINT AS hops
    FROM listings
    UNION ALL
    SELECT w.symbol, new_symbol, ex_date, hops + 1
    FROM walk w
    JOIN renames r ON reached = r.symbol AND reached_on >= since AND reached_on < ex_date
), ends AS (
    SELECT symbol, arg_max(reached, hops) AS current_symbol, max(hops) AS hops
    FROM walk GROUP BY ALL
)
SELECT symbol, current_symbol, hops,
       min(earliest) OVER (PARTITION BY current_symbol) AS history_start
FROM ends
LEFT JOIN (SELECT symbol, min(date) AS earliest FROM stock_bars GROUP BY ALL) USING (symbol)"""

CONTINUOUS_HISTORY = f"""
WITH RECURSIVE {BARS_CTE}, {_RENAMES_CTE}, walk AS (
    SELECT symbol AS traded_as, date, close_price, volume,
           symbol AS reached, date AS reached_on, 0 AS hops
    FROM bars
    UNION ALL
    SELECT traded_as, date, close_price, volume, new_symbol, ex_date, hops + 1
    FROM walk JOIN renames ON reached = symbol AND reached_on >= since AND reached_on < ex_date
), ends AS (
    FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY traded_as, date)
)
SELECT reached AS symbol, date, close_price, volume, traded_as FROM ends
QUALIFY row_number() OVER (PARTITION BY reached, date ORDER BY hops, traded_as) = 1"""

SELECT_UNIVERSE = f"""
SELECT list_id, {COLUMNS} FROM (
    SELECT DISTINCT list_id, row_id, {COLUMNS}
    FROM watchlists JOIN (SELECT *, row_number() OVER () AS row_id FROM stock_bars) USING (symbol)
    WHERE {IN_PERIOD}
)"""

MISSING_SYMBOLS = f"""
SELECT DISTINCT list_id, symbol,
       CASE WHEN symbol IN (SELECT symbol FROM stock_bars) THEN 'outside_period'
            WHEN symbol IN (SELECT symbol FROM listings) THEN 'no_bars' ELSE 'unknown' END AS reason
FROM watchlists ANTI JOIN ({SELECT_UNIVERSE}) USING (list_id, symbol) WHERE symbol IS NOT NULL"""

_WATCHLIST_RETURNS_CTE = f"""{INDICATORS_CTE}, held AS (
    SELECT DISTINCT list_id, symbol, date, ret FROM watchlists JOIN moves USING (symbol)
    WHERE ret IS NOT NULL AND {IN_PERIOD}
)"""

WATCHLIST_CORRELATIONS = f"""
WITH {_WATCHLIST_RETURNS_CTE}
SELECT list_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       nullif(corr(a.ret, b.ret), 'NaN'::DOUBLE) AS correlation
FROM held a JOIN held b USING (list_id, date) WHERE a.symbol < b.symbol
GROUP BY ALL HAVING days >= 20"""

WATCHLIST_INDEX = f"""
WITH {_WATCHLIST_RETURNS_CTE}
SELECT list_id, date, count(*) AS members, 100 * avg(ret) AS return_pct,
       100 * product(1 + avg(ret)) OVER (PARTITION BY list_id ORDER BY date) AS index_level
FROM held GROUP BY list_id, date"""
