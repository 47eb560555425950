"""SQL equivalents of the bar table's data quality and maintenance queries."""

from barwright.queries.features_sql import AVERAGES
from barwright.queries.inputs_sql import (
    BARS_CTE,
    WINDOW_BY_DATE,
    COLUMNS,
    LATEST_UPDATES_CTE,
    REVISED_CLOSES_CTE,
    VALUE_COLUMNS,
)
from barwright.queries.loading_sql import LANDING_LINES_CTE

VALIDATE_BARS = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies FROM stock_bars)
SELECT * FROM (
    SELECT unnest([
        if(symbol IS NULL OR date IS NULL, 'missing_key', NULL),
        if(open_price + high_price + low_price + close_price + volume IS NULL,
           'missing_value', NULL),
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0,
           'nonpositive_price', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(high_price < open_price OR high_price < close_price OR high_price < low_price
           OR low_price > open_price OR low_price > close_price, 'bad_range', NULL),
        if(date IS NOT NULL AND date NOT IN (SELECT date FROM market_sessions),
           'off_calendar', NULL),
        if(symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings), 'unlisted', NULL),
        if(symbol IS NOT NULL AND date IS NOT NULL AND copies > 1, 'repeated_key', NULL)
    ]) AS rule, {COLUMNS} FROM counted
) WHERE rule IS NOT NULL"""

PRICE_OUTLIERS = f"""
WITH {BARS_CTE}
SELECT *, close_price / median_close AS ratio FROM (
    SELECT symbol, date, close_price,
           median(close_price) OVER (series ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
           AS median_close
    FROM bars {WINDOW_BY_DATE}
) WHERE ratio > 2 OR ratio < 0.5"""

FLAT_RUNS = f"""
WITH {BARS_CTE}, runs AS (
    SELECT *, row_number() OVER series
              - row_number() OVER (PARTITION BY symbol, close_price ORDER BY date) AS run
    FROM bars {WINDOW_BY_DATE}
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, close_price, count(*) AS bars,
       count(*) FILTER (volume IS NULL OR volume <= 0) AS idle_bars
FROM runs GROUP BY symbol, close_price, run HAVING count(*) >= 5"""

DEDUPE_BARS = f"""
SELECT {COLUMNS}, count(*) OVER same_key AS copies,
       count(DISTINCT row({VALUE_COLUMNS})) OVER same_key AS versions
FROM stock_bars WHERE symbol IS NOT NULL AND date IS NOT NULL
WINDOW same_key AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (
    same_key
    ORDER BY volume DESC, close_price DESC, high_price DESC, low_price DESC, open_price DESC
) = 1"""

CALENDAR_GAPS = f"""
WITH present AS (
    SELECT symbol, date AS seen, lead(date) OVER series AS seen_next
    FROM stock_bars SEMI JOIN market_sessions USING (date) WHERE symbol IS NOT NULL {WINDOW_BY_DATE}
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_sessions
FROM present JOIN market_sessions ON date > seen AND date < seen_next GROUP BY symbol, seen"""

FILL_SESSIONS = f"""
WITH {BARS_CTE}, on_calendar AS (SELECT * FROM bars SEMI JOIN market_sessions USING (date)),
spans AS (SELECT symbol, min(date) AS earliest, max(date) AS latest FROM on_calendar GROUP BY ALL),
wanted AS (SELECT symbol, date FROM spans JOIN market_sessions ON date BETWEEN earliest AND latest)
SELECT w.symbol, w.date, close_price, if(w.date = b.date, volume, 0) AS volume,
       b.date AS source_date,
       row_number() OVER (PARTITION BY w.symbol, b.date ORDER BY w.date) - 1 AS stale_sessions
FROM wanted w ASOF JOIN on_calendar b ON w.symbol = b.symbol AND w.date >= b.date"""

STALE_SYMBOLS = """
SELECT symbol, latest, count(*) AS overdue_sessions, min(date) AS fetch_from, max(date) AS fetch_to
FROM (SELECT symbol, max(date) AS latest FROM stock_bars GROUP BY ALL)
JOIN listings USING (symbol)
JOIN market_sessions ON date > latest
WHERE date <= (SELECT max(date) FROM stock_bars) AND (delisted_on IS NULL OR date < delisted_on)
GROUP BY ALL"""

MERGE_BAR_UPDATES = f"""
WITH {LATEST_UPDATES_CTE}
SELECT {COLUMNS}, update_id FROM deciding WHERE kind = 'upsert'
UNION ALL SELECT {COLUMNS}, NULL FROM stock_bars ANTI JOIN deciding USING (symbol, date)"""

BACKFILL_SYMBOL_RANGES = f"""
WITH {LANDING_LINES_CTE}, fresh AS (
    SELECT * FROM keyed
    QUALIFY rank() OVER (
        PARTITION BY symbol ORDER BY modified_at DESC, folder DESC, file_name DESC
    ) = 1
), spans AS (SELECT symbol, min(date) AS earliest, max(date) AS latest FROM fresh GROUP BY ALL)
SELECT 'landing' AS source, {COLUMNS} FROM fresh
UNION ALL
SELECT 'stored', {COLUMNS} FROM stock_bars b
ANTI JOIN spans s ON b.symbol = s.symbol AND date BETWEEN earliest AND latest"""

_NORMALIZED_SYMBOL = """
translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

RESOLVE_SYMBOLS = f"""
WITH typed AS (
    SELECT 'stock_bars' AS source, symbol FROM stock_bars
    UNION ALL SELECT 'vendor_frames', ticker FROM vendor_frames
    UNION ALL SELECT 'watchlists', symbol FROM watchlists
), unlisted AS (
    SELECT source, symbol, {_NORMALIZED_SYMBOL} AS a, count(*) AS "rows"
    FROM typed ANTI JOIN listings USING (symbol) WHERE symbol IS NOT NULL GROUP BY ALL
), matches AS (
    SELECT source, symbol, listed, (a <> b)::INTEGER AS distance
    FROM unlisted, (SELECT symbol AS listed, {_NORMALIZED_SYMBOL} AS b FROM listings)
    WHERE list_bool_or([
        left(a, i) = left(b, i)
        AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
        FOR i IN range(length(a) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY source, symbol)
)
SELECT source, symbol, "rows", distance, count(listed) AS candidates,
       if(count(listed) = 1, min(listed), NULL) AS listed_symbol
FROM unlisted LEFT JOIN matches USING (source, symbol) GROUP BY ALL"""

_WINDOW_BY_VERSION = (
    "WINDOW series AS (PARTITION BY symbol, date ORDER BY published_at, update_id)"
)

BAR_REVISION_HISTORY = f"""
WITH remaining AS (
    SELECT * FROM (SELECT DISTINCT * FROM bar_updates) {_WINDOW_BY_VERSION}
    QUALIFY kind = 'delete'
         OR row(kind, {VALUE_COLUMNS}) IS DISTINCT FROM lag(row(kind, {VALUE_COLUMNS})) OVER series
), spans AS (SELECT *, lead(published_at) OVER series AS valid_to FROM remaining {_WINDOW_BY_VERSION})
SELECT update_id, {COLUMNS}, row_number() OVER series AS version,
       published_at AS valid_from, valid_to
FROM spans WHERE kind = 'upsert' {_WINDOW_BY_VERSION}"""

REVISED_AVERAGES = f"""
WITH {REVISED_CLOSES_CTE} SELECT symbol, date, close_price, {AVERAGES} FROM revised {WINDOW_BY_DATE}"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {BARS_CTE},
earlier AS (SELECT symbol, date, close_price, {AVERAGES} FROM bars {WINDOW_BY_DATE}),
later AS ({REVISED_AVERAGES})
SELECT symbol, date,
       CASE WHEN e.ma_20 IS NULL THEN 'added' WHEN l.ma_20 IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       l.close_price, l.ma_20, l.ma_50
FROM earlier e FULL JOIN later l USING (symbol, date)
WHERE [e.close_price, e.ma_20, e.ma_50] IS DISTINCT FROM [l.close_price, l.ma_20, l.ma_50]"""
