"""Reference SQL for the landing and loading jobs."""

from barwright.queries.features_sql import (
    AVERAGES,
    WINDOW_BY_POSITION,
    VOLATILITY,
    steps,
)
from barwright.queries.inputs_sql import COLUMNS, COVERAGE_AGGREGATES, RSI, round_sql


def _build_frames_cte(source_table: str) -> str:
    return f"""
named AS (
    SELECT *, [replace(lower(levels[1]), ' ', '_') FOR levels IN header] AS titles,
           CASE WHEN len(quotes) = 0 THEN 'empty'
                WHEN NOT list_has_all(titles, ['open', 'high', 'low', 'close', 'volume'])
                THEN 'missing_columns' END AS defect
    FROM {source_table}
), frames AS (
    SELECT *, coalesce(defect, if(row_number() OVER newest = 1, 'current', 'superseded')) AS status
    FROM named
    WINDOW newest AS (PARTITION BY ticker, defect ORDER BY fetched_at DESC, frame_id DESC)
)"""


def _cell(column_name: str) -> str:
    return f"nullif(quote.cells[list_position(titles, '{column_name}')], 'NaN'::DOUBLE)"


def _build_quotes_cte(source_table: str) -> str:
    return f"""{_build_frames_cte(source_table)}, quoted AS (
    SELECT frame_id, status, ticker AS symbol, quote.date AS date, {_cell("open")} AS open_price,
           {_cell("high")} AS high_price, {_cell("low")} AS low_price,
           {_cell("close")} AS close_price, {_cell("volume")}::BIGINT AS volume,
           {_cell("adj_close")} AS adj_close, list_contains(titles, 'adj_close') AS is_raw,
           if(is_raw, adj_close / nullif(close_price, 0), 1) AS factor, quote_place
    FROM (
        SELECT *, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS quote_place
        FROM frames WHERE defect IS NULL
    )
), adjusted AS (
    SELECT * REPLACE (
        open_price * factor AS open_price, high_price * factor AS high_price,
        low_price * factor AS low_price, if(is_raw, adj_close, close_price) AS close_price
    ) FROM quoted
)"""


QUOTES_CTE = _build_quotes_cte("vendor_frames")

DOWNLOAD_AUDIT = f"""
WITH {_build_frames_cte("vendor_frames")}
SELECT frame_id, ticker, status, len(quotes) AS "rows",
       len([q FOR q IN quotes
            IF q.date IS NULL OR len([c FOR c IN q.cells IF c IS NULL OR isnan(c)]) > 0]
       ) AS incomplete_rows,
       list_min([q.date FOR q IN quotes]) AS earliest, list_max([q.date FOR q IN quotes]) AS latest
FROM frames"""

_ALL_DOWNLOADS = (
    "(SELECT * FROM vendor_frames UNION ALL BY NAME SELECT * FROM vendor_refetches)"
)

VENDOR_RESTATEMENTS = f"""
WITH {_build_quotes_cte(_ALL_DOWNLOADS)}, closes AS (
    SELECT frame_id, status, symbol, date, arg_max(close_price, quote_place) AS close_price
    FROM adjusted WHERE close_price > 0 AND date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *,
           max(close_price) FILTER (status = 'current') OVER (PARTITION BY symbol, date) AS newest,
           abs(newest / close_price - 1) AS change
    FROM closes
)
SELECT frame_id, symbol AS ticker, count(*) AS shared_rows,
       count(*) FILTER (change > 1e-4) AS restated_rows,
       max(date) FILTER (change > 1e-4) AS last_restated, 100 * max(change) AS max_change_pct
FROM compared WHERE status = 'superseded' AND newest IS NOT NULL GROUP BY ALL"""

NORMALIZE_BARS = f"WITH {QUOTES_CTE} SELECT {COLUMNS}, frame_id FROM quoted"

ADJUST_PRICES = f"WITH {QUOTES_CTE} SELECT {COLUMNS}, frame_id FROM adjusted"

LAND_VENDOR_DOWNLOADS = f"""
WITH {QUOTES_CTE} SELECT {COLUMNS} FROM adjusted
WHERE status = 'current' AND year(date) BETWEEN 2020 AND 2024"""

_LAST_ROW = (
    f"{WINDOW_BY_POSITION} QUALIFY place = max(place) OVER (PARTITION BY symbol)"
)

DOWNLOAD_TO_FEATURES = f"""
WITH landed AS ({LAND_VENDOR_DOWNLOADS}), steps AS {steps("landed", "symbol")}
SELECT * FROM (
    SELECT symbol, {COVERAGE_AGGREGATES}, {round_sql("avg(close_price)", 2)} AS avg_close
    FROM landed GROUP BY ALL
)
LEFT JOIN (SELECT symbol, {AVERAGES} FROM steps {_LAST_ROW}) USING (symbol)
LEFT JOIN (
    SELECT symbol, {round_sql(VOLATILITY, 4)} AS volatility_20d
    FROM steps WHERE ret IS NOT NULL {_LAST_ROW}
) USING (symbol)
LEFT JOIN (
    SELECT symbol, {round_sql(RSI, 2)} AS rsi_14 FROM steps WHERE change IS NOT NULL {_LAST_ROW}
) USING (symbol)"""

LANDING_LINES_CTE = """
files AS (
    SELECT *, is_ticker OR (is_combined AND NOT bool_or(is_ticker) OVER siblings) AS chosen,
           bool_or(is_ticker) OVER siblings AND bool_or(is_combined) OVER siblings AS has_both
    FROM (
        SELECT *,
               ends_with(file_name, '.csv') AND NOT contains(file_name, 'all_stocks') AS is_ticker,
               file_name = 'all_stocks.csv' AS is_combined
        FROM landing_files
    )
    WINDOW siblings AS (PARTITION BY folder)
), data_lines AS (
    SELECT * FROM (
        SELECT * EXCLUDE (content, texts), unnest(texts) AS line,
               generate_subscripts(texts, 1) AS line_number
        FROM (SELECT *, string_split_regex(content, '\\r?\\n') AS texts FROM files)
    ) WHERE line_number > 1 AND line <> ''
), parsed AS (
    SELECT folder, file_name, modified_at, line_number, f[1] AS symbol,
           try_strptime(f[2], '%Y-%m-%d')::DATE AS date,
           [nullif(try_cast(x AS DOUBLE), 'NaN'::DOUBLE) FOR x IN f[3:6]] AS prices,
           try_cast(f[7] AS BIGINT) AS volume,
           len(f) = 7
           AND f[2] IS NOT DISTINCT FROM strftime(try_strptime(f[2], '%Y-%m-%d'), '%Y-%m-%d')
           AND len([x FOR x IN f[3:6]
                    IF x IS NOT NULL AND isinf(try_cast(x AS DOUBLE)) IS NOT FALSE]) = 0
           AND (f[7] IS NULL OR (try_cast(f[7] AS DOUBLE) = try_cast(f[7] AS BIGINT)) IS TRUE)
           AS is_good
    FROM (SELECT *, [nullif(x, '') FOR x IN string_split(line, ',')] AS f FROM data_lines)
    WHERE chosen
), good AS (
    SELECT *, prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price,
           prices[4] AS close_price
    FROM parsed WHERE is_good
), keyed AS (SELECT * FROM good WHERE symbol IS NOT NULL AND date IS NOT NULL)"""

READ_BARS_CSV = (
    f"WITH {LANDING_LINES_CTE} SELECT folder, file_name, {COLUMNS} FROM good"
)

LOAD_AUDIT = f"""
WITH {LANDING_LINES_CTE}
SELECT folder, file_name, chosen,
       if(chosen, count(*) FILTER (is_good), NULL) AS good_rows,
       if(chosen, count(*) FILTER (NOT is_good), NULL) AS bad_rows,
       if(chosen, count(DISTINCT symbol) FILTER (is_good), NULL) AS symbols,
       min(line_number) FILTER (NOT is_good) AS first_bad_line
FROM files LEFT JOIN parsed USING (folder, file_name) GROUP BY folder, file_name, chosen"""

RELOAD_TABLE = f"""
WITH {LANDING_LINES_CTE}, statuses AS (
    SELECT folder, CASE WHEN NOT bool_or(chosen) THEN 'no_files'
                        WHEN bool_or(NOT is_good) THEN 'malformed' ELSE 'loaded' END AS status
    FROM files LEFT JOIN parsed USING (folder, file_name) GROUP BY folder
)
SELECT folder, status, symbol, {COVERAGE_AGGREGATES} FROM statuses JOIN good USING (folder)
WHERE status = 'loaded' GROUP BY ALL
UNION ALL SELECT folder, status, NULL, 0, NULL, NULL FROM statuses WHERE status <> 'loaded'"""

COMBINED_FILE_CHECK = f"""
WITH {LANDING_LINES_CTE}, tallies AS (
    SELECT folder, line, count(*) FILTER (is_ticker) AS a, count(*) FILTER (is_combined) AS b
    FROM data_lines WHERE has_both AND (is_ticker OR is_combined) GROUP BY ALL
)
SELECT folder, split_part(line, ',', 1) AS symbol,
       sum(a)::BIGINT AS ticker_lines, sum(b)::BIGINT AS combined_lines,
       sum(a - least(a, b))::BIGINT AS only_ticker, sum(b - least(a, b))::BIGINT AS only_combined
FROM tallies GROUP BY ALL"""

RELOAD_DIFF = f"""
WITH {LANDING_LINES_CTE}, known AS (
    SELECT symbol, date, list([open_price, high_price, low_price, close_price, volume]) AS quotes
    FROM stock_bars GROUP BY ALL
), judged AS (
    SELECT folder, symbol, date,
           list_contains(quotes, [open_price, high_price, low_price, close_price, volume]) AS same
    FROM keyed LEFT JOIN known USING (symbol, date)
)
SELECT folder, symbol, count(*) FILTER (same IS NULL) AS new_rows,
       count(*) FILTER (same) AS same_rows, count(*) FILTER (NOT same) AS restated_rows,
       min(date) FILTER (NOT same) AS first_restated, max(date) FILTER (NOT same) AS last_restated
FROM judged GROUP BY ALL"""

COMBINE_BARS = f"""
SELECT 'stored' AS source, {COLUMNS} FROM stock_bars
UNION ALL SELECT 'feed', {COLUMNS} FROM bar_updates WHERE kind = 'upsert'"""

_EXPORTED = "SELECT * REPLACE (nullif(symbol, '') AS symbol) FROM stock_bars"

WRITE_SYMBOL_CSV = _EXPORTED

WRITE_COMBINED_CSV = _EXPORTED

EXPORT_BARS_CSV = (
    f"SELECT unnest(['per_symbol', 'combined']) AS layout, * FROM ({_EXPORTED})"
)
