"""Reference SQL for the dashboard tables."""

from barwright.queries import features_sql, upkeep_sql
from barwright.queries.features_sql import AVERAGES, VOLATILITY, steps
from barwright.queries.inputs_sql import (
    BARS_CTE,
    COVERAGE_AGGREGATES,
    IN_PERIOD,
    INDICATORS_CTE,
    RSI,
    RSI_ZONE,
    last,
    round_sql,
)
from barwright.queries.loading_sql import QUOTES_CTE

_REQUESTED_BARS = (
    f"(SELECT * FROM view_requests JOIN stock_bars USING (symbol) WHERE {IN_PERIOD})"
)
_STEPS = steps(_REQUESTED_BARS, "request_id")
_REQUEST_WINDOW = "WINDOW series AS (PARTITION BY request_id ORDER BY place)"

PRICE_VIEW = (
    f"SELECT request_id, date, close_price, {AVERAGES} FROM {_STEPS} {_REQUEST_WINDOW}"
)

VOLATILITY_VIEW = f"""
SELECT request_id, date, {round_sql("100 * ret", 3)} AS daily_return_pct,
       {round_sql(VOLATILITY, 3)} AS vol_20d, if(daily_return_pct < 0, 'down', 'up') AS direction
FROM {_STEPS} WHERE ret IS NOT NULL {_REQUEST_WINDOW}"""

RSI_VIEW = f"""
SELECT *, {RSI_ZONE} AS zone FROM (
    SELECT request_id, date, close_price, {round_sql(RSI, 2)} AS rsi_14
    FROM {_STEPS} WHERE change IS NOT NULL {_REQUEST_WINDOW}
)"""

VOLUME_VIEW = f"""
SELECT request_id, date, volume, {round_sql("baseline", 0)} AS avg_vol_30d,
       {round_sql("volume / nullif(baseline, 0)", 2)} AS ratio, (ratio > 2) IS TRUE AS spike
FROM (
    SELECT *, avg(volume) {last(30)} AS baseline FROM {_REQUESTED_BARS}
    WINDOW series AS (PARTITION BY request_id ORDER BY date, volume)
)"""

_MEASURES = f"""
{round_sql("avg(close_price)", 2)} AS avg_close, {round_sql("max(close_price)", 2)} AS max_close,
{round_sql("min(close_price)", 2)} AS min_close, sum(volume)::BIGINT AS total_volume,
{round_sql("100 * sqrt(252 * var_samp(ret))", 2)} AS annualised_vol_pct"""


def _build_comparison_sql(date_filter: str) -> str:
    return f"""
SELECT symbol, {_MEASURES}
FROM {steps(f"(SELECT * FROM stock_bars WHERE {date_filter})", "symbol")} GROUP BY ALL"""


COMPARE_SYMBOLS = _build_comparison_sql(
    "date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'"
)

WATCHLIST_TO_COMPARISON = f"""
WITH {QUOTES_CTE}, pairs AS (
    SELECT DISTINCT list_id, symbol FROM watchlists WHERE symbol IS NOT NULL
), held AS (
    SELECT * FROM pairs p JOIN adjusted USING (symbol) WHERE status = 'current' AND EXISTS (
        FROM watchlists w WHERE w.list_id = p.list_id AND w.symbol = p.symbol AND {IN_PERIOD}
    )
), compared AS (
    SELECT list_id, symbol, {COVERAGE_AGGREGATES}, {_MEASURES}
    FROM {steps("held", "list_id, symbol")} GROUP BY ALL
)
SELECT list_id, symbol,
       CASE WHEN "rows" > 0 THEN 'loaded'
            WHEN symbol NOT IN (SELECT ticker FROM frames) THEN 'no_download'
            WHEN symbol NOT IN (SELECT ticker FROM frames WHERE defect IS NULL) THEN 'unusable'
            ELSE 'outside_period' END AS status,
       coalesce("rows", 0) AS "rows", compared.* EXCLUDE (list_id, symbol, "rows")
FROM pairs LEFT JOIN compared USING (list_id, symbol)"""


def _replace_bars_source(table: str, query: str) -> str:
    """Rewrite ``query`` to read from ``table`` instead of ``stock_bars``."""
    return query.replace("stock_bars", table)


UPDATES_TO_CHARTS = f"""
WITH backfilled AS ({upkeep_sql.BACKFILL_SYMBOL_RANGES}),
merged AS ({_replace_bars_source("backfilled", upkeep_sql.MERGE_BAR_UPDATES)}),
updated AS MATERIALIZED ({_replace_bars_source("merged", upkeep_sql.DEDUPE_BARS)})
SELECT request_id, date, price.close_price, volume, ma_20, ma_50, daily_return_pct, vol_20d, rsi_14,
       avg_vol_30d, ratio, spike
FROM ({_replace_bars_source("updated", PRICE_VIEW)}) price
LEFT JOIN ({_replace_bars_source("updated", VOLATILITY_VIEW)}) USING (request_id, date)
LEFT JOIN ({_replace_bars_source("updated", RSI_VIEW)}) USING (request_id, date)
LEFT JOIN ({_replace_bars_source("updated", VOLUME_VIEW)}) USING (request_id, date)"""


def _build_section_sql(name: str, table: str, *measures: str) -> str:
    return f"""
SELECT '{name}', symbol, date, unnest({list(measures)}), unnest([{", ".join(measures)}]::DOUBLE[])
FROM {table}"""


def _build_chart_sql(name: str, view: str, *measures: str) -> str:
    return _build_section_sql(
        name, f"({view}) JOIN view_requests USING (request_id)", *measures
    )


_COMPARE_SECTION = _build_section_sql(
    "compare",
    f"(SELECT *, NULL::DATE AS date FROM ({_build_comparison_sql('date IS NOT NULL')}))",
    *("avg_close", "max_close", "min_close", "total_volume", "annualised_vol_pct"),
)

DASHBOARD_REFRESH = f"""
WITH view_requests AS (
    SELECT 0 AS request_id, min(symbol) AS symbol, min(date) AS start_date, max(date) AS end_date
    FROM stock_bars
)
SELECT 'symbols' AS section, symbol, NULL::DATE AS date, 'position' AS measure,
       (row_number() OVER (ORDER BY symbol))::DOUBLE AS value
FROM stock_bars WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL SELECT 'bounds', NULL, start_date, 'min_date', NULL FROM view_requests
UNION ALL SELECT 'bounds', NULL, end_date, 'max_date', NULL FROM view_requests
UNION ALL {_build_chart_sql("price", PRICE_VIEW, "close_price", "ma_20", "ma_50")}
UNION ALL {_build_chart_sql("volatility", VOLATILITY_VIEW, "daily_return_pct", "vol_20d")}
UNION ALL {_build_chart_sql("rsi", RSI_VIEW, "close_price", "rsi_14")}
UNION ALL {_build_chart_sql("volume", VOLUME_VIEW, "volume", "avg_vol_30d", "ratio")}
UNION ALL {_COMPARE_SECTION}"""

RETURN_DIRECTION = f"""
SELECT *, if(daily_return_pct < 0, 'down', 'up') AS direction
FROM ({features_sql.RETURNS_VOLATILITY})"""

RSI_ZONES = f"SELECT *, {RSI_ZONE} AS zone FROM ({features_sql.RSI})"

LATEST_SCREENER = f"""
WITH {INDICATORS_CTE}, newest AS (
    SELECT * FROM published WHERE change IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
)
SELECT symbol, company_name, sector, date, close_price, ma_50, rsi_14, {RSI_ZONE} AS zone,
       rank() OVER (PARTITION BY sector ORDER BY rsi_14 DESC) AS sector_rank
FROM newest LEFT JOIN listings USING (symbol)"""

POINT_IN_TIME_VIEW = f"""
WITH {BARS_CTE}, versions AS (
    SELECT * FROM bar_updates UNION ALL BY NAME SELECT *, 'upsert' AS kind FROM bars
), seen AS (
    SELECT * FROM view_requests JOIN versions USING (symbol)
    WHERE {IN_PERIOD} AND (published_at IS NULL OR published_at <= requested_at)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, date ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT request_id, date, close_price, update_id FROM seen
WHERE kind = 'upsert' AND close_price > 0"""
