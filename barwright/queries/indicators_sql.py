"""The indicators and signals of single symbols, stated in SQL."""

from barwright.queries.inputs_sql import (
    BARS_CTE,
    WINDOW_BY_DATE,
    INDICATORS_CTE,
    RSI_ZONE,
    last,
)

FEATURE_TABLE = f"""
WITH {INDICATORS_CTE}
SELECT symbol, date, close_price, volume, mean_20 AS ma_20, mean_50 AS ma_50,
       100 * ret AS daily_return_pct, deviation_20 AS volatility_20d, strength AS rsi_14,
       avg(volume) {last(30)} AS avg_vol_30d, volume / nullif(avg_vol_30d, 0) AS vol_ratio
FROM indicators {WINDOW_BY_DATE}"""

VOLATILITY_BANDS = f"""
WITH {INDICATORS_CTE}, ranges AS (
    SELECT *, CASE WHEN high_price IS NOT NULL AND low_price IS NOT NULL THEN greatest(
        high_price - low_price, abs(high_price - previous), abs(low_price - previous)
    ) END AS true_range FROM indicators
)
SELECT symbol, date, close_price, mean_20 AS middle_band,
       mean_20 + 2 * stddev_samp(close_price) {last(20)} AS upper_band,
       mean_20 - 2 * stddev_samp(close_price) {last(20)} AS lower_band,
       avg(true_range) {last(14)} AS atr_14
FROM ranges {WINDOW_BY_DATE}"""

ROLLING_YEAR_RANGE = f"""
WITH {BARS_CTE}
SELECT symbol, date, close_price,
       max(close_price) OVER whole_year AS high_52w, min(close_price) OVER whole_year AS low_52w,
       (close_price > max(close_price) OVER other_days) IS TRUE AS new_high,
       (close_price < min(close_price) OVER other_days) IS TRUE AS new_low
FROM bars
WINDOW whole_year AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING),
       other_days AS (PARTITION BY symbol ORDER BY date
                      RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

RESAMPLE_BARS = f"""
WITH {BARS_CTE}, rolled AS (
    SELECT period, symbol, date_trunc(period, date)::DATE AS period_start,
           first(open_price ORDER BY date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY date) AS close_price, sum(volume)::BIGINT AS volume,
           count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM bars) GROUP BY ALL
)
SELECT *, 100 * (close_price / lag(close_price) OVER series - 1) AS return_pct
FROM rolled WINDOW series AS (PARTITION BY period, symbol ORDER BY period_start)"""


def _build_ema_sql(value: str, decay: str, first: str) -> str:
    """A recursive average in closed form: its first value and each later step, discounted.

    The weights overflow beyond about 3,000 bars per symbol, a limit that the jobs do not have.
    """
    weight = f"if(place = {first}, 1, 1 - {decay}) * pow({decay}, -place)"
    return f"pow({decay}, place) * sum({weight} * {value}) OVER series"


_NUMBERED_BARS_CTE = f"""{INDICATORS_CTE},
placed AS (SELECT *, count(change) OVER series AS place FROM moves {WINDOW_BY_DATE})"""

EMA_MACD = f"""
WITH {_NUMBERED_BARS_CTE}, averaged AS (
    SELECT *, {_build_ema_sql("close_price", "(11 / 13)", "0")} AS ema_12,
           {_build_ema_sql("close_price", "(25 / 27)", "0")} AS ema_26, ema_12 - ema_26 AS macd
    FROM placed {WINDOW_BY_DATE}
)
SELECT symbol, date, ema_12, ema_26, macd, {_build_ema_sql("macd", "(8 / 10)", "0")} AS macd_signal
FROM averaged {WINDOW_BY_DATE}"""

WILDER_RSI = f"""
WITH {_NUMBERED_BARS_CTE}, seeded AS (
    SELECT *, greatest(change, 0) AS rise, greatest(-change, 0) AS fall,
           if(place = 14, sum(rise) OVER series / 14, rise) AS gain,
           if(place = 14, sum(fall) OVER series / 14, fall) AS loss
    FROM placed {WINDOW_BY_DATE}
)
SELECT symbol, date, {_build_ema_sql("gain", "(13 / 14)", "14")} AS avg_gain,
       {_build_ema_sql("loss", "(13 / 14)", "14")} AS avg_loss,
       if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi_wilder
FROM seeded WHERE place >= 14 {WINDOW_BY_DATE}"""

MA_CROSSOVERS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, date, if(ma_20 > ma_50, 'golden', 'death') AS signal, close_price, ma_20, ma_50
FROM published WHERE ma_20 <> ma_50 {WINDOW_BY_DATE}
QUALIFY (ma_20 > ma_50) <> lag(ma_20 > ma_50) OVER series"""

CROSSOVER_STRATEGY_RETURNS = f"""
WITH {INDICATORS_CTE},
positions AS (SELECT *, lag(ma_20 > ma_50) OVER series IS TRUE AS held FROM published {WINDOW_BY_DATE}),
entered AS (SELECT *, held AND NOT lag(held) OVER series AS is_entry FROM positions {WINDOW_BY_DATE})
SELECT symbol, count(*) AS bars, count(*) FILTER (held) AS held_bars,
       count(*) FILTER (is_entry) AS entries,
       coalesce(product(close_price / previous) FILTER (held), 1) AS strategy_growth,
       last(close_price ORDER BY date) / first(close_price ORDER BY date) AS hold_growth
FROM entered GROUP BY ALL"""

RSI_EPISODES = f"""
WITH {INDICATORS_CTE}, runs AS (
    SELECT *, date = max(date) OVER (PARTITION BY symbol) AS is_last,
           row_number() OVER series
           - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS run
    FROM (SELECT *, {RSI_ZONE} AS zone FROM published) {WINDOW_BY_DATE}
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bars,
       arg_max(rsi_14, abs(rsi_14 - 50)) AS extreme_rsi, bool_or(is_last) AS ongoing
FROM runs WHERE zone <> 'neutral' GROUP BY symbol, zone, run"""

SPIKE_FORWARD_RETURNS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, date, volume / avg(volume) {last(30)} AS vol_ratio, 100 * ret AS day_pct,
       100 * (lead(close_price, 1) OVER series / close_price - 1) AS next_1_pct,
       100 * (lead(close_price, 5) OVER series / close_price - 1) AS next_5_pct,
       100 * (lead(close_price, 20) OVER series / close_price - 1) AS next_20_pct
FROM moves {WINDOW_BY_DATE}
QUALIFY avg(volume) {last(30)} > 0 AND volume > 2 * avg(volume) {last(30)}"""

MAX_DRAWDOWN = f"""
WITH {BARS_CTE}, troughs AS (
    SELECT symbol, peak, close_price / peak AS ratio, if(ratio < 1, date, NULL) AS trough_date
    FROM (SELECT *, max(close_price) OVER series AS peak FROM bars {WINDOW_BY_DATE})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, date) = 1
)
SELECT symbol, 100 * (1 - ratio) AS drawdown_pct,
       min(date) FILTER (close_price = peak AND date < trough_date) AS peak_date, trough_date,
       min(date) FILTER (close_price >= peak AND date > trough_date) AS recovery_date
FROM troughs JOIN bars USING (symbol) GROUP BY ALL"""
