"""Feature queries in plain DuckDB SQL, using one window per symbol and the textbook definition of each statistic."""

from collections.abc import Mapping

from barloom.queries.loading_sql import BARS, with_utc_timestamp

_WINDOW_SIZES = (5, 10, 20, 30, 50, 100)
_MACRO_SERIES = ("dxy", "vix", "us10y", "spx")
SERIES_WINDOW = "OVER (PARTITION BY symbol ORDER BY timestamp)"


def window_frame_sql(window_size: int, skip: int = 0) -> str:
    """Build a per-symbol OVER clause for ``window_size`` rows, ending ``skip`` rows before the current row."""
    frame = f"ROWS BETWEEN {window_size + skip - 1} PRECEDING AND {skip} PRECEDING"
    return f"OVER (PARTITION BY symbol ORDER BY timestamp {frame})"


def price_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a price ratio expression that is NULL unless both prices are positive."""
    return f"CASE WHEN {numerator} > 0 AND {denominator} > 0 THEN {numerator} / {denominator} END"


def select_sql(
    columns: Mapping[str, str], source: str, keep: str = "symbol, timestamp"
) -> str:
    """Build a query selecting the ``keep`` columns and the aliased expressions in ``columns`` from ``source``."""
    select_list = ", ".join(
        f'{expression} AS "{name}"' for name, expression in columns.items()
    )
    return f"SELECT {keep}, {select_list} FROM {source}"


def _flag(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _rolling(
    function: str, expression: str, window_size: int, skip: int = 0, arguments: str = ""
) -> str:
    window = window_frame_sql(window_size, skip)
    return f"(CASE WHEN count({expression}) {window} = {window_size} THEN {function}({expression}{arguments}) {window} END)"


def _is_constant(expression: str, window_size: int) -> str:
    return f"({_rolling('min', expression, window_size)} = {_rolling('max', expression, window_size)})"


def _std(expression: str, window_size: int) -> str:
    return f"if({_is_constant(expression, window_size)}, 0, {_rolling('stddev_samp', expression, window_size)})"


def _zscore_columns(prefix: str, expression: str, n: int) -> dict[str, str]:
    mean = _rolling("avg", expression, n)
    std = _std(expression, n)
    zscore = f"({expression} - {mean}) / nullif({std}, 0)"
    return {
        f"{prefix}_mean_{n}": mean,
        f"{prefix}_std_{n}": std,
        f"{prefix}_zscore_{n}": zscore,
    }


def _price_stat_columns(n: int) -> dict[str, str]:
    min_max_columns = {
        f"rolling_{function}_{n}": _rolling(function, "close", n)
        for function in ("min", "max")
    }
    return {
        f"rolling_mean_{n}": _rolling("avg", "close", n),
        f"rolling_std_{n}": _std("close", n),
        **min_max_columns,
    }


def _return_stat_columns(n: int) -> dict[str, str]:
    return _zscore_columns("return", "change", n)


def _volume_stat_columns(n: int) -> dict[str, str]:
    return _zscore_columns("volume", "volume", n)


def _return_shape_columns(n: int) -> dict[str, str]:
    # Scale returns to basis points because the built-in skewness and kurtosis treat tiny variances as zero.
    skewness, kurtosis = (
        _rolling(function, "change * 1e4", n) for function in ("skewness", "kurtosis")
    )
    is_constant = _is_constant("change", n)
    return {
        f"return_skew_{n}": f"if({is_constant}, 0, {skewness})",
        f"return_kurt_{n}": f"if({is_constant}, -3, {kurtosis})",
    }


def _expand_window_columns(*column_builders) -> dict[str, str]:
    return {
        name: expression
        for n in _WINDOW_SIZES
        for builder in column_builders
        for name, expression in builder(n).items()
    }


def _regime(measure: str) -> str:
    low, high = (
        _rolling("quantile_cont", measure, 100, arguments=f", {quantile}")
        for quantile in (0.2, 0.8)
    )
    return f"CASE WHEN {measure} < {low} - 1e-12 THEN 0 WHEN {measure} > {high} + 1e-12 THEN 2 ELSE 1 END"


def _ema_step_sql(previous_ema: str, span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - 2 / {span + 1}, silence + 1)"
    return f"coalesce(({decay} * {previous_ema} + {alpha} * close) / ({decay} + {alpha}), close, {previous_ema})"


_EMAS = f"""(
WITH RECURSIVE numbered AS MATERIALIZED (SELECT symbol, timestamp, close, row_number() {SERIES_WINDOW} AS n FROM {BARS}),
averages(symbol, timestamp, n, fast, slow, signal, silence) AS (
    SELECT symbol, timestamp, n, close, close, close * 0, 0 FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.timestamp, bar.n, {_ema_step_sql("fast", 12)} AS new_fast, {_ema_step_sql("slow", 26)} AS new_slow,
           0.8e0 * coalesce(signal, 0) + 0.2e0 * (new_fast - new_slow), if(close IS NULL, silence + 1, 0)
    FROM averages JOIN numbered AS bar ON bar.symbol = averages.symbol AND bar.n = averages.n + 1
)
SELECT symbol, timestamp, fast, slow, signal FROM averages
)"""

_PREVIOUS_CLOSE = f"lag(close) {SERIES_WINDOW}"
_BAR_CHANGES = {
    "change": f"{price_ratio_sql('close', _PREVIOUS_CLOSE)} - 1",
    "log_change": f"ln({price_ratio_sql('close', _PREVIOUS_CLOSE)})",
    "true_range": f"greatest(high - low, abs(high - {_PREVIOUS_CLOSE}), abs(low - {_PREVIOUS_CLOSE}))",
}
_ROLLING_MEASURES = {
    "mean_range": _rolling("avg", "true_range", 14),
    "vol": _std("log_change", 100),
    "trend": _rolling("avg", "log_change", 100),
}
_BARS_WITH_CHANGES = f"({select_sql(_BAR_CHANGES, BARS, keep='*')})"
_BASE = f"({select_sql(_ROLLING_MEASURES, _BARS_WITH_CHANGES, keep='*')})"

_HORIZONS = {"return": "change", "log_return": "log_change"} | {
    f"{name}_{horizon}": template.format(
        price_ratio_sql("close", f"lag(close, {horizon}) {SERIES_WINDOW}")
    )
    for horizon in (1, 3, 6, 12, 24)
    for name, template in (("return", "{} - 1"), ("log_return", "ln({})"))
}
_CANDLE_PARTS = {
    "body": "abs(close - open)",
    "upper_wick": "(high - greatest(open, close))",
    "lower_wick": "(least(open, close) - low)",
}
_CANDLE = {
    "range": "nullif(high - low, 0)",
    **_CANDLE_PARTS,
    **{
        f"{name}_ratio": f"{part} / nullif(high - low, 0)"
        for name, part in _CANDLE_PARTS.items()
    },
    "close_position": "(close - low) / nullif(high - low, 0)",
}
_PARKINSON_VARIANCE = f"pow(ln({price_ratio_sql('high', 'low')}), 2) / (4 * ln(2))"
_VOLATILITY = {f"volatility_{n}": _std("log_change", n) for n in (5, 10, 20, 50)} | {
    "atr": "mean_range",
    "parkinson_vol": f"sqrt({_rolling('avg', _PARKINSON_VARIANCE, 14)})",
}
_LAG_SOURCES = {
    "return": "change",
    "log_return": "log_change",
    "volume": "volume::DOUBLE",
}
_LAGS = {
    f"{name}_lag_{k}": f"lag({expression}, {k}) {SERIES_WINDOW}"
    for k in range(1, 31)
    for name, expression in _LAG_SOURCES.items()
}
_CALENDAR = {
    "hour": "hour(timestamp)::INT",
    "minute": "minute(timestamp)::INT",
    "day_of_week": "(isodow(timestamp) - 1)::INT",
    "is_weekend": _flag("isodow(timestamp) > 5"),
    "session_asia": _flag("hour(timestamp) <= 6"),
    "session_europe": _flag("hour(timestamp) BETWEEN 7 AND 14"),
    "session_us": _flag("hour(timestamp) BETWEEN 13 AND 20"),
}
_REGIMES = {"vol_regime": _regime("vol"), "trend_regime": _regime("trend")}
_TREND = {
    "ema_fast": "fast",
    "ema_slow": "slow",
    "macd": "fast - slow",
    "macd_signal": "signal",
    "macd_hist": "fast - slow - signal",
    "trend_dir": "if(abs(fast - slow) > 1e-9 * abs(slow), sign(fast - slow), 0)::INT",
}
_HIGHEST = _rolling("max", "high", 20, skip=1)
_LOWEST = _rolling("min", "low", 20, skip=1)
_GAPS = {
    "bull_fvg": _flag(f"lag(low, 2) {SERIES_WINDOW} > high AND close > open"),
    "bear_fvg": _flag(f"lag(high, 2) {SERIES_WINDOW} < low AND close < open"),
    "swing_high": _HIGHEST,
    "swing_low": _LOWEST,
    "in_bull_ob": _flag(f"close >= {_LOWEST}"),
    "in_bear_ob": _flag(f"close <= {_HIGHEST}"),
}
_IS_ATR_ELEVATED = f"mean_range > (1 + 1e-9) * {_rolling('avg', 'mean_range', 50)}"
_BREAKOUTS = {
    "donchian_high": _HIGHEST,
    "donchian_low": _LOWEST,
    "breakout_up": _flag(f"close > {_HIGHEST}"),
    "breakout_down": _flag(f"close < {_LOWEST}"),
    "strong_break_up": _flag(f"close > {_HIGHEST} AND {_IS_ATR_ELEVATED}"),
    "strong_break_down": _flag(f"close < {_LOWEST} AND {_IS_ATR_ELEVATED}"),
}

HORIZON_RETURNS = select_sql(_HORIZONS, _BASE)
CANDLE_SHAPE = select_sql(_CANDLE, BARS)
ROLLING_PRICE_STATS = select_sql(_expand_window_columns(_price_stat_columns), BARS)
ROLLING_RETURN_STATS = select_sql(_expand_window_columns(_return_stat_columns), _BASE)
ROLLING_RETURN_SHAPE = select_sql(_expand_window_columns(_return_shape_columns), _BASE)
ROLLING_VOLUME_STATS = select_sql(_expand_window_columns(_volume_stat_columns), BARS)
VOLATILITY_MEASURES = select_sql(_VOLATILITY, _BASE)
LAG_FEATURES = select_sql(
    {
        f"{name}_lags": f"[{', '.join(_LAGS[f'{name}_lag_{k}'] for k in range(1, 31))}]"
        for name in _LAG_SOURCES
    },
    _BASE,
)
CALENDAR_SESSIONS = select_sql(_CALENDAR, BARS)
MARKET_REGIMES = select_sql(_REGIMES, _BASE)
EMA_MACD_TREND = select_sql(_TREND, _EMAS)
GAPS_AND_SWINGS = select_sql(_GAPS, BARS)
CHANNEL_BREAKOUTS = select_sql(_BREAKOUTS, _BASE)
REGIME_MEASURES = f"SELECT symbol, vol, trend FROM {_BASE} WHERE vol IS NOT NULL"

_FEATURES = (
    _HORIZONS
    | _CANDLE
    | _expand_window_columns(
        _price_stat_columns,
        _return_stat_columns,
        _return_shape_columns,
        _volume_stat_columns,
    )
    | _VOLATILITY
    | _LAGS
)
_FEATURES |= _CALENDAR | _REGIMES | _TREND | _GAPS | _BREAKOUTS
_FEATURE_ARRAY = ", ".join(f'"{name}"' for name in _FEATURES)

BUILD_FEATURE_TABLE = f"""
SELECT symbol, timestamp, open, high, low, close, volume, [{_FEATURE_ARRAY}]::DOUBLE[] AS features
FROM ({select_sql(_FEATURES, f"{_BASE} JOIN {_EMAS} USING (symbol, timestamp)", keep="*")})
WHERE list_count(features) = {len(_FEATURES)}
"""

EXTEND_FEATURE_TABLE = f"""
SELECT * EXCLUDE (last_day) FROM ({BUILD_FEATURE_TABLE})
JOIN (SELECT symbol, max(timestamp)::DATE AS last_day FROM {BARS} GROUP BY symbol) USING (symbol)
WHERE timestamp::DATE = last_day
"""

_ASOF_JOINS = " ".join(
    f"ASOF LEFT JOIN (SELECT * FROM quotes WHERE series = '{name}') AS {name} ON bar.timestamp >= {name}.timestamp"
    for name in _MACRO_SERIES
)

ALIGN_MACRO_CLOSES = f"""
WITH quotes AS (
    SELECT series, timestamp, arg_min(close, quote_id) AS close
    FROM {with_utc_timestamp("macro_quotes")} WHERE close IS NOT NULL GROUP BY ALL
)
SELECT bar.symbol, bar.timestamp, bar.close, {", ".join(f"{name}.close AS {name}_close" for name in _MACRO_SERIES)}
FROM {BARS} AS bar {_ASOF_JOINS}
"""

_CORRELATIONS = {
    name: f"CASE WHEN NOT {_is_constant('close', 60)} AND NOT {_is_constant(f'{name}_close', 60)} "
    f"THEN corr(close, {name}_close) {window_frame_sql(60)} END"
    for name in _MACRO_SERIES
}
_CORRELATION_COLUMNS = {
    f"{name}_{suffix}": expression
    for name in _MACRO_SERIES
    for suffix, expression in (
        ("cor", name),
        ("cor_diff", f"{name} - lag({name}) {SERIES_WINDOW}"),
    )
}

MACRO_CORRELATION = select_sql(
    _CORRELATION_COLUMNS, f"({select_sql(_CORRELATIONS, f'({ALIGN_MACRO_CLOSES})')})"
)

_MACRO_COMPLETE_FILTER = " AND ".join(
    f"({name}_cor_diff IS NOT NULL OR '{name}' NOT IN (SELECT series FROM macro_quotes WHERE close IS NOT NULL))"
    for name in _MACRO_SERIES
)

BUILD_MACRO_FEATURE_TABLE = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE})
JOIN (SELECT * EXCLUDE (close) FROM ({ALIGN_MACRO_CLOSES})) USING (symbol, timestamp)
JOIN ({MACRO_CORRELATION}) USING (symbol, timestamp)
WHERE {_MACRO_COMPLETE_FILTER}
"""

INCOMPLETE_ROW_REPORT = f"""
SELECT symbol, count(*) AS bar_count, count(*) FILTER (class = 1) AS warm_up, count(*) FILTER (class = 2) AS bad_input,
       count(*) FILTER (class = 3) AS flat, count(*) FILTER (class = 4) AS unchanging,
       count(*) FILTER (class = 5) AS kept
FROM (
    SELECT symbol, CASE
        WHEN row_number() {SERIES_WINDOW} <= 100 THEN 1
        WHEN count(*) FILTER (close > 0) {window_frame_sql(101)} < 101 OR count(*) FILTER (high > 0 AND low > 0) {window_frame_sql(14)} < 14
            OR open IS NULL OR count(high + low) {window_frame_sql(21)} < 21 OR count(volume) {window_frame_sql(100)} < 100 THEN 2
        WHEN high = low THEN 3
        WHEN {_is_constant("change", 5)} OR {_is_constant("volume", 5)} THEN 4
        ELSE 5 END AS class
    FROM {_BASE}
) GROUP BY symbol
"""
