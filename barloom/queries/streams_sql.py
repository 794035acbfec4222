"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from barloom.queries import evaluation_sql, features_sql, labels_sql, loading_sql

STREAM_RESAMPLE_OHLCV = (
    f"SELECT * EXCLUDE (candles) FROM ({loading_sql.RESAMPLE_OHLCV})"
)

STREAM_MERGE_BROKER_BARS = loading_sql.STORE_WITH_BROKER_ROWS

STREAM_FILL_GAPS = loading_sql.fill_gaps_sql(loading_sql.BARS, "ASC", when="true")

STREAM_EMA_MACD = f"""
SELECT *, coalesce(trend_dir = -last_value(nullif(trend_dir, 0) IGNORE NULLS) OVER earlier, false) AS crossed
FROM ({features_sql.EMA_MACD_TREND})
WINDOW earlier AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

STREAM_BREAKOUT_SIGNALS = f"""
WITH flagged AS (SELECT * FROM ({features_sql.CHANNEL_BREAKOUTS}) JOIN {loading_sql.BARS} USING (symbol, timestamp))
SELECT symbol, timestamp, 1 AS side, close, donchian_high AS level, strong_break_up = 1 AS strong
FROM flagged WHERE breakout_up = 1
UNION ALL
SELECT symbol, timestamp, -1, close, donchian_low, strong_break_down = 1 FROM flagged WHERE breakout_down = 1
"""

STREAM_FEATURE_TABLE = features_sql.BUILD_FEATURE_TABLE

STREAM_MATURED_LABELS = f"SELECT symbol, timestamp, known_at, future_return, label FROM ({labels_sql.LABELLED_BARS})"

STREAM_EQUITY_MONITOR = evaluation_sql.RUN_STATUS
