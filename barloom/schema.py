"""Column groups and the declared schemas of the input tables."""

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
BAR_KEY = ("symbol", "timestamp")
BAR_COLUMNS = (*BAR_KEY, *OHLCV)
RUN_KEY = ("symbol", "model", "strategy")

OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"
SCHEMAS = {
    "instruments": (
        "symbol string, timeframe string, start_year int, end_year int, source string, price_scale int, "
        "fill_method string, timezone string, test_splits int, rolling_window int, expanding_window int"
    ),
    "bars": f"symbol string, timestamp timestamp, {OHLCV_SCHEMA}",
    "day_files": "path string, content binary, landed_at timestamp",
    "csv_files": "path string, content string",
    "minute_bars": f"message_id bigint, symbol string, timestamp timestamp, {OHLCV_SCHEMA}, received_at timestamp",
    "broker_bars": f"row_id bigint, symbol string, timestamp string, {OHLCV_SCHEMA}",
    "macro_quotes": "quote_id bigint, series string, timestamp timestamp, close double",
    "predictions": (
        "symbol string, model string, strategy string, fold int, timestamp timestamp, y_true int, y_pred int"
    ),
}
# The second batch uses the same schemas as the first.
SCHEMAS |= {f"later_{name}": SCHEMAS[name] for name in ("broker_bars", "day_files")}
