"""DuckDB SQL equivalents of the loading queries, except those that decode day files, which SQL cannot decompress."""

_PRICES = ("open", "high", "low", "close")
_STEP_US = "(substr(timeframe, 2)::BIGINT * 60000000)"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def with_utc_timestamp(table: str) -> str:
    """Build a subquery that converts ``timestamp`` to naive UTC, regardless of the connection's time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM {table})"


def _parse_timestamp_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(trim({expr}, ' '), '{_TIMESTAMP_PATTERN}') THEN try_cast(trim({expr}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({expr}, ' '), '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(trim({expr}) AS TIMESTAMPTZ))) END"""


BARS = with_utc_timestamp("bars")
_BROKER_BARS = f"(SELECT * REPLACE ({_parse_timestamp_sql('timestamp')} AS timestamp) FROM broker_bars)"
_TIMESTAMPED_BROKER_BARS = f"(SELECT * FROM {_BROKER_BARS} WHERE timestamp IS NOT NULL)"
_DEDUPED_BROKER_BARS = f"""(
SELECT * FROM {_TIMESTAMPED_BROKER_BARS} QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY row_id) = 1
)"""
_STORED_EXTENT = f"(SELECT symbol, count(*) AS stored, max(timestamp) AS last_timestamp FROM {BARS} GROUP BY symbol)"
_LOCAL_TIME = "timezone(timezone, timezone('UTC', timestamp))"

RESUME_POINTS = f"""
SELECT symbol, coalesce(stored, 0) AS stored_bars, last_timestamp,
       coalesce(last_timestamp::DATE + 1, make_date(start_year, 1, 1)) AS resume_day,
       year(resume_day) > coalesce(end_year, 2025) AS up_to_date
FROM instruments LEFT JOIN {_STORED_EXTENT} USING (symbol)
"""

DUE_DAY_MANIFEST = f"""
WITH due AS (
    SELECT symbol,
           unnest(generate_series(resume_day, make_date(coalesce(end_year, 2025), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM ({RESUME_POINTS}) JOIN instruments USING (symbol)
), named AS (
    SELECT *, symbol || '/' || day || '.bi5' AS local_path,
           printf('%s/%04d/%02d/%02d/BID_candles_min_1.bi5', symbol, year(day), month(day) - 1, day(day)) AS remote_key
    FROM due
)
SELECT *, local_path IN (SELECT path FROM day_files) AS landed FROM named
"""

CHOOSE_BAR_SOURCE = f"""
WITH fresh AS (
    SELECT symbol, count(*) AS offered FROM {_TIMESTAMPED_BROKER_BARS} LEFT JOIN {_STORED_EXTENT} USING (symbol)
    WHERE last_timestamp IS NULL OR timestamp >= last_timestamp GROUP BY symbol
)
SELECT symbol, coalesce(offered, 0) AS broker_rows,
       if(source = 'broker' AND broker_rows > 0, 'broker', 'archive') AS chosen,
       source = 'broker' AND chosen = 'archive' AS fell_back
FROM instruments LEFT JOIN fresh USING (symbol)
"""

EXPORT_BARS_CSV = f"""
WITH zoned AS (
    SELECT *, {_LOCAL_TIME} AS wall, (epoch_us(wall) - epoch_us(timestamp)) // 60000000 AS ahead
    FROM {BARS} JOIN instruments USING (symbol)
)
SELECT symbol, upper(timeframe) AS timeframe,
       replace(strftime(wall, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
           || printf('%s%02d:%02d', if(ahead < 0, '-', '+'), abs(ahead) // 60, abs(ahead) % 60) AS timestamp_text,
       timestamp, open, high, low, close, volume
FROM zoned
"""

_CSV_PRICES = ", ".join(
    f"try_cast(fields[list_position(header, '{price}')] AS DOUBLE) AS {price}"
    for price in _PRICES
)
_CSV_ROWS = rf"""(
WITH files AS (
    SELECT path, regexp_extract(path, '([^/]+)_([^/_]+)\.csv$', ['symbol', 'timeframe']) AS name,
           [string_split(text, ',') FOR text IN regexp_split_to_array(content, '\r?\n')] AS lines
    FROM csv_files
), numbered AS (
    SELECT path, name, lines[1] AS header, unnest(lines) AS fields, generate_subscripts(lines, 1) AS line
    FROM files
    WHERE name.symbol <> '' AND list_has_all(lines[1], ['timestamp', 'open', 'high', 'low', 'close', 'volume'])
      AND list_max([len(parts) FOR parts IN lines]) = len(lines[1])
)
SELECT path, line, name.symbol AS symbol, name.timeframe AS timeframe,
       {_parse_timestamp_sql("fields[list_position(header, 'timestamp')]")} AS timestamp, {_CSV_PRICES},
       try_cast(fields[list_position(header, 'volume')] AS BIGINT) AS volume
FROM numbered WHERE line > 1 AND timestamp IS NOT NULL
)"""

IMPORT_CSV_BARS = f"SELECT * EXCLUDE (line) FROM {_CSV_ROWS}"

AUDIT_CSV_FILES = r"""
SELECT path, CASE
           WHEN NOT regexp_matches(path, '[^/]+_[^/_]+\.csv$') THEN 'unsupported_name'
           WHEN NOT list_has_all(lines[1], ['timestamp', 'open', 'high', 'low', 'close', 'volume'])
               THEN 'missing_columns'
           WHEN list_max([len(parts) FOR parts IN lines]) > len(lines[1]) THEN 'too_many_fields'
           ELSE 'ok' END AS status,
       len([parts FOR parts IN lines[2:] IF parts <> ['']]) AS data_lines
FROM (
    SELECT path, [string_split(text, ',') FOR text IN regexp_split_to_array(content, '\r?\n')] AS lines FROM csv_files
)
"""

VALIDATE_BARS = f"""
SELECT symbol, count(row_id) AS row_count, count(row_id) - count(timestamp) AS bad_timestamps,
       count(timestamp) - count(DISTINCT timestamp) AS repeats,
       count(row_id) - count(open + high + low + close + volume) AS incomplete,
       CASE WHEN row_count = 0 THEN 'empty' WHEN bad_timestamps > 0 THEN 'null_timestamp' ELSE 'ok' END AS status
FROM instruments LEFT JOIN {_BROKER_BARS} USING (symbol) GROUP BY symbol
"""

NORMALIZE_TIMESTAMPS = f"""
SELECT row_id, symbol, timestamp, {_LOCAL_TIME} AS local_time FROM {_BROKER_BARS} LEFT JOIN instruments USING (symbol)
"""

DEDUP_BARS = f"""
SELECT symbol, timestamp, message_id, open, high, low, close, volume,
       count(*) OVER (PARTITION BY symbol, timestamp) AS copies
FROM {with_utc_timestamp("minute_bars")} WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY message_id) = 1
"""

MERGE_BAR_BATCHES = f"""
SELECT symbol, timestamp, open, high, low, close, volume, origin FROM (
    SELECT *, 'store' AS origin, 0 AS batch FROM {BARS}
    UNION ALL BY NAME
    SELECT *, 'broker' AS origin, 1 AS batch FROM {_TIMESTAMPED_BROKER_BARS} SEMI JOIN instruments USING (symbol)
    UNION ALL BY NAME
    SELECT *, 'csv' AS origin, 2 AS batch FROM {_CSV_ROWS} AS imported SEMI JOIN instruments
        ON imported.symbol = instruments.symbol AND upper(imported.timeframe) = upper(instruments.timeframe)
) QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch, row_id, path, line) = 1
"""

_ALL_TIMEFRAMES = f"""(
SELECT * FROM (
    SELECT symbol, timeframe, time_bucket(to_minutes(minutes), moment) AS timestamp,
           arg_min(open, moment) AS open, max(high) AS high, min(low) AS low, arg_max(close, moment) AS close,
           coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS candles
    FROM (
        SELECT * RENAME (timestamp AS moment), unnest(['M1', 'M5', 'M15', 'H1', 'H4', 'D1']) AS timeframe,
               unnest([1, 5, 15, 60, 240, 1440]) AS minutes
        FROM ({DEDUP_BARS})
    ) GROUP BY ALL
) WHERE open + high + low + close IS NOT NULL
)"""

RESAMPLE_OHLCV = (
    f"SELECT * EXCLUDE (timeframe) FROM {_ALL_TIMEFRAMES} WHERE timeframe = 'M5'"
)

RESAMPLE_ALL_TIMEFRAMES = f"SELECT * EXCLUDE (candles) FROM {_ALL_TIMEFRAMES}"

OFF_GRID_BARS = f"""
SELECT row_id, symbol, timestamp, timestamp - to_microseconds(offset_us) AS slot, offset_us FROM (
    SELECT *, (epoch_us(timestamp) - epoch_us(min(timestamp) OVER (PARTITION BY symbol))) % {_STEP_US} AS offset_us
    FROM {_TIMESTAMPED_BROKER_BARS} JOIN instruments USING (symbol)
) WHERE offset_us <> 0
"""


def _align_to_grid_sql(bars: str) -> str:
    return f"""(
    WITH given AS (SELECT *, true AS present FROM {bars}), slots AS (
        SELECT symbol, unnest(generate_series(min(timestamp), max(timestamp), to_microseconds({_STEP_US}))) AS timestamp
        FROM given JOIN instruments USING (symbol) GROUP BY symbol, timeframe
    )
    SELECT symbol, timestamp, open, high, low, close, if(present, volume, 0) AS volume, present IS NULL AS was_missing
    FROM slots LEFT JOIN given USING (symbol, timestamp)
    )"""


def fill_gaps_sql(
    bars: str,
    sort_order: str,
    when: str = "bool_or(was_missing) OVER (PARTITION BY symbol)",
) -> str:
    """Build a query that aligns bars to their time grid and fills null prices where ``when`` is true.

    A ``sort_order`` of ``ASC`` fills forward and ``DESC`` fills backward.
    """
    window = f"OVER (PARTITION BY symbol ORDER BY timestamp {sort_order})"
    prices = ", ".join(
        f"if({when}, last_value({name} IGNORE NULLS) {window}, {name}) AS {name}"
        for name in _PRICES
    )
    return f"SELECT * REPLACE ({prices}) FROM {_align_to_grid_sql(bars)}"


MISSING_SLOT_RUNS = f"""
SELECT origin, symbol, min(timestamp) AS first_missing, max(timestamp) AS last_missing, count(*) AS slots FROM (
    SELECT *, count(*) FILTER (NOT was_missing) OVER (PARTITION BY origin, symbol ORDER BY timestamp) AS run FROM (
        SELECT 'store' AS origin, * FROM {_align_to_grid_sql(BARS)} UNION ALL SELECT 'broker', * FROM {_align_to_grid_sql(_DEDUPED_BROKER_BARS)}
    )
) WHERE was_missing GROUP BY origin, symbol, run
"""

REGULARIZE_BARS_FORWARD = fill_gaps_sql(_DEDUPED_BROKER_BARS, "ASC")

REGULARIZE_BARS_BACKWARD = fill_gaps_sql(_DEDUPED_BROKER_BARS, "DESC")

RECONCILE_BROKER_WITH_STORE = f"""
SELECT symbol, count(held) AS matched,
       count(held) FILTER (held IS DISTINCT FROM [open, high, low, close, volume]) AS differing,
       max(abs(close - held[4])) AS max_close_gap, count(*) FILTER (timestamp > last_timestamp) AS newer,
       count(*) - matched - newer AS unmatched_older
FROM {_DEDUPED_BROKER_BARS} JOIN {_STORED_EXTENT} USING (symbol)
LEFT JOIN (SELECT symbol, timestamp, [open, high, low, close, volume] AS held FROM {BARS}) USING (symbol, timestamp)
GROUP BY symbol
"""

STORE_WITH_BROKER_ROWS = f"""
SELECT * FROM (SELECT * FROM {BARS} UNION ALL BY NAME SELECT * FROM {_TIMESTAMPED_BROKER_BARS} SEMI JOIN instruments USING (symbol))
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY row_id NULLS FIRST) = 1
"""
