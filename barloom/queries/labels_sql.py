"""Label and fold queries in plain DuckDB SQL."""

from barloom.operators.labels import input_names
from barloom.queries import features_sql
from barloom.queries.features_sql import (
    SERIES_WINDOW,
    window_frame_sql,
    price_ratio_sql,
)
from barloom.queries.loading_sql import BARS


def _weight_multiplier_sql(up_flag: str, down_flag: str, factor: str) -> str:
    return f"if(({up_flag} = 1 AND future_return > 0) OR ({down_flag} = 1 AND future_return < 0), {factor}, 1)"


def _label_distribution_sql(labelled_query: str) -> str:
    return f"""
    SELECT symbol, label, samples, total,
           (whole + (2 * rest > total OR (2 * rest = total AND whole % 2 = 1))::INT) / 100 AS percent
    FROM (
        SELECT symbol, label, count(*) AS samples, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS total,
               samples * 10000 // total AS whole, samples * 10000 % total AS rest
        FROM ({labelled_query}) GROUP BY symbol, label
    )"""


def forward_returns(source: str, horizon: int = 3) -> str:
    """Build a subquery adding forward returns over ``horizon`` rows and the timestamp at which they become known."""
    forward_ratio = price_ratio_sql(f"lead(close, {horizon}) {SERIES_WINDOW}", "close")
    known_at = f"lead(timestamp, {horizon}) {SERIES_WINDOW} AS known_at"
    return f"(SELECT *, {forward_ratio} - 1 AS future_return, ln({forward_ratio}) AS future_log_return, {known_at} FROM {source})"


LABELLED_BARS = f"""
SELECT *, CASE WHEN future_return > 5e-4 THEN 1 WHEN future_return < -5e-4 THEN -1 ELSE 0 END AS label
FROM {forward_returns(BARS)} WHERE future_return IS NOT NULL
"""

FORWARD_RETURN_LABELS = f"""
SELECT symbol, timestamp, close, future_return, future_log_return, label, 1e0 AS sample_weight FROM ({LABELLED_BARS})
"""

CONTEXT_WEIGHTED_LABELS = f"""
SELECT symbol, timestamp, future_return, label, bull_fvg, bear_fvg, breakout_up, breakout_down,
       {_weight_multiplier_sql("bull_fvg", "bear_fvg", "1.4e0")} * {_weight_multiplier_sql("breakout_up", "breakout_down", "1.8e0")} AS sample_weight
FROM ({LABELLED_BARS})
JOIN ({features_sql.GAPS_AND_SWINGS}) USING (symbol, timestamp)
JOIN ({features_sql.CHANNEL_BREAKOUTS}) USING (symbol, timestamp)
"""

TREND_FILTERED_LABELS = f"""
SELECT symbol, timestamp, label, trend_strength,
       if((label = 1 AND trend_strength >= 1) OR (label = -1 AND trend_strength <= -1), label, 0) AS filtered_label
FROM ({LABELLED_BARS}) JOIN (
    SELECT symbol, timestamp, CASE WHEN row_number() {SERIES_WINDOW} > 2 THEN avg(trend_dir) {window_frame_sql(5)} END AS trend_strength
    FROM ({features_sql.EMA_MACD_TREND})
) USING (symbol, timestamp)
"""

MACRO_WEIGHTED_LABELS = f"""
SELECT symbol, timestamp, label, filtered_label, dxy_cor,
       sample_weight * if(filtered_label <> 0 AND coalesce(dxy_cor, 0) >= -0.5, 0.6e0, 1) AS sample_weight
FROM ({CONTEXT_WEIGHTED_LABELS})
JOIN ({TREND_FILTERED_LABELS}) USING (symbol, timestamp, label)
JOIN ({features_sql.MACRO_CORRELATION}) USING (symbol, timestamp)
"""

LABEL_DISTRIBUTION = _label_distribution_sql(LABELLED_BARS)

LABEL_BALANCE_GRID = " UNION ALL ".join(f"""
    SELECT symbol, {horizon} AS horizon, {threshold} AS threshold, count(*) FILTER (future_return > {threshold}) AS up,
           count(*) FILTER (abs(future_return) <= {threshold}) AS neutral,
           count(*) FILTER (future_return < -{threshold}) AS down, avg(abs(future_return)) AS mean_abs_return
    FROM {forward_returns(BARS, horizon)} WHERE future_return IS NOT NULL GROUP BY symbol
    """ for horizon in (1, 3, 6, 12, 24) for threshold in ("0e0", "5e-4"))

BUILD_LABELLED_TABLE = f"""
SELECT * EXCLUDE (known_at), sign(future_return)::INT AS label,
       {_weight_multiplier_sql("features[204]", "features[205]", "1.4e0")} * {_weight_multiplier_sql("features[212]", "features[213]", "1.8e0")}
           AS sample_weight,
       row_number() {SERIES_WINDOW} - 1 AS row_idx
FROM {forward_returns(f"({features_sql.BUILD_FEATURE_TABLE})")} WHERE known_at IS NOT NULL
"""

TRAINING_LABEL_DISTRIBUTION = _label_distribution_sql(BUILD_LABELLED_TABLE)

DESIGN_MATRIX = f"""
SELECT symbol, timestamp, row_idx, [open, high, low, close, volume] || features AS features, label, sample_weight
FROM ({BUILD_LABELLED_TABLE})
"""

_FOLD_CTES = f"""
WITH design AS MATERIALIZED ({DESIGN_MATRIX}), plans AS (
    SELECT symbol, n, test_splits, unnest(['rolling', 'expanding']) AS strategy,
           unnest([rolling_window, expanding_window]) AS width
    FROM (SELECT symbol, count(*) AS n FROM design GROUP BY symbol) JOIN instruments USING (symbol)
    WHERE test_splits > 0
), folds AS (
    SELECT symbol, strategy, fold::INT AS fold, width + (fold - 1) * step AS test_start,
           if(strategy = 'rolling', test_start - width, 0) AS train_start, least(test_start + step, n) AS test_end
    FROM (
        SELECT *, greatest(1, (n - width) // test_splits) AS step, unnest(range(1, test_splits + 1)) AS fold FROM plans
    )
    WHERE test_start < n
), members AS NOT MATERIALIZED (
    SELECT *, row_idx < test_start AS trains FROM folds JOIN design USING (symbol)
    WHERE row_idx >= train_start AND row_idx < test_end
)
"""

WALK_FORWARD_SPLITS = f"""{_FOLD_CTES}
SELECT symbol, strategy, fold, train_start, test_start, test_end,
       min(timestamp) AS first_test, max(timestamp) AS last_test
FROM members WHERE NOT trains GROUP BY ALL
"""

PURGED_FOLD_ROWS = f"""{_FOLD_CTES}
SELECT symbol, strategy, fold, row_idx, timestamp, label,
       CASE WHEN NOT trains THEN 'test' WHEN row_idx >= test_start - 3 THEN 'purged' ELSE 'train' END AS role
FROM members
"""

TUNING_HOLDOUT = f"""{_FOLD_CTES}
SELECT symbol, strategy, if(row_idx < test_start * 4 // 5, 'fit', 'validate') AS role, count(*) AS samples,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) FILTER (label = 1) AS up, count(*) FILTER (label = 0) AS neutral, count(*) FILTER (label = -1) AS down
FROM members WHERE fold = 1 AND trains GROUP BY ALL
"""

FOLD_TRAINING_WEIGHTS = f"""{_FOLD_CTES}
SELECT symbol, strategy, fold, row_idx, label, sample_weight,
       count(*) OVER whole / (count(DISTINCT label) OVER whole * count(*) OVER class) AS class_weight,
       sample_weight * class_weight AS weight
FROM members WHERE trains
WINDOW whole AS (PARTITION BY symbol, strategy, fold), class AS (PARTITION BY symbol, strategy, fold, label)
"""

FOLD_FEATURE_SCALING = f"""{_FOLD_CTES}
SELECT symbol, strategy, fold, feature, favg(value) FILTER (trains) AS center,
       if(min(value) FILTER (trains) = max(value) FILTER (trains), 1, stddev_pop(value) FILTER (trains)) AS scale,
       (favg(value) FILTER (NOT trains) - center) / scale AS test_mean
FROM (SELECT symbol, strategy, fold, trains, unnest(features) AS value, unnest({input_names()}) AS feature FROM members)
GROUP BY symbol, strategy, fold, feature
"""

POOLED_FOLDS = f"""
WITH labelled AS MATERIALIZED (
    SELECT symbol, timestamp, known_at, sign(future_return)::INT AS y_true,
           (6 * (dense_rank() OVER (ORDER BY timestamp) - 1) // count(DISTINCT timestamp) OVER ())::INT AS fold
    FROM {forward_returns(f"({features_sql.BUILD_FEATURE_TABLE})")} WHERE known_at IS NOT NULL
), sizes AS (
    SELECT fold, (SELECT count(*) FROM labelled WHERE known_at < begins) AS train_rows
    FROM (SELECT fold, min(timestamp) AS begins FROM labelled GROUP BY fold)
)
SELECT symbol, timestamp, fold, train_rows, y_true FROM labelled JOIN sizes USING (fold) WHERE train_rows > 0
"""
