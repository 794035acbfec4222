"""Evaluation queries in plain DuckDB SQL, using one window per equity curve and a cumulative product for equity."""

from barloom.queries import features_sql
from barloom.queries.labels_sql import forward_returns
from barloom.queries.loading_sql import BARS, with_utc_timestamp

_RUN_KEY = "symbol, model, strategy"
_RUN_WINDOW = f"OVER (PARTITION BY {_RUN_KEY} ORDER BY timestamp)"
_SHARPE = "if(min(net_return) = max(net_return), 0, avg(net_return) / stddev_pop(net_return) * sqrt(252 * 288))"
_WINRATE = "avg((net_return > 0)::INT)"
_ACCURACY = "avg((y_true = y_pred)::INT)"
_CURVE_COLUMNS = (
    f"{_RUN_KEY}, timestamp, fold, position, future_return, net_return, equity"
)


def _with_returns(positions: str) -> str:
    return f"""(
    SELECT * REPLACE (coalesce(future_return, 0) AS future_return) FROM ({positions})
    LEFT JOIN (SELECT symbol, timestamp, future_return FROM {forward_returns(BARS)}) USING (symbol, timestamp)
    )"""


def _equity_curves_sql(positions: str, partition_keys: str, cost: str = "2e-4") -> str:
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY timestamp)"
    return f"""(
    SELECT *, equity / nullif(max(equity) {window}, 0) - 1 AS drawdown FROM (
        SELECT *, product(1 + net_return) {window} AS equity FROM (
            SELECT *, abs(position - lag(position, 1, 0) {window}) AS traded,
                   position * future_return - {cost} * traded + 0e0 AS net_return
            FROM {positions}
        )
    ))"""


def _with_streak_ids(source: str, expression: str) -> str:
    return f"""(
    SELECT *, sum(changes::INT) {_RUN_WINDOW} AS spell FROM (
        SELECT *, ({expression}) IS DISTINCT FROM lag({expression}) {_RUN_WINDOW} AS changes,
               lead(timestamp) {_RUN_WINDOW} AS next_timestamp
        FROM {source}
    ))"""


_POSITIONS = _with_returns(
    f"SELECT *, y_pred AS position FROM {with_utc_timestamp('predictions')}"
)
_FOLD_CURVES = _equity_curves_sql(_POSITIONS, f"{_RUN_KEY}, fold")
_STITCHED_CURVES = _equity_curves_sql(_POSITIONS, _RUN_KEY)

FOLD_EQUITY_CURVES = f"SELECT {_CURVE_COLUMNS}, drawdown FROM {_FOLD_CURVES}"

STITCHED_EQUITY_CURVES = f"SELECT {_CURVE_COLUMNS}, drawdown FROM {_STITCHED_CURVES}"

FOLD_CLASS_SCORES = f"""
SELECT {_RUN_KEY}, fold, label, count(*) FILTER (y_true = label) AS actual, count(*) FILTER (y_pred = label) AS predicted,
       count(*) FILTER (y_true = y_pred) AS hits, if(predicted = 0, 0, hits / predicted) AS precision,
       if(actual = 0, 0, hits / actual) AS recall, 2 * hits / (actual + predicted) AS f1
FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS label FROM predictions) GROUP BY {_RUN_KEY}, fold, label
"""

_MACRO_SCORES = f"""(
SELECT {_RUN_KEY}, fold, avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro
FROM ({FOLD_CLASS_SCORES}) GROUP BY ALL
)"""

FOLD_REPORT = f"""
SELECT {_RUN_KEY}, fold, count(*) AS samples, {_ACCURACY} AS accuracy, precision_macro, recall_macro, f1_macro,
       {_SHARPE} AS sharpe, coalesce(min(drawdown), 0) AS max_drawdown, {_WINRATE} AS winrate
FROM {_FOLD_CURVES} JOIN {_MACRO_SCORES} USING ({_RUN_KEY}, fold) GROUP BY ALL
"""

EVALUATE_PREDICTIONS = f"""
SELECT {_RUN_KEY}, count(*)::INT AS folds, avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
       avg(precision_macro) AS precision_mean, stddev_samp(precision_macro) AS precision_std,
       avg(recall_macro) AS recall_mean, stddev_samp(recall_macro) AS recall_std,
       avg(f1_macro) AS f1_mean, stddev_samp(f1_macro) AS f1_std,
       avg(sharpe) AS sharpe_mean, stddev_samp(sharpe) AS sharpe_std,
       avg(max_drawdown) AS max_drawdown_mean, avg(winrate) AS winrate_mean, coalesce(f1_std, 0) AS stability_score
FROM ({FOLD_REPORT}) GROUP BY {_RUN_KEY}
"""

TOP_FOLDS = f"""
SELECT {_RUN_KEY}, (row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY round(f1_macro, 12) DESC, fold))::INT AS place,
       fold, f1_macro
FROM {_MACRO_SCORES} QUALIFY place <= 2
"""

TOP_FOLDS_CURVE = f"""
SELECT {_CURVE_COLUMNS} FROM {_equity_curves_sql(f"{_POSITIONS} SEMI JOIN ({TOP_FOLDS}) USING ({_RUN_KEY}, fold)", _RUN_KEY)}
"""

MODEL_LEADERBOARD = f"""
SELECT {_RUN_KEY}, (count(*) OVER (PARTITION BY symbol))::INT AS candidates, f1_mean,
       f1_mean - lead(f1_mean) OVER ranking AS f1_lead, stability_score, sharpe_mean, max_drawdown_mean
FROM ({EVALUATE_PREDICTIONS})
WINDOW ranking AS (PARTITION BY symbol ORDER BY round(f1_mean, 12) DESC, model, strategy)
QUALIFY row_number() OVER ranking = 1
"""

_BREAKOUT_POSITIONS = f"SELECT *, breakout_up - breakout_down AS position FROM ({features_sql.CHANNEL_BREAKOUTS})"

BREAKOUT_BACKTEST = f"""
SELECT symbol, count(*) AS bar_count, sum(traded)::BIGINT AS turnover, {_SHARPE} AS sharpe,
       min(drawdown) AS max_drawdown, {_WINRATE} AS winrate
FROM {_equity_curves_sql(_with_returns(_BREAKOUT_POSITIONS), "symbol")} GROUP BY symbol
"""

_RULE_POSITIONS = f"""
SELECT symbol, timestamp, unnest(['trend', 'gap', 'strong_breakout']) AS rule,
       unnest([trend_dir, bull_fvg - bear_fvg, strong_break_up - strong_break_down]) AS position
FROM ({features_sql.EMA_MACD_TREND})
JOIN ({features_sql.GAPS_AND_SWINGS}) USING (symbol, timestamp)
JOIN ({features_sql.CHANNEL_BREAKOUTS}) USING (symbol, timestamp)
"""

RULE_STRATEGY_BACKTESTS = f"""
SELECT symbol, rule, year(timestamp)::INT AS year, count(*) AS bar_count, count(*) FILTER (position <> 0) AS active,
       sum(traded)::BIGINT AS turnover, sum(net_return) AS net_sum, {_SHARPE} AS sharpe, {_WINRATE} AS winrate
FROM {_equity_curves_sql(_with_returns(_RULE_POSITIONS), "symbol, rule")} GROUP BY ALL
"""

_POSITIONS_BY_COST = (
    f"(SELECT *, unnest([0, 1, 2, 5, 10]) AS cost_bps FROM {_POSITIONS})"
)

COST_SENSITIVITY = f"""
SELECT {_RUN_KEY}, cost_bps, sum(traded)::BIGINT AS turnover, sum(net_return) AS net_sum, {_SHARPE} AS sharpe,
       arg_max(equity, timestamp) AS final_equity, coalesce(min(drawdown), 0) AS max_drawdown
FROM {_equity_curves_sql(_POSITIONS_BY_COST, f"{_RUN_KEY}, cost_bps", "cost_bps / 10000")} GROUP BY ALL
"""

_VOTES = f"""
SELECT symbol, strategy, timestamp, count(DISTINCT y_pred) = 1 AS agreed,
       sign(count(*) FILTER (y_pred = 1) - count(*) FILTER (y_pred = -1))::INT AS position
FROM {with_utc_timestamp("predictions")} GROUP BY ALL
"""

MODEL_VOTE_BACKTEST = f"""
SELECT symbol, strategy, count(*) AS samples, avg(agreed::INT) AS unanimous, sum(traded)::BIGINT AS turnover,
       sum(net_return) AS net_sum, {_SHARPE} AS sharpe, coalesce(min(drawdown), 0) AS max_drawdown,
       {_WINRATE} AS winrate
FROM {_equity_curves_sql(_with_returns(_VOTES), "symbol, strategy")} GROUP BY ALL
"""

YEARLY_MODEL_RETURNS = f"""
SELECT {_RUN_KEY}, year(timestamp)::INT AS year, count(*) AS samples, {_WINRATE} AS winrate,
       product(1 + net_return) - 1 AS annual_return, {_SHARPE} AS sharpe, coalesce(min(drawdown), 0) AS max_drawdown
FROM {_STITCHED_CURVES} GROUP BY ALL
"""

RETURNS_BY_SESSION_AND_REGIME = f"""
SELECT model, strategy, session, vol_regime, count(*) AS samples, {_ACCURACY} AS accuracy, {_WINRATE} AS winrate,
       avg(net_return) AS net_mean
FROM {_STITCHED_CURVES} JOIN ({features_sql.MARKET_REGIMES}) USING (symbol, timestamp)
JOIN (VALUES ('asia', 0, 6), ('europe', 7, 14), ('us', 13, 20), ('none', 21, 23)) AS hours(session, opens, closes)
    ON hour(timestamp) BETWEEN opens AND closes
GROUP BY ALL
"""

DRAWDOWN_EPISODES = f"""
SELECT {_RUN_KEY}, min(timestamp) AS started, min(timestamp) FILTER (drawdown - lowest <= 1e-10) AS trough,
       last(next_timestamp ORDER BY timestamp) AS recovered, count(*) AS samples, min(drawdown) AS depth
FROM (
    SELECT *, min(drawdown) OVER (PARTITION BY {_RUN_KEY}, spell) AS lowest
    FROM {_with_streak_ids(_STITCHED_CURVES, "drawdown < -1e-10")} WHERE drawdown < -1e-10
) GROUP BY {_RUN_KEY}, spell
"""

TRADE_LIST = f"""
SELECT {_RUN_KEY}, min(timestamp) AS entered, max(timestamp) AS last_held, position AS side, count(*) AS samples,
       sum(position * future_return) AS gross_return,
       gross_return - if(bool_or(next_timestamp IS NULL), 2e-4, 4e-4) AS net_return,
       bool_or(next_timestamp IS NULL) AS still_open
FROM {_with_streak_ids(_POSITIONS, "position")} WHERE position <> 0 GROUP BY {_RUN_KEY}, spell, position
"""

RUN_STATUS = f"""
SELECT {_RUN_KEY}, count(*) AS samples, {_ACCURACY} AS accuracy, max(timestamp) AS last_timestamp,
       arg_max(position, timestamp) AS position, arg_max(equity, timestamp) AS equity,
       last(drawdown ORDER BY timestamp) AS drawdown, coalesce(min(drawdown), 0) AS max_drawdown
FROM {_STITCHED_CURVES} GROUP BY {_RUN_KEY}
"""

PORTFOLIO_DAILY_RETURNS = f"""
SELECT *, equity / nullif(max(equity) OVER (PARTITION BY model, strategy ORDER BY day), 0) - 1 AS drawdown FROM (
    SELECT model, strategy, day, count(*) AS symbols, avg(own_return) AS daily_return,
           product(1 + avg(own_return)) OVER (PARTITION BY model, strategy ORDER BY day) AS equity
    FROM (
        SELECT {_RUN_KEY}, timestamp::DATE AS day, product(1 + net_return) - 1 AS own_return FROM {_STITCHED_CURVES} GROUP BY ALL
    )
    GROUP BY model, strategy, day
)"""
