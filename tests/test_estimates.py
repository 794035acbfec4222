"""Tests that approximate queries match exact results within their documented error bounds."""

from math import ceil, floor

from barloom.operators.quality import feed_coverage
from barloom.queries import features, features_sql, labels, labels_sql, loading
from barloom.sources.tables import read_table
from tests.comparing import as_pandas, assert_same_rows, run_sql


def assert_within_rank_error(estimate, samples, quantile, error):
    ordered = sorted(samples)
    ranks = (
        floor((quantile - error) * len(ordered)),
        ceil((quantile + error) * len(ordered)) + 1,
    )
    lower_bound, upper_bound = (
        ordered[min(max(rank, 1), len(ordered)) - 1] for rank in ranks
    )
    assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12


def test_regime_thresholds(spark, awkward, data_root):
    for data_dir in (awkward, f"{data_root}/sf0.1"):
        estimates = as_pandas(
            features.approx_regime_thresholds(spark, data_dir)
        ).set_index("symbol")
        exact = (
            run_sql(features_sql.REGIME_MEASURES, data_dir)
            .to_pandas()
            .groupby("symbol")
        )
        assert estimates.measured.to_dict() == exact.size().to_dict()
        for symbol, rows in exact:
            for measure in ("vol", "trend"):
                assert_within_rank_error(
                    estimates[f"{measure}_low"][symbol], rows[measure], 0.2, 0.002
                )
                assert_within_rank_error(
                    estimates[f"{measure}_high"][symbol], rows[measure], 0.8, 0.002
                )


def test_label_thresholds(spark, awkward, data_root):
    for data_dir in (awkward, f"{data_root}/sf0.1"):
        estimates = as_pandas(
            labels.approx_label_thresholds(spark, data_dir)
        ).set_index("symbol")
        exact = (
            run_sql(labels_sql.LABELLED_BARS, data_dir)
            .to_pandas()
            .groupby("symbol")
            .future_return
        )
        assert estimates.samples.to_dict() == exact.size().to_dict()
        for symbol, returns in exact:
            assert_within_rank_error(
                estimates.threshold[symbol], returns.abs(), 1 / 3, 0.001
            )
            assert_within_rank_error(
                estimates.extreme_move[symbol], returns.abs(), 0.99, 0.001
            )


def test_feed_coverage(spark, awkward, data_root):
    sql = """
        SELECT period, count(*) AS deliveries, count(DISTINCT symbol) AS symbols,
               count(DISTINCT (symbol, timestamp)) AS candles
        FROM (
            SELECT *, strftime(timezone('UTC', timestamp), '%Y-%m') AS month,
                   unnest([month, month[:4], 'all']) AS period
            FROM minute_bars WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
        ) GROUP BY period"""
    for data_dir in (awkward, f"{data_root}/sf0.1"):
        estimates = as_pandas(loading.approx_feed_coverage(spark, data_dir))
        exact = as_pandas(run_sql(sql, data_dir))
        assert estimates[["period", "deliveries"]].equals(
            exact[["period", "deliveries"]]
        )
        for name in ("symbols", "candles"):
            assert ((estimates[name] - exact[name]).abs() <= 0.03 * exact[name]).all()


def test_redeliveries_do_not_change_the_estimates(spark, awkward):
    feed = read_table(spark, awkward, "minute_bars")
    assert_same_rows(
        feed_coverage(feed.union(feed)).drop("deliveries"),
        feed_coverage(feed).drop("deliveries"),
    )
