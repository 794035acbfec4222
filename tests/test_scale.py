"""Tests for partitioning and query plans with a heavily skewed series and broadcast joins disabled."""

import re

import pytest
from pyspark.sql.functions import expr
from barloom.functions.sql import derive
from barloom.operators.averages import with_averages
from barloom.operators.labels import targets
from barloom.operators.partitioning import join_per_series
from barloom.operators.quality import summarise_stored_bars, filter_valid_timestamps
from barloom.queries import evaluation, features
from barloom.settings import FeatureSettings
from barloom.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.market import make_df, make_instrument

ROWS = 200_000


@pytest.fixture
def one_long_series(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 16,
        }
    )
    price_exprs = [
        f"100 + sin(id) AS {name}" for name in ("open", "high", "low", "close")
    ]
    key_exprs = ["'A' AS symbol", "timestamp_seconds(60 * id) AS timestamp"]
    return spark.range(ROWS).selectExpr(*key_exprs, *price_exprs, "id AS volume")


def make_minute_instruments(bars_df):
    return make_df(
        bars_df.sparkSession, [make_instrument("A", timeframe="M1")], "instruments"
    )


def make_quotes(bars_df):
    return bars_df.selectExpr(
        "volume AS quote_id", "'dxy' AS series", "timestamp", "close"
    )


def make_full_range(bars_df):
    return make_df(
        bars_df.sparkSession,
        [("A", 0, ROWS)],
        "symbol string, start bigint, stop bigint",
    )


def test_aqe_splits_skewed_partitions_in_series_join(
    one_long_series, configure, layout, capsys
):
    layout(salts=1)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = join_per_series(one_long_series, summarise_stored_bars(one_long_series))
    max_age_df = joined_df.groupBy("symbol").agg(
        expr("max(last_timestamp - timestamp)")
    )
    max_age_df.collect()
    max_age_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_averages_are_unchanged_when_aqe_switches_to_broadcast_join(spark, configure):
    unsorted_ts = "timestamp_seconds(300 * (id * 7 % 1000)) AS timestamp"
    df = spark.range(1000, numPartitions=4).selectExpr(
        "string(id % 2) AS symbol", unsorted_ts, "9 + sin(id) AS close"
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected = with_averages(df, FeatureSettings()).toArrow()
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(with_averages(df, FeatureSettings()), expected, rtol=0, atol=0)


def test_indicator_prunes_columns_and_avoids_python_udfs(spark, awkward, capsys):
    features.rolling_return_shape(spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "symbol:string,timestamp:timestamp",
        "symbol:string,timestamp:timestamp,close:double",
    }
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_timestamp_regex_appears_once_in_plan(spark, awkward, capsys):
    filter_valid_timestamps(read_table(spark, awkward, "broker_bars")).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("query", "exchanges", "windows"),
    [
        (evaluation.fold_report, 7, 10),
        (evaluation.breakout_backtest, 7, 10),
        (
            lambda spark, tables_dir: targets(read_table(spark, tables_dir, "bars")),
            4,
            4,
        ),
    ],
    ids=["fold report", "breakout backtest", "targets"],
)
def test_self_join_does_not_duplicate_upstream_windows(
    spark, awkward, capsys, query, exchanges, windows
):
    query(spark, awkward).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") <= exchanges and plan.count("Window [") <= windows
