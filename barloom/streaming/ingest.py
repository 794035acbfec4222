"""Streaming jobs that keep bar tables up to date. None uses a watermark, so rows are never dropped for being late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import clock
from barloom.functions.sql import derive
from barloom.operators import incremental
from barloom.operators.dedup import deduplicate_feed, first_per_key, filter_new_bars
from barloom.operators.grid import regularize
from barloom.operators.partitioning import join_per_series
from barloom.operators.resample import bar_start, resample
from barloom.plans.growing import GrowingTable
from barloom.schema import BAR_COLUMNS, BAR_KEY, OHLCV, OHLCV_SCHEMA, SCHEMAS
from barloom.settings import DayFormat
from barloom.sources.day_files import day_bars, listed_files
from barloom.sources.scratch import cached
from barloom.sources.store import Table
from barloom.streaming.job import LiveJob


def ingest_day_files(
    instruments: DataFrame, output_dir: str, day_format: DayFormat = DayFormat()
) -> LiveJob:
    """Decode incoming day files and upsert them into ``bars``. On a key conflict, keep the bar from the earlier day."""
    schema = f"symbol string, timestamp timestamp, day date, {OHLCV_SCHEMA}"
    bars = Table(
        instruments.sparkSession,
        f"{output_dir}/bars",
        schema,
        BAR_KEY,
        dated_by="timestamp",
    )

    def process_batch(files: DataFrame, version: int) -> None:
        decoded = day_bars(listed_files(files, instruments), day_format).select(
            *BAR_KEY, "day", *OHLCV
        )
        with cached(first_per_key(decoded, BAR_KEY, ["day"])) as incoming:
            existing = bars.around(incoming, before=version).selectExpr(
                *BAR_KEY, "day AS _held_day"
            )
            upserts = incoming.join(existing, list(BAR_KEY), "left").filter(
                "_held_day IS NULL OR day < _held_day"
            )
            bars.append(upserts.drop("_held_day"), version)

    return LiveJob(output_dir, process_batch, bars.read, [bars])


def resample_feed(
    spark: SparkSession, output_dir: str, timeframe: str = "M5"
) -> LiveJob:
    """Aggregate a minute feed, delivered in ``message_id`` order, into the ``bars`` table.

    The first delivery of each candle is stored in ``candles``, to deduplicate redeliveries and to recompute a bar
    when one of its candles arrives late.
    """
    candles = Table(
        spark,
        f"{output_dir}/candles",
        f"{SCHEMAS['bars']}, bar timestamp",
        dated_by="bar",
    )
    bars = Table(spark, f"{output_dir}/bars", SCHEMAS["bars"], keys=BAR_KEY)
    start_expr = f"{bar_start(timeframe)} AS bar"

    def process_batch(feed: DataFrame, version: int) -> None:
        existing = candles.around(feed.selectExpr("symbol", start_expr), before=version)
        candles.append(
            filter_new_bars(
                deduplicate_feed(feed).selectExpr(*BAR_COLUMNS, start_expr), existing
            ),
            version,
        )
        inserted = candles.added_in(version)
        affected = join_per_series(
            existing,
            inserted.select("symbol", "bar").distinct(),
            "left_semi",
            ["symbol", "bar"],
        )
        bars.append(
            resample(inserted.unionByName(affected), timeframe).select(*BAR_COLUMNS),
            version,
        )

    return LiveJob(output_dir, process_batch, bars.read, [candles, bars])


def merge_broker_feed(
    bars: DataFrame, instruments: DataFrame, output_dir: str
) -> LiveJob:
    """Insert raw broker rows, delivered in ``row_id`` order, into a ``bars`` table seeded from the given ``bars``.

    Rows whose symbol and timestamp already exist are ignored. Invalid rows go to ``quarantine`` with a ``reason``.
    """
    target = Table(
        bars.sparkSession,
        f"{output_dir}/bars",
        f"{SCHEMAS['bars']}, row_id bigint",
        dated_by="timestamp",
    )
    quarantine = Table(
        bars.sparkSession,
        f"{output_dir}/quarantine",
        f"{SCHEMAS['broker_bars']}, reason string",
    )
    if not target.exists():
        target.append(bars.selectExpr(*BAR_COLUMNS, "CAST(NULL AS BIGINT) AS row_id"))

    def process_batch(batch: DataFrame, version: int) -> None:
        joined = join_per_series(
            batch,
            instruments.selectExpr("symbol", "true AS _listed"),
            "left",
            spread="row_id",
        )
        parsed = derive(joined, _instant=clock.parse_iso_timestamp("timestamp"))
        reason_expr = "CASE WHEN _instant IS NULL THEN 'bad_timestamp' WHEN _listed IS NULL THEN 'unknown_symbol' END"
        with cached(derive(parsed, reason=reason_expr)) as validated:
            quarantine.append(
                validated.filter("reason IS NOT NULL").select(*batch.columns, "reason"),
                version,
            )
            valid_rows = derive(
                validated.filter("reason IS NULL"), timestamp="_instant"
            ).select(*BAR_COLUMNS, "row_id")
            deduplicated = first_per_key(valid_rows, BAR_KEY, ["row_id"])
            target.append(
                filter_new_bars(
                    deduplicated, target.around(valid_rows, before=version)
                ),
                version,
            )

    return LiveJob(output_dir, process_batch, target.read, [target, quarantine])


def fill_gaps(instruments: DataFrame, output_dir: str) -> LiveJob:
    """Append incoming bars to the regularized ``bars`` table, forward-filling any missing time slots."""
    spark = instruments.sparkSession
    schema = f"{SCHEMAS['bars']}, was_missing boolean"

    def merge_and_fill(tails: DataFrame, incoming: DataFrame) -> DataFrame:
        # The last emitted row of each series anchors its time grid and supplies the prices to forward-fill.
        bars = tails.drop("was_missing").unionByName(incoming)
        filled = regularize(bars, instruments, "ffill", fill_without_gaps=True)
        return incremental.continued(
            tails, incremental.unseen(filled.select(*tails.columns), tails)
        )

    table = GrowingTable(
        Table(spark, f"{output_dir}/bars", schema),
        emit=lambda history: history.filter("is_new").drop("is_new"),
        keep=incremental.newest,
        join=merge_and_fill,
        tail_schema=schema,
    )
    return LiveJob.growing(output_dir, table)
