"""Bar ingestion queries: decoding, validation, merging, resampling and regularization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import grid, quality, resample, resume
from barloom.operators.dedup import deduplicate_feed, first_per_key
from barloom.plans import loading
from barloom.schema import BAR_COLUMNS, BAR_KEY, OHLCV
from barloom.settings import LoadSettings
from barloom.sources import csv_files, day_files
from barloom.sources.day_cache import DayCache
from barloom.sources.scratch import materialize, new_scratch_path
from barloom.sources.tables import (
    read_bars_if_exists,
    read_table,
    read_tables,
    table_path,
)

# The input tables are a 2025 snapshot, so instruments without an end year are loaded through 2025.
SETTINGS = LoadSettings(current_year=2025)


def backfill_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, building a regularized, gap-filled bar store from the day files only."""
    instruments, files = read_tables(spark, data_dir, "instruments", "day_files")
    return loading.backfill_store(
        instruments, files, new_scratch_path(spark, "backfill"), SETTINGS
    )


def refresh_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load, extending each stored series from the broker or archive and regularizing it."""
    inputs = read_tables(spark, data_dir, "instruments", "broker_bars", "day_files")
    stored_bars = read_bars_if_exists(spark, table_path(data_dir, "bars"))
    return loading.refresh_store(
        *inputs, new_scratch_path(spark, "refresh"), SETTINGS, stored_bars
    )


def refresh_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store with two successive batches and return the bars inserted or updated by the second."""
    instruments, broker_bars, files = read_tables(
        spark, data_dir, "instruments", "broker_bars", "day_files"
    )
    later_bars, later_files = read_tables(
        spark, data_dir, "later_broker_bars", "later_day_files"
    )
    output_dir = new_scratch_path(spark, "refresh")
    stored_bars = read_bars_if_exists(spark, table_path(data_dir, "bars"))
    loading.refresh_store(
        instruments, broker_bars, files, output_dir, SETTINGS, stored_bars
    )
    second_refresh = loading.refresh(
        instruments,
        later_bars,
        loading.landed_so_far(files, later_files),
        output_dir,
        SETTINGS,
    )
    return second_refresh.changes.filter("change <> 'dropped'").select(
        *BAR_COLUMNS, "change"
    )


def build_day_bar_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day cache reused across loads and return its bars at each instrument's timeframe."""
    cache = DayCache(spark, new_scratch_path(spark, "cache"))
    cache.add(_list_day_files(spark, data_dir))
    return cache.bars().drop("timeframe")


def decode_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record in the valid day files into a minute candle."""
    return day_files.decode(_list_day_files(spark, data_dir)).drop("timeframe")


def audit_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed day files are valid and why the others are rejected."""
    return day_files.audit(*read_tables(spark, data_dir, "day_files", "instruments"))


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date from which each instrument's next load resumes."""
    return _load_resume_points(spark, data_dir).select(
        "symbol", "stored_bars", "last_timestamp", "resume_day", "up_to_date"
    )


def due_day_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day file still to be loaded, with its remote key and whether it has landed."""
    quality.require_valid_instruments(read_table(spark, data_dir, "instruments"))
    return resume.due_days(
        _load_resume_points(spark, data_dir), read_table(spark, data_dir, "day_files")
    )


def choose_bar_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, broker or archive, that each instrument's refresh would use."""
    points = _load_resume_points(spark, data_dir)
    broker_bars = read_table(spark, data_dir, "broker_bars")
    sources = resume.choose_sources(
        points, resume.fresh_broker_rows(points, broker_bars)
    )
    return sources.select("symbol", "broker_rows", "chosen", "fell_back")


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV in each instrument's time zone and read the result back."""
    return csv_files.export_bars(
        *read_tables(spark, data_dir, "bars", "instruments"),
        new_scratch_path(spark, "export"),
    )


def import_csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import bars from the valid CSV files and log the rejected files."""
    return csv_files.import_and_warn(read_table(spark, data_dir, "csv_files")).drop(
        "line"
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV files can be imported and why the others are rejected."""
    return csv_files.audit(read_table(spark, data_dir, "csv_files"))


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each instrument's broker rows by type."""
    # Read without the declared schema, which would fill missing columns with nulls and hide them from validation.
    raw_bars = spark.read.parquet(table_path(data_dir, "broker_bars"))
    return quality.validate_bars(raw_bars, read_table(spark, data_dir, "instruments"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker row's timestamp in UTC and in its instrument's local time."""
    raw_bars, instruments = read_tables(spark, data_dir, "broker_bars", "instruments")
    localized_bars = quality.with_local_time(
        quality.parse_timestamps(raw_bars), instruments, spread="row_id"
    )
    return localized_bars.select("row_id", *BAR_KEY, "local_time")


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate minute candles, keeping the first message per key and counting its occurrences."""
    return _load_deduplicated_candles(spark, data_dir).select(
        *BAR_KEY, "message_id", *OHLCV, "copies"
    )


def merge_bar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert broker rows and CSV imports into the store and return all rows with their origin."""
    inputs = read_tables(
        spark, data_dir, "bars", "broker_bars", "csv_files", "instruments"
    )
    return loading.merge_deliveries(*inputs, new_scratch_path(spark, "merged"))


def resample_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the minute feed to five-minute bars."""
    return resample.resample(_load_deduplicated_candles(spark, data_dir), "M5")


def resample_all_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the minute feed to the six standard timeframes and publish the result."""
    return loading.publish_timeframes(
        read_table(spark, data_dir, "minute_bars"),
        new_scratch_path(spark, "timeframes"),
    )


def off_grid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker rows that are not aligned to their series' time grid."""
    raw_bars, instruments = read_tables(spark, data_dir, "broker_bars", "instruments")
    misaligned_bars = grid.off_grid(
        quality.filter_valid_timestamps(raw_bars), instruments, spread="row_id"
    )
    return misaligned_bars.select("row_id", *BAR_KEY, "slot", "offset_us")


def missing_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps (runs of consecutive missing slots) in the stored and broker series."""
    bars, raw_bars, instruments = read_tables(
        spark, data_dir, "bars", "broker_bars", "instruments"
    )
    store_gaps = grid.missing_runs(bars, instruments)
    broker_gaps = grid.missing_runs(
        quality.filter_valid_timestamps(raw_bars), instruments, spread="row_id"
    )
    return store_gaps.selectExpr("'store' AS origin", "*").unionByName(
        broker_gaps.selectExpr("'broker' AS origin", "*")
    )


def regularize_bars_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align broker rows to a regular time grid and forward-fill prices across gaps."""
    return _regularize_broker_bars(spark, data_dir, "ffill")


def regularize_bars_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align broker rows to a regular time grid and backward-fill prices across gaps."""
    return _regularize_broker_bars(spark, data_dir, "bfill")


def reconcile_broker_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile broker bars against the store, counting matched, differing and new bars."""
    return quality.reconcile(*read_tables(spark, data_dir, "broker_bars", "bars"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and candle counts in the minute feed per month, per year and overall."""
    return quality.feed_coverage(read_table(spark, data_dir, "minute_bars"))


def _load_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    instruments, bars = read_tables(spark, data_dir, "instruments", "bars")
    return resume.resume_points(
        instruments, quality.summarise_stored_bars(bars), SETTINGS
    )


def _list_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_files.listed_files(
        *read_tables(spark, data_dir, "day_files", "instruments")
    )


def _load_deduplicated_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_feed(read_table(spark, data_dir, "minute_bars"))


def _regularize_broker_bars(
    spark: SparkSession, data_dir: str, fill_method: str
) -> DataFrame:
    raw_bars, instruments = read_tables(spark, data_dir, "broker_bars", "instruments")
    # Regularization scans its input several times, so materialize it to avoid repeating the parsing and shuffle.
    bars = materialize(
        first_per_key(
            quality.filter_valid_timestamps(raw_bars), BAR_KEY, ["row_id"]
        ).drop("row_id"),
        "broker-bars",
    )
    return grid.regularize(bars, instruments, fill_method).select(
        *BAR_COLUMNS, "was_missing"
    )
