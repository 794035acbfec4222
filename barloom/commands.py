"""CLI commands. Each public method of ``Jobs`` and ``LiveJobs`` is a command, and its docstring is the help text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.evaluation import bar_returns
from barloom.operators.labels import targets
from barloom.plans import daily, evaluation, feature_tables, loading, research, training
from barloom.schema import BAR_COLUMNS, BAR_KEY, SCHEMAS
from barloom.settings import ResearchSettings
from barloom.sources import csv_files, day_files
from barloom.sources.bar_store import BarStore, of_instruments
from barloom.sources.publishing import is_published, publish_csv
from barloom.sources.tables import (
    read_bars_if_exists,
    read_folder,
    read_folder_with_empty_files,
    read_table,
    table_path,
)
from barloom.streaming import ingest, monitor, signals
from barloom.streaming.job import LiveJob


@dataclass(frozen=True)
class _StudyTables:
    """Base class for reading input tables from ``data`` and the results of earlier jobs from ``output``."""

    spark: SparkSession
    data: str
    output: str
    settings: ResearchSettings

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data, name)

    def _bars(self) -> DataFrame:
        """Read bars from the store in the output folder, falling back to the input table if there is no store."""
        store = BarStore(self.spark, self.output)
        if not store.exists:
            return self._table("bars")
        return of_instruments(store.read(), self._table("instruments")).select(
            *BAR_COLUMNS
        )


@dataclass(frozen=True)
class Jobs(_StudyTables):
    """Batch jobs. Each writes its results and returns the main one.

    When set, ``day_folder`` and ``csv_folder`` are read instead of the ``day_files`` and ``csv_files`` tables.
    """

    day_folder: str | None = None
    csv_folder: str | None = None

    def backfill(self) -> DataFrame:
        """Build the bar store from day files."""
        return loading.backfill_store(
            self._table("instruments"),
            self._day_files(),
            self.output,
            self.settings.load,
        )

    def refresh(self) -> DataFrame:
        """Extend the bar store from the broker or the archive."""
        return loading.refresh_store(
            *self._feeds(), self.output, self.settings.load, self._initial_bars()
        )

    def audit(self) -> DataFrame:
        """Report which day files are valid and why the others must be fetched again."""
        files = (
            read_folder_with_empty_files(self.spark, self.day_folder)
            if self.day_folder
            else self._day_files()
        )
        return publish_csv(
            day_files.audit(files, self._table("instruments")),
            f"{self.output}/day_file_audit",
        )

    def merge(self) -> DataFrame:
        """Insert broker rows and CSV files into a copy of the bars."""
        files = (
            read_folder(self.spark, self.csv_folder)
            if self.csv_folder
            else self._table("csv_files")
        )
        batches = self._bars(), self._table("broker_bars"), files
        return loading.merge_deliveries(
            *batches, self._table("instruments"), f"{self.output}/merged"
        )

    def resample(self) -> DataFrame:
        """Resample the minute feed to the standard timeframes and publish the results."""
        return loading.publish_timeframes(
            self._table("minute_bars"), f"{self.output}/timeframes"
        )

    def export(self) -> DataFrame:
        """Write the bars as CSV in each instrument's time zone."""
        return csv_files.export_bars(
            self._bars(), self._table("instruments"), f"{self.output}/export"
        )

    def features(self) -> DataFrame:
        """Update the daily feature and labelled tables with new and revised bars."""
        tables = daily.DerivedTables(self.spark, self.output, self.settings)
        store = BarStore(self.spark, self.output)
        if store.exists:
            return tables.follow_store(store, self._table("instruments")).features
        return tables.follow_bars(self._table("bars")).features

    def daily(self) -> DataFrame:
        """Refresh the bar store, then update the daily feature and labelled tables."""
        return daily.daily_update(
            *self._feeds(), self.output, self.settings, self._initial_bars()
        ).labelled

    def label(self) -> DataFrame:
        """Build the labelled table."""
        settings = self.settings
        return feature_tables.build_labelled(
            self._bars(), self.output, settings.features, settings.labels
        )

    def train(self) -> DataFrame:
        """Tune, fit and test the models using walk-forward validation."""
        data = training.prepare_from_bars(
            self._bars(), self._table("instruments"), self.settings
        )
        return training.train(data, self.output, self.settings.training).predictions

    def evaluate(self) -> DataFrame:
        """Evaluate predictions net of costs, using the training output if present, otherwise the input table."""
        settings = self.settings
        predictions_path = f"{self.output}/predictions"
        if is_published(self.spark, predictions_path):
            outcomes = targets(self._bars(), settings.features, settings.labels)
            predictions = self.spark.read.parquet(predictions_path)
            returns = outcomes.select(*BAR_KEY, "future_return")
        else:
            predictions = self._table("predictions")
            returns = bar_returns(self._bars(), settings.labels.horizon)
        return evaluation.evaluate(
            predictions, returns, self.output, settings.evaluation
        ).summary

    def research(self) -> DataFrame:
        """Refresh, label, train and evaluate in one run."""
        return research.run_research(
            *self._feeds(), self.output, self.settings, self._initial_bars()
        )

    def _day_files(self) -> DataFrame:
        return (
            read_folder(self.spark, self.day_folder)
            if self.day_folder
            else self._table("day_files")
        )

    def _feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self._table("instruments"), self._table("broker_bars"), self._day_files()

    def _initial_bars(self) -> DataFrame | None:
        if BarStore(self.spark, self.output).exists:
            return None
        return read_bars_if_exists(self.spark, table_path(self.data, "bars"))


@dataclass(frozen=True)
class LiveJobs(_StudyTables):
    """Streaming jobs. Each method returns a job that writes to ``folder`` and its input stream from ``source``."""

    source: str
    folder: str

    def decode(self) -> tuple[LiveJob, DataFrame]:
        """Decode incoming day files into bars."""
        job = ingest.ingest_day_files(
            self._table("instruments"), self.folder, self.settings.load.day_format
        )
        return job, read_folder(self.spark, self.source, streaming=True)

    def resample(self) -> tuple[LiveJob, DataFrame]:
        """Resample incoming minute_bars to five-minute bars."""
        return ingest.resample_feed(self.spark, self.folder), self._stream(
            "minute_bars"
        )

    def merge(self) -> tuple[LiveJob, DataFrame]:
        """Insert incoming broker_bars into a copy of the bars."""
        job = ingest.merge_broker_feed(
            self._bars(), self._table("instruments"), self.folder
        )
        return job, self._stream("broker_bars")

    def fill(self) -> tuple[LiveJob, DataFrame]:
        """Fill gaps in incoming bars to keep a regular interval."""
        return ingest.fill_gaps(self._table("instruments"), self.folder), self._stream(
            "bars"
        )

    def trend(self) -> tuple[LiveJob, DataFrame]:
        """Track the exponential moving averages and trend of incoming bars."""
        return signals.follow_trend(
            self.spark, self.folder, self.settings.features
        ), self._stream("bars")

    def breakouts(self) -> tuple[LiveJob, DataFrame]:
        """Emit signals for incoming bars that close outside their price channel."""
        return signals.signal_breakouts(
            self.spark, self.folder, self.settings.features
        ), self._stream("bars")

    def features(self) -> tuple[LiveJob, DataFrame]:
        """Compute features for incoming bars."""
        return signals.compute_features(
            self.spark, self.folder, self.settings.features
        ), self._stream("bars")

    def label(self) -> tuple[LiveJob, DataFrame]:
        """Label earlier bars as their forward returns become available."""
        return signals.mature_labels(
            self.spark, self.folder, self.settings.labels
        ), self._stream("bars")

    def score(self) -> tuple[LiveJob, DataFrame]:
        """Score incoming bars with the final models that train or research saved to the output folder."""
        models = self.spark.read.parquet(f"{self.output}/models").filter("fold IS NULL")
        job = signals.score_bars(
            models, self.folder, self.settings.features, tags=("model", "strategy")
        )
        return job, self._stream("bars")

    def monitor(self) -> tuple[LiveJob, DataFrame]:
        """Track the accuracy, equity and drawdown of incoming predictions against the currently stored bars."""
        returns = bar_returns(self._bars(), self.settings.labels.horizon)
        return monitor.monitor_equity(
            returns, self.folder, self.settings.evaluation
        ), self._stream("predictions")

    def _stream(self, table: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(self.source)
