"""Validated settings for each pipeline stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, replace
from typing import TypeVar

from pyspark.sql import SparkSession

Settings = TypeVar("Settings")

LOGISTIC, FOREST, BOOSTING = MODELS = (
    "logistic_regression",
    "random_forest",
    "boosting",
)
STRATEGIES = ("rolling", "expanding")
SOURCES = ("broker", "archive")
FILL_METHODS = ("ffill", "bfill", "none")
MACRO_SERIES = ("dxy", "vix", "us10y", "spx")


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        setting = getattr(settings, name)
        values = list(setting) if isinstance(setting, Iterable) else [setting]
        if not values or min(values) <= 0:
            raise ValueError(f"{name} must be positive, got {setting!r}")


def _require_subset(settings: object, name: str, allowed: tuple[str, ...]) -> None:
    values = getattr(settings, name)
    if not values or not set(values) <= set(allowed):
        raise ValueError(f"{name} must be some of {allowed}, got {values!r}")


@dataclass(frozen=True)
class Layout:
    """How long series are cut into pieces of work. Set a field with the Spark setting ``spark.barloom.<field>``.

    Attributes:
        chunk_rows: rows of a series, slots of its grid or lines of a file that are worked on together.
        cell_minutes: chunks are assembled from whole cells of this much time.
        bucket_minutes: stretch of a series over which a running value advances before it is handed on.
        salts: ways in which a series is split when it meets a table with one row per series.
        training_block_rows: training rows that are stored and summed together.
        store_buckets: folders, within each year, over which the symbols of a stored table are hashed.
        parallel_jobs: independent Spark jobs, such as the writing of several reports, that run at the same time.
        training_rows_per_core: series are trained in batches of about this many rows for each core of the cluster.
    """

    chunk_rows: int = 3000
    cell_minutes: int = 360
    bucket_minutes: int = 1440
    salts: int = 8
    training_block_rows: int = 16_384
    store_buckets: int = 2
    parallel_jobs: int = 6
    training_rows_per_core: int = 500_000

    def __post_init__(self) -> None:
        _require_positive(self, *(item.name for item in fields(self)))

    @classmethod
    def of(cls, spark: SparkSession) -> Layout:
        """Read the layout from the session config, using defaults for unset fields."""
        return cls(
            *(
                int(spark.conf.get(f"spark.barloom.{item.name}", str(item.default)))
                for item in fields(cls)
            )
        )


@dataclass(frozen=True)
class DayFormat:
    """Day file decoding options that vary between archives.

    Attributes:
        offset_unit_us: microseconds per unit of a record's offset from midnight; defaults to one millisecond.
        float_volume: decode the volume field as a 32-bit float and round it to the nearest integer.
        fail_on_corrupt: raise on a corrupt stream or truncated record instead of skipping the file.
    """

    offset_unit_us: int = 1000
    float_volume: bool = False
    fail_on_corrupt: bool = False


@dataclass(frozen=True)
class LoadSettings:
    """Load settings shared by all instruments. Per-instrument settings come from the instruments table.

    Attributes:
        current_year: last year to load for an instrument without an ``end_year``.
        compression: Parquet compression codec for the bar store.
    """

    current_year: int = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).year
    )
    compression: str = "snappy"
    day_format: DayFormat = DayFormat()


@dataclass(frozen=True)
class FeatureSettings:
    """Indicator settings. All windows, spans, lags and horizons are measured in bars."""

    horizons: tuple[int, ...] = (1, 3, 6, 12, 24)
    rolling_windows: tuple[int, ...] = (5, 10, 20, 30, 50, 100)
    lags: tuple[int, ...] = tuple(range(1, 31))
    volatility_windows: tuple[int, ...] = (5, 10, 20, 50)
    atr_window: int = 14
    regime_window: int = 100
    regime_quantiles: tuple[float, float] = (0.2, 0.8)
    fast_span: int = 12
    slow_span: int = 26
    signal_span: int = 9
    swing_window: int = 20
    channel_window: int = 20
    breakout_atr_window: int = 14
    breakout_atr_baseline: int = 50
    correlation_window: int = 60

    def __post_init__(self) -> None:
        _require_positive(
            self,
            *(item.name for item in fields(self) if item.name != "regime_quantiles"),
        )
        low, high = self.regime_quantiles
        if not 0 <= low <= high <= 1:
            raise ValueError(
                f"regime_quantiles must ascend within 0 to 1, got {self.regime_quantiles!r}"
            )


@dataclass(frozen=True)
class LabelSettings:
    """Settings for deriving labels and sample weights from forward returns.

    Attributes:
        horizon: number of rows between a bar and the close that determines its label.
        threshold: absolute return that must be exceeded for a non-neutral label.
        use_context: apply each of the rules below whose columns are present.
        gap_boost, breakout_boost: weight multipliers for a gap or breakout in the direction of the forward return.
        trend_window, trend_min_bars: window size and minimum bar count for trend strength (mean trend direction).
        trend_min_strength: minimum trend strength in the label's direction to pass the trend filter.
        trend_filter: replace the label with the filtered label instead of only adding it as a separate column.
        macro_column: correlation column that enables the macro rule.
        macro_correlation_limit, macro_factor: a signal that passes the trend filter has its weight multiplied by the
            factor unless the correlation is below the limit.
    """

    horizon: int = 3
    threshold: float = 0.0005
    use_context: bool = True
    gap_boost: float = 1.4
    breakout_boost: float = 1.8
    trend_window: int = 5
    trend_min_bars: int = 3
    trend_min_strength: float = 1.0
    trend_filter: bool = False
    macro_column: str | None = None
    macro_correlation_limit: float = -0.5
    macro_factor: float = 0.6

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "horizon",
            "gap_boost",
            "breakout_boost",
            "trend_window",
            "macro_factor",
        )
        if self.threshold < 0:
            raise ValueError(f"threshold must not be negative, got {self.threshold!r}")


# Models are trained on the sign of the return, so only an unchanged price is neutral.
TRAINING_LABELS = LabelSettings(threshold=0.0)


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for multinomial logistic regression on standardized features.

    The L2 regularization term is ``penalty`` times half the sum of squared coefficients.
    """

    penalty: float = 1.0
    max_iterations: int = 2000
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        _require_positive(self, "penalty", "max_iterations", "tolerance")


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest with bootstrap sampling and sqrt(n_features) candidates per split."""

    n_estimators: int = 400
    max_depth: int = 8

    def __post_init__(self) -> None:
        _require_positive(self, "n_estimators", "max_depth")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees."""

    n_estimators: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "n_estimators",
            "max_depth",
            "learning_rate",
            "subsample",
            "colsample_bytree",
        )


ModelParams = LogisticParams | ForestParams | BoostingParams
MODEL_PARAMS = {
    LOGISTIC: LogisticParams,
    FOREST: ForestParams,
    BOOSTING: BoostingParams,
}


@dataclass(frozen=True)
class SearchSettings:
    """Trial budget and search space for tuning the boosting hyperparameters.

    The budget is a trial count rather than a time limit, so results do not depend on the cluster or on other symbols.
    """

    trials: int = 30
    fit_share: float = 0.8

    n_estimators: tuple[int, int] = (300, 900)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.2)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)
    min_child_weight: tuple[float, float] = (0.5, 10.0)
    reg_alpha: tuple[float, float] = (0.0, 1.0)
    reg_lambda: tuple[float, float] = (0.5, 5.0)

    def __post_init__(self) -> None:
        _require_positive(
            self, "trials", "n_estimators", "learning_rate", "min_child_weight"
        )
        if not 0 < self.fit_share < 1:
            raise ValueError(
                f"fit_share must lie between 0 and 1, got {self.fit_share!r}"
            )


@dataclass(frozen=True)
class TrainSettings:
    """Model training settings. Fold counts and window sizes come from the instruments table.

    Attributes:
        purge: number of rows before each test or validation range to exclude from training.
        search: hyperparameter search for boosting; ``None`` uses ``boosting`` without tuning.
    """

    models: tuple[str, ...] = MODELS
    strategies: tuple[str, ...] = STRATEGIES
    seed: int = 7
    purge: int = 0
    logistic: LogisticParams = LogisticParams()
    forest: ForestParams = ForestParams()
    boosting: BoostingParams = BoostingParams()
    search: SearchSettings | None = SearchSettings()

    def __post_init__(self) -> None:
        _require_subset(self, "models", MODELS)
        _require_subset(self, "strategies", STRATEGIES)
        if self.purge < 0:
            raise ValueError(f"purge must not be negative, got {self.purge!r}")

    def params(self, model: str) -> ModelParams:
        """Return the hyperparameters for ``model``, which must be one of ``MODELS``."""
        return {LOGISTIC: self.logistic, FOREST: self.forest, BOOSTING: self.boosting}[
            model
        ]


# Small ensembles and few search trials, for exploratory runs across many instruments.
QUICK_TRAINING = TrainSettings(
    forest=ForestParams(n_estimators=20),
    boosting=BoostingParams(n_estimators=10),
    search=SearchSettings(trials=3, n_estimators=(10, 15)),
)


@dataclass(frozen=True)
class EvaluationSettings:
    """Settings for computing backtest results from positions.

    Attributes:
        cost_bps: transaction cost per unit of position change, in basis points.
        periods_per_year: bars per year for annualizing the Sharpe ratio; defaults to 252 days of five-minute bars.
        top_folds: number of best folds, selected in hindsight, in the top-folds curve; 1 or less leaves it empty.
    """

    cost_bps: float = 2.0
    periods_per_year: int = 252 * 288
    top_folds: int = 2

    def __post_init__(self) -> None:
        _require_positive(self, "periods_per_year")

    @property
    def cost(self) -> float:
        """Transaction cost as a fraction of the price."""
        return self.cost_bps / 10_000


@dataclass(frozen=True)
class ResearchSettings:
    """Settings for the end-to-end pipeline, from raw feeds to reports."""

    load: LoadSettings = field(default_factory=LoadSettings)
    features: FeatureSettings = FeatureSettings()
    labels: LabelSettings = TRAINING_LABELS
    training: TrainSettings = TrainSettings()
    evaluation: EvaluationSettings = EvaluationSettings()


def apply_overrides(settings: Settings, overrides: Mapping[str, object]) -> Settings:
    """Return a copy of ``settings`` with JSON-style overrides applied recursively, converting lists to tuples."""
    if unknown := sorted(overrides.keys() - {item.name for item in fields(settings)}):
        raise ValueError(
            f"{type(settings).__name__} has no setting {', '.join(unknown)}"
        )

    def convert_value(name: str, value: object) -> object:
        if isinstance(value, Mapping):
            return apply_overrides(getattr(settings, name), value)
        return tuple(value) if isinstance(value, list) else value

    return replace(
        settings,
        **{name: convert_value(name, value) for name, value in overrides.items()},
    )
