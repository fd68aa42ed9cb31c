"""Thresholds, hyperparameter grids and task sizes, read from the Spark configuration.

Every field of :class:`Settings` can be set as ``spark.celltrail.<field>``: with ``--conf`` or a properties file for
``spark-submit``, with ``--set`` on the command line, or with :func:`overridden` in code. Lists are comma-separated.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

CONFIG_PREFIX = "spark.celltrail."
LOG_LEVELS = ("ALL", "TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL", "OFF")


@dataclass(frozen=True)
class Settings:
    # Cleaning
    max_speed: float = (
        343.0  # metres per second; faster moves are treated as impossible
    )
    session_threshold: int = 300  # session inactivity timeout in seconds
    min_activity: int = 50  # minimum app log records for a device to be modelled
    outlier_fraction: float = (
        0.1  # fraction of each subscriber's rows flagged as outliers
    )
    excluded_price_category: str = (
        "4"  # phone price category excluded from geo clustering
    )

    # Files
    label_delimiter: str = "|"
    label_header: bool = False

    # Clustering
    min_clusters: int = 2
    max_clusters: int = 6
    max_iterations: int = 50
    tolerance: float = 1e-4  # a fit converges when no centroid moves further than this
    store_every: int = (
        5  # checkpoint interval, in iterations, when refitting area centroids
    )
    leaf_points: int = 4_000  # vectors per leaf in the nearest-neighbour search
    neighbour_leaves: int = (
        12  # maximum leaves searched per subscriber; higher values improve recall
    )

    # Classifiers
    hash_buckets: int = 16384
    top_features: int = 50
    cv_folds: int = 3
    train_fraction: float = 0.8  # the remaining examples form the test set
    fit_fraction: float = (
        0.8  # the remaining training examples form the validation set for tree ensembles
    )
    linear_iterations: int = 100
    linear_regularization: tuple[float, ...] = (1.0, 0.5, 0.2, 0.05)
    linear_elastic_net: tuple[float, ...] = (0.5, 0.2, 0.07, 0.01)
    bayes_smoothing: tuple[float, ...] = (10.0, 5.0, 1.0)
    forest_depths: tuple[int, ...] = (3, 5, 7, 10)
    forest_trees: int = 100
    boosted_iterations: int = 50
    boosted_depths: tuple[int, ...] = (3, 5, 8)
    training_rows: int = (
        50_000  # examples per task; like a seed, it affects random sampling in tree ensembles
    )
    hourly_features: bool = (
        False  # add the subscriber's working-hours location to the routine features
    )

    # Task sizing: affects how work is distributed, never the results
    slice_rows: int = (
        50_000  # skewed keys with more rows than this are split across tasks
    )
    block_points: int = (
        50_000  # keys with more distinct points than this are fitted across multiple tasks
    )
    broadcast_models: int = 2_000  # maximum number of centroids or models to broadcast
    compact_after: int = (
        16  # compact a table partition's latest commits once it has more than this many
    )
    parallel_fits: int = 8  # number of classifiers trained concurrently

    log_level: str = "WARN"  # Spark log level while a command runs

    def __post_init__(self) -> None:
        rules = {
            "max_speed must not be negative": self.max_speed >= 0,
            "session_threshold must be positive": self.session_threshold > 0,
            "outlier_fraction must lie in [0, 1]": 0 <= self.outlier_fraction <= 1,
            "min_clusters must be positive and below max_clusters": 0
            < self.min_clusters
            < self.max_clusters,
            "max_iterations must be positive": self.max_iterations > 0,
            "store_every must be positive": self.store_every > 0,
            "neighbour_leaves must be positive": self.neighbour_leaves > 0,
            "training_rows must be positive": self.training_rows > 0,
            "compact_after must be positive": self.compact_after > 0,
            f"log_level must be one of {', '.join(LOG_LEVELS)}": self.log_level.upper()
            in LOG_LEVELS,
            "cv_folds must be at least 2": self.cv_folds >= 2,
            "train_fraction must lie in (0, 1]": 0 < self.train_fraction <= 1,
            "fit_fraction must lie in (0, 1]": 0 < self.fit_fraction <= 1,
            "slice_rows must be at least 32": self.slice_rows >= 32,
            "block_points must be at least four times max_clusters": self.block_points
            >= 4 * self.max_clusters,
        }
        errors = [message for message, is_valid in rules.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    @classmethod
    def of(cls, source: SparkSession | DataFrame) -> "Settings":
        """Load settings from a SparkSession or a DataFrame's session."""
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        raw_values = {
            field.name: spark.conf.get(CONFIG_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls.parse(
            {name: text for name, text in raw_values.items() if text is not None}
        )

    @classmethod
    def parse(cls, raw_values: Mapping[str, str]) -> "Settings":
        """Parse settings from strings. Reject unknown names so that a typo cannot silently fall back to a default."""
        defaults = {field.name: field.default for field in fields(cls)}
        unknown = sorted(raw_values.keys() - defaults.keys())
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return cls(
            **{
                name: _parse_setting(defaults[name], text)
                for name, text in raw_values.items()
            }
        )


def _parse_setting(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_setting(default[0], item) for item in text.split(","))
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"expected true or false, got {text!r}")
        return text.lower() == "true"
    return type(default)(text)


def check_settings(spark: SparkSession) -> None:
    """Raise ``ValueError`` if the session has a setting with an unknown name or an invalid value."""
    conf = spark.conf.getAll
    Settings.parse(
        {
            key.removeprefix(CONFIG_PREFIX): text
            for key, text in conf.items()
            if key.startswith(CONFIG_PREFIX)
        }
    )


@contextmanager
def spark_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark configuration values within a ``with`` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def logging_as_set(spark: SparkSession) -> Iterator[None]:
    """Apply the configured Spark ``log_level`` within a ``with`` block."""
    previous_level = (
        getattr(spark._jvm, "org.apache.logging.log4j.LogManager")
        .getRootLogger()
        .getLevel()
        .name()
    )
    spark.sparkContext.setLogLevel(Settings.of(spark).log_level)
    try:
        yield
    finally:
        spark.sparkContext.setLogLevel(previous_level)


def overridden(spark: SparkSession, **values: object) -> AbstractContextManager[None]:
    """Override settings within a ``with`` block, e.g. ``with overridden(spark, max_speed=50): ...``."""
    overrides = {
        CONFIG_PREFIX
        + name: (
            ",".join(map(str, value))
            if isinstance(value, (tuple, list))
            else str(value)
        )
        for name, value in values.items()
    }
    return spark_conf(spark, overrides)
