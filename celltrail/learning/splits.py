"""Split labelled subscribers into training, validation and test sets, and into cross-validation folds."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod, when, xxhash64

from celltrail.settings import Settings
from celltrail.sources.schemas import SUBSCRIBER

HASH_BUCKETS = 2**32


class Split(NamedTuple):
    """SQL predicates that select the training examples and the held-out evaluation examples."""

    fitted: str
    held_out: str


FINAL_SPLIT = Split("subset != 'test'", "subset = 'test'")


def _subscriber_hash_fraction(salt: str) -> Column:
    """Hash the subscriber ID to a deterministic value in [0, 1). Different salts give independent values."""
    return pmod(xxhash64(lit(salt), SUBSCRIBER), HASH_BUCKETS) / HASH_BUCKETS


def build_labelled_examples(subscribers: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to a table with one row per subscriber, and assign each labelled row a ``subset`` and ``fold``.

    Both are derived from the subscriber ID, so assignments are stable across reruns and as subscribers are added.
    Test rows have a null fold.
    """
    settings = Settings.of(subscribers)
    is_test = _subscriber_hash_fraction("subset") >= settings.train_fraction
    is_fit = (
        _subscriber_hash_fraction("subset")
        < settings.train_fraction * settings.fit_fraction
    )
    return labels.join(subscribers, SUBSCRIBER).withColumns(
        {
            "subset": when(is_test, "test").when(is_fit, "fit").otherwise("validation"),
            "fold": when(
                ~is_test,
                floor(_subscriber_hash_fraction("fold") * settings.cv_folds).cast(
                    "int"
                ),
            ),
        }
    )


def get_tuning_splits(settings: Settings, cross_validated: bool) -> list[Split]:
    """Return the splits used for hyperparameter tuning. Test rows are excluded from all of them."""
    if cross_validated:
        return [
            Split(f"fold != {fold}", f"fold = {fold}")
            for fold in range(settings.cv_folds)
        ]
    return [Split("subset = 'fit'", "subset = 'validation'")]
