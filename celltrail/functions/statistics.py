"""Statistical formulas as column expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, log, try_divide

from celltrail.functions.columns import ColumnOrName, column


def chi_square(
    positive_users: Column, negative_users: Column, positives: Column, negatives: Column
) -> Column:
    """Compute Pearson's chi-square statistic for usage versus label, without continuity correction.

    Returns 0 if any row or column of the 2x2 contingency table sums to zero.
    """
    pos_users, neg_users, n_pos, n_neg = (
        n.cast("double") for n in (positive_users, negative_users, positives, negatives)
    )
    n_users = pos_users + neg_users
    n_total = n_pos + n_neg
    determinant = pos_users * n_neg - neg_users * n_pos
    statistic = try_divide(
        n_total * determinant * determinant,
        n_users * (n_total - n_users) * n_pos * n_neg,
    )
    return coalesce(statistic, lit(0.0))


def smoothed_idf(doc_freq: ColumnOrName, n_docs: Column) -> Column:
    """Compute the smoothed inverse document frequency of a term found in ``doc_freq`` of ``n_docs`` documents."""
    return log((n_docs + 1) / (column(doc_freq) + 1))


def floor_fraction(count: ColumnOrName, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` in decimal arithmetic, so that 100 * 0.29 gives 29 rather than 28."""
    return floor(column(count) * lit(Decimal(str(fraction)))).cast("bigint")
