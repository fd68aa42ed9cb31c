"""Contact graph features per subscriber: reciprocity, concentration and local clustering coefficient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide

from celltrail.functions.parsing import is_incoming, is_outgoing
from celltrail.operators.triangles import count_linked_pairs
from celltrail.sources.schemas import SUBSCRIBER
from celltrail.sources.scratch import materialise

CONTACT = "hash_number_b"


def build_contact_features(records: DataFrame) -> DataFrame:
    """Build one feature row per subscriber with contacts, defined as the other numbers in their own records.

    A contact is two-way if those records include both directions. ``top_share`` is the most frequent contact's share of
    the records. ``cohesion`` is the fraction of contact pairs linked by any record, or null with only one contact.
    """
    contacts = materialise(
        records.filter(col(SUBSCRIBER) != col(CONTACT))
        .groupBy(SUBSCRIBER, CONTACT)
        .agg(
            count("*").alias("n"),
            (bool_or(is_incoming()) & bool_or(is_outgoing())).alias("is_two_way"),
        )
    )
    contact_stats = contacts.groupBy(SUBSCRIBER).agg(
        count("*").alias("n_contacts"),
        count_if("is_two_way").alias("n_two_way"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )
    n_possible_pairs = col("n_contacts") * (col("n_contacts") - 1.0) / 2
    return (
        contact_stats.join(
            count_linked_pairs(contacts, SUBSCRIBER, CONTACT), SUBSCRIBER, "left"
        )
        .fillna({"n_linked_pairs": 0})
        .withColumn("cohesion", try_divide("n_linked_pairs", n_possible_pairs))
    )
