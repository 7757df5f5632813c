"""Customer history (SCD Type 2), for reporting orders by the address that was valid at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.duplicates import latest_per_key
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup
from tillroll.operators.messages import accepted, check_customer_messages
from tillroll.operators.ranking import with_next_value
from tillroll.schemas import CUSTOMERS


def customer_history(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all versions of customers with a non-null key, each valid over [`valid_from`, `valid_to`).

    The cleaned `snapshot` rows have a null `valid_from` and are valid until the first message for their key.
    Each message is valid until the next one, and the latest is open-ended. Duplicates are dropped, and
    timestamp ties are resolved by the highest message id. Hot keys are split across tasks.
    """
    updates = latest_per_key(
        accepted(check_customer_messages(feed)),
        ["customer_key", "sent_at"],
        ["message_id"],
    )
    updates = updates.select(*CUSTOMERS.columns, col("sent_at").alias("valid_from"))
    updates = with_next_value(updates, "valid_from", "customer_key").withColumnRenamed(
        "valid_from_next", "valid_to"
    )
    first_updates = feed.groupBy("customer_key").agg(F.min("sent_at").alias("valid_to"))
    initial_versions = (
        snapshot.select(*CUSTOMERS.columns)
        .filter(col("customer_key").isNotNull())
        .distinct()
    )
    return union_all(
        [updates, lookup(initial_versions, first_updates, "customer_key", "left")]
    )
