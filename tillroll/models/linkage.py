"""Record linkage for customers who registered several times under different keys."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, posexplode

from tillroll.functions.text import normalize_for_matching
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize


def customer_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer key with its duplicate cluster's smallest key and number of keys.

    Records match if they share a key, or two of name, birthday and postal code, ignoring case and
    whitespace. Clusters are the connected components of these matches. Each record is linked to the
    smallest key in its match group, which gives the same components without pairwise comparisons.
    """
    valid_customers = customers.filter(col("customer_key").isNotNull())
    match_fields = {
        "name": normalize_for_matching("name"),
        "birthday": col("birthday").cast("string"),
        "zip": normalize_for_matching("zip_code"),
    }
    # Normalized fields contain no spaces, so a space is a safe delimiter. A null field gives a null match key.
    match_keys = [
        concat(first, lit(" "), second)
        for first, second in combinations(match_fields, 2)
    ]
    signatures = materialize(
        valid_customers.withColumns(match_fields)
        .select(
            "customer_key", posexplode(array(*match_keys)).alias("rule", "signature")
        )
        .dropna()
    )
    shared_signatures = (
        signatures.groupBy("rule", "signature")
        .agg(
            F.min("customer_key").alias("smallest"),
            F.max("customer_key").alias("largest"),
        )
        .filter(col("smallest") < col("largest"))
    )
    edges = lookup(signatures, shared_signatures, ["rule", "signature"]).select(
        "customer_key", "smallest"
    )
    members = connected_components(edges).toDF("customer_key", "cluster_key")
    cluster_sizes = members.groupBy("cluster_key").agg(
        (count("*") + 1).alias("cluster_size")
    )
    all_customers = (
        valid_customers.select("customer_key")
        .distinct()
        .join(members, "customer_key", "left")
    )
    clustered = all_customers.withColumn(
        "cluster_key", coalesce("cluster_key", "customer_key")
    )
    return lookup(clustered, cluster_sizes, "cluster_key", "left").select(
        "customer_key",
        "cluster_key",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
