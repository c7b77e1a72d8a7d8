"""Identity resolution for customer accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_money
from starloom.functions.text import extract_digits, normalize_name
from starloom.operators.columns import zero_if_null
from starloom.operators.components import connected_components
from starloom.operators.dedup import find_duplicate_keys, with_group_minimum
from starloom.operators.joins import skew_join
from starloom.retail.star import is_known
from starloom.workspace import materialize

MIN_PHONE_DIGITS = 7


def resolve_ids_by_name(
    records: DataFrame, id_column: str = "id", name_column: str = "name"
) -> DataFrame:
    """Add ``clean_name`` and ``new_id``, the minimum id among records with that normalized name.

    Name matching ignores case and Latin/Cyrillic homoglyph differences. Null and empty names form
    one group. All records are retained.
    """
    normalized = records.withColumn("clean_name", normalize_name(name_column))
    return with_group_minimum(normalized, "clean_name", id_column, "new_id")


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster cleaned customers by person and return ``(customer_id, master_id, cluster_size)``.

    Accounts are linked by email, phone number, or normalized name and city; clusters are the
    connected components. Each account links only to the minimum id with the same match key, so a
    placeholder value shared by n accounts produces O(n) edges rather than O(n^2).
    """
    accounts = materialize(
        customers.select("customer_id", _build_match_keys().alias("traits")), "traits"
    )
    match_keys = accounts.select(
        "customer_id", F.posexplode("traits").alias("kind", "trait")
    )
    match_keys = match_keys.filter(F.isnotnull("trait"))
    shared_keys = find_duplicate_keys(
        match_keys, ["kind", "trait"], F.min("customer_id").alias("first_holder")
    )
    edges = skew_join(match_keys, shared_keys, ["kind", "trait"]).filter(
        "customer_id != first_holder"
    )

    clustered = connected_components(edges, "customer_id", "first_holder").toDF(
        "customer_id", "master_id"
    )
    sizes = clustered.groupBy("master_id").agg(F.count("*").alias("cluster_size"))
    return accounts.join(
        skew_join(clustered, sizes, "master_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("master_id", "customer_id").alias("master_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def aggregate_spend_by_name(
    dim_customer: DataFrame, fact_order: DataFrame
) -> DataFrame:
    """Return ``(master_id, accounts, order_count, total_spent)`` for each normalized name.

    Each customer with a null name forms a separate group.
    """
    spend = fact_order.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        sum_money("total_amount").alias("total_spent"),
    )
    null_name_key = F.when(F.isnull("full_name"), F.col("customer_id"))
    return (
        dim_customer.filter(is_known("customer_id"))
        .join(spend, "customer_id", "left")
        .groupBy(normalize_name("full_name"), null_name_key)
        .agg(
            F.min("customer_id").alias("master_id"),
            F.count("*").alias("accounts"),
            F.sum("order_count").alias("order_count"),
            sum_money("total_spent").alias("total_spent"),
        )
        .select("master_id", "accounts", "order_count", "total_spent")
        .transform(zero_if_null, "order_count", "total_spent")
    )


def _build_match_keys() -> Column:
    """Build an array of email, phone and name-and-city match keys, each null if missing or invalid."""
    phone = extract_digits("phone")
    name = normalize_name("full_name")
    return F.array(
        F.when(F.col("email").contains("@"), F.col("email")),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
        F.when(
            (F.col("full_name") != "") & F.isnotnull("city"),
            F.to_json(F.array(name, "city")),
        ),
    )
