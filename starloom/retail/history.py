"""SCD Type 2 history of customer name, email and city, which the insert-only dimension does not track."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.cleaning import SOURCE_ORDER, convert
from starloom.operators.dedup import deduplicate_keep_first
from starloom.retail.feeds import CUSTOMERS
from starloom.retail.tables import CUSTOMER_HISTORY
from starloom.sources.store import Store
from starloom.workspace import temporary_table

TRACKED_COLUMNS = ("full_name", "email", "city")


def merge_customer_history(store: Store, raw_df: DataFrame) -> None:
    """Merge raw customer rows, each with its ``export_date``, into the history table.

    The first row per customer and day is kept, and starts a new version if a cleaned value differs
    from the previous day's (null-safe comparison). Merge exports in date order, since days without a
    change are not stored. The merge is idempotent. Only the incoming customers' stored versions are
    considered, and the input is deduplicated to one row per customer and day before the window sort.
    """
    key_columns = list(CUSTOMER_HISTORY.key)
    typed_df = (
        convert(raw_df, CUSTOMERS.rules)
        .withColumnRenamed("export_date", "valid_from")
        .dropna(subset=key_columns)
    )
    with temporary_table(
        deduplicate_keep_first(typed_df, key_columns, SOURCE_ORDER).select(
            *key_columns, *TRACKED_COLUMNS
        ),
        "sightings",
    ) as snapshots_df:
        stored_df = store.matching(CUSTOMER_HISTORY, snapshots_df).withColumnRenamed(
            "valid_to", "stored_to"
        )
        combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
            snapshots_df, allowMissingColumns=True
        )
        versions_df = _build_scd2_versions(combined_df).filter(
            "is_stored IS NULL OR NOT valid_to <=> stored_to"
        )
        with temporary_table(versions_df, "changed-versions") as changed_df:
            store.exchange(CUSTOMER_HISTORY, changed_df.filter("is_stored"), changed_df)


def _build_scd2_versions(snapshots_df: DataFrame) -> DataFrame:
    """Keep the rows that start a version and add ``valid_to``. Stored rows take precedence on the same day."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "valid_from", F.isnull("is_stored")
    )
    for dedup_key in (F.col("valid_from"), F.struct(*TRACKED_COLUMNS)):
        is_duplicate = F.equal_null(dedup_key, F.lag(dedup_key).over(customer_window))
        snapshots_df = snapshots_df.withColumn("repeats", is_duplicate).filter(
            "is_stored OR NOT repeats"
        )
    return snapshots_df.withColumn(
        "valid_to", F.lead("valid_from").over(customer_window)
    )
