"""Change detection and merges.

A merge takes the stored table and returns the updated one. Merge keys must be non-null. Merges join directly on the
key columns, so a side that is already partitioned by them is not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def find_new_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`, using null-safe equality."""
    return lookup(incoming, stored.select(*keys), keys, "left_anti", match_nulls=True)


def insert_missing(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append incoming rows with new keys to `stored`. An `action` column marks rows as inserted or unchanged."""
    inserted_df = incoming.join(stored, list(keys), "left_anti").withColumn(
        "action", F.lit(INSERTED)
    )
    return stored.withColumn("action", F.lit(UNCHANGED)).unionByName(inserted_df)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep_previous: Sequence[str] = (),
) -> DataFrame:
    """Upsert `incoming` into `stored`, inserting new keys and updating existing ones.

    Both sides must have one row per key. Every non-key column of `incoming` overwrites the stored value, even with
    null. Columns found only in `stored` are preserved, and no rows are deleted. The added `action` column records
    each row's change type, and `previous_<name>` holds the old value of each `keep_previous` column.
    """
    value_cols = [name for name in incoming.columns if name not in keys]
    updates_df = incoming.select(*keys, F.struct(*value_cols).alias("_incoming"))
    joined = stored.withColumn("_is_stored", F.lit(True)).join(
        updates_df, list(keys), "full_outer"
    )

    new_values = F.col("_incoming")
    action = (
        F.when(F.col("_is_stored").isNull(), INSERTED)
        .when(new_values != F.struct(*value_cols), UPDATED)
        .otherwise(UNCHANGED)
    )
    merged_cols = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in value_cols
    }
    return joined.select(
        *[merged_cols.get(name, F.col(name)).alias(name) for name in stored.columns],
        action.alias("action"),
        *[F.col(name).alias(f"previous_{name}") for name in keep_previous],
    )
