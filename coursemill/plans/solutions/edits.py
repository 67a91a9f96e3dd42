"""Apply teachers' solution edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.operators.latest import greatest_per_key
from coursemill.operators.merge import INSERTED, UNCHANGED, UPDATED, find_new_rows
from coursemill.operators.ranking import number_rows
from coursemill.sources.warehouse import Warehouse, store_changes

SOLUTION_FORM = "solution"


def upsert_solutions(solutions: DataFrame, posts: DataFrame) -> DataFrame:
    """Apply the latest edit for each activity, replacing the text of all its solutions.

    If an edited activity has no solution, one is inserted with the next ID and a null `previous_id`. `action` holds
    each row's merge action. `is_same` flags unchanged rows, including those edited with identical text.
    """
    posts = posts.filter(
        (F.col("form_name") == SOLUTION_FORM) & F.col("activity_id").isNotNull()
    )
    edits = greatest_per_key(
        posts, ["activity_id"], ["posted_at", "post_id", "post_text"]
    )

    is_edited = F.col("edit").isNotNull()
    existing = lookup(
        solutions,
        edits.select("activity_id", F.struct("post_text").alias("edit")),
        "activity_id",
    ).select(
        "solution_id",
        F.col("solution_id").alias("previous_id"),
        "activity_id",
        F.when(is_edited, F.col("edit.post_text"))
        .otherwise(F.col("post_text"))
        .alias("post_text"),
        F.when(is_edited, UPDATED).otherwise(UNCHANGED).alias("action"),
        (~is_edited | F.col("edit.post_text").eqNullSafe(F.col("post_text"))).alias(
            "is_same"
        ),
    )
    new_solutions = find_new_rows(
        solutions.select("activity_id").distinct(), edits, ["activity_id"]
    )
    action = F.lit(INSERTED).alias("action")
    numbered = number_rows(
        new_solutions.select("*", action),
        ["action"],
        ["activity_id"],
        sized_by=posts.select(action),
    )
    max_id = solutions.agg(F.greatest(F.max("solution_id"), F.lit(0))).scalar()
    inserts = numbered.select(
        (max_id + F.col("place")).alias("solution_id"),
        "activity_id",
        "post_text",
        "action",
    )
    return existing.unionByName(
        inserts.withColumn("is_same", F.lit(False)), allowMissingColumns=True
    )


def store_edits(posts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write new and changed solutions, and return the `upsert_solutions` result for all solutions."""
    solutions = warehouse.table("solutions")
    return store_changes(
        solutions, upsert_solutions(solutions.read(), posts), ~F.col("is_same")
    ).rows.drop("is_same")
