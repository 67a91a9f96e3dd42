"""Audit form posts, including those that the solution and self-check jobs silently overwrite or skip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.operators.latest import greatest_per_key
from coursemill.plans.people.accounts import admin_flags, get_user_ids_by_name
from coursemill.plans.solutions.edits import SOLUTION_FORM
from coursemill.plans.solutions.self_checks import SELF_CHECK_CHOICES, SELF_CHECK_FORM
from coursemill.schemas import WORK_KEY


def form_post_audit(
    posts: DataFrame, users: DataFrame, user_roles: DataFrame, works: DataFrame
) -> DataFrame:
    """Return each post with its sender, an admin flag, its `outcome` and the ID of any superseding post."""
    senders = admin_flags(get_user_ids_by_name(users), user_roles)
    enriched_posts = lookup(posts.drop("post_text").distinct(), senders, "user_name")
    enriched_posts = lookup(
        enriched_posts,
        works.select(*WORK_KEY, F.lit(True).alias("is_stored")),
        WORK_KEY,
    )

    is_edit = F.col("form_name") == SOLUTION_FORM
    reject_reason = (
        F.when(is_edit, F.when(F.col("activity_id").isNull(), "no_activity"))
        .when(F.col("form_name") != SELF_CHECK_FORM, "unknown_form")
        .when(
            ~F.coalesce("choice", F.lit("")).isin(*SELF_CHECK_CHOICES), "invalid_choice"
        )
        .when(F.col("user_id").isNull(), "unknown_user")
        .when(F.col("is_stored").isNull(), "unknown_work")
    )
    # Deduplicate edits by activity and self-checks by work. Rejected posts get a null key and supersede nothing.
    dedup_key = F.when(is_edit, F.array("activity_id")).otherwise(F.array(*WORK_KEY))
    validated = enriched_posts.withColumns(
        {"refusal": reject_reason, "target": F.when(reject_reason.isNull(), dedup_key)}
    )
    latest_posts = greatest_per_key(
        validated, ["target"], ["posted_at", "post_id"]
    ).selectExpr("target", "post_id AS winner")

    is_latest = F.col("winner") == F.col("post_id")
    return lookup(validated, latest_posts, "target").select(
        "post_id",
        "form_name",
        "activity_id",
        "user_id",
        F.coalesce("is_admin", F.lit(False)).alias("by_admin"),
        F.coalesce(
            "refusal", F.when(is_latest, "applied").otherwise("superseded")
        ).alias("outcome"),
        F.when(~is_latest, F.col("winner")).alias("superseded_by"),
    )
