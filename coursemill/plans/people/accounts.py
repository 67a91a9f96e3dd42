"""User name resolution, role flags and linking of accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import normalize_name
from coursemill.operators.components import connected_components
from coursemill.operators.joins import lookup

ADMIN_ROLE = "Admin"


def get_user_ids_by_name(users: DataFrame) -> DataFrame:
    """Map each user name to its lowest `user_id` and the number of `accounts` that share the name."""
    return users.groupBy("user_name").agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("accounts")
    )


def resolve_user_ids(names: DataFrame, users: DataFrame) -> DataFrame:
    """Look up the id of each distinct `user_name` in `names` by exact and by normalized match; null if unmatched."""
    normalized_name = normalize_name(F.col("user_name")).alias("lenient_name")
    ids_by_normalized_name = users.groupBy(normalized_name).agg(
        F.min("user_id").alias("lenient_user_id")
    )
    distinct_names = (
        names.select("user_name").filter(F.col("user_name").isNotNull()).distinct()
    )
    with_exact_ids = distinct_names.join(
        get_user_ids_by_name(users), "user_name", "left"
    ).fillna(0, ["accounts"])
    return lookup(
        with_exact_ids.select("*", normalized_name),
        ids_by_normalized_name,
        "lenient_name",
    ).drop("lenient_name")


def admin_flags(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Return every user with an `is_admin` flag, true if one of their roles exactly matches `ADMIN_ROLE`."""
    admins = user_roles.filter(F.col("role_name") == ADMIN_ROLE).distinct()
    is_admin = F.col("role_name").isNotNull()
    return users.join(admins, "user_id", "left").select(
        "user_id", "user_name", is_admin.alias("is_admin")
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared phone, student number or email.

    Each account gets an edge only to the lowest user id with the same contact, so a widely shared contact
    produces one edge per account rather than one per pair.
    """
    contact_values = F.array(F.trim("phone"), F.trim("ssid"), F.lower(F.trim("email")))
    contacts = users.select(
        "user_id", F.posexplode(contact_values).alias("kind", "contact")
    ).filter(F.col("contact") != "")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("user_id").alias("lowest_id"), F.max("user_id").alias("highest_id"))
        .filter(F.col("lowest_id") < F.col("highest_id"))
    )
    edges = lookup(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "user_id", "lowest_id"
    )

    non_root_accounts = connected_components(edges).toDF("user_id", "person_id")
    component_sizes = non_root_accounts.groupBy("person_id").agg(
        (F.count("*") + 1).alias("accounts")
    )
    with_person_ids = (
        users.select("user_id")
        .distinct()
        .join(non_root_accounts, "user_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "user_id"))
    )
    return lookup(with_person_ids, component_sizes, "person_id").fillna(1, ["accounts"])
