"""Entry points for the account and roster jobs."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.plans.people import accounts, rosters
from coursemill.sources.tables import DataLocation, read_table, read_tables


def resolve_user_ids(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve each user name in the form posts to a stored user id, by exact and by normalized match."""
    return accounts.resolve_user_ids(*read_tables(spark, data, "form_posts", "users"))


def admin_flags(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flag whether each stored user is an administrator."""
    return accounts.admin_flags(*read_tables(spark, data, "users", "user_roles"))


def linked_accounts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Map each account to a person using shared phone numbers, student numbers and emails."""
    return accounts.find_linked_accounts(read_table(spark, data, "users_export"))


def active_students(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the stored users with at least one submission, per class."""
    return rosters.active_students(*read_tables(spark, data, "users", "student_works"))


def reconcile_roster(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Mark each roster entry with whether a student of that name has submitted work."""
    return rosters.reconcile_roster(
        read_table(spark, data, "roster"), active_students(spark, data)
    )


def roster_match_candidates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find candidate accounts for roster entries with no exact name match."""
    return rosters.find_match_candidates(
        read_table(spark, data, "roster"), active_students(spark, data)
    )


def term_gradebook(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the end-of-term gradebook for every class."""
    table_names = ("access_log", "student_works", "users", "roster")
    return rosters.term_gradebook(*read_tables(spark, data, *table_names))
