"""Reports for the learner pages, either computed on demand or persisted so that a request reads only its own rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.functions.text import is_not_blank
from coursemill.operators.joins import filter_by_values
from coursemill.plans.badges import features, medals, scores, units
from coursemill.plans.badges.rules import (
    DEFAULT_MEDAL_NAMES,
    DEFAULT_RULES,
    ScoringRules,
)
from coursemill.plans.courses import assignments, catalog
from coursemill.plans.people.accounts import get_user_ids_by_name
from coursemill.plans.progress import standing
from coursemill.plans.refresh.dimensions import find_or_derive
from coursemill.schemas import CLASS_USER_KEY, LEARNER_KEY
from coursemill.session import run_concurrently
from coursemill.sources.layouts import BY_LEARNER, Layout
from coursemill.sources.scratch import materialize
from coursemill.sources.stored import StoredTable
from coursemill.sources.tables import DataLocation, read_table
from coursemill.sources.warehouse import Warehouse

# Join keys that match each report's rows to a request.
REPORT_KEYS = {
    "home": CLASS_USER_KEY,
    "works": CLASS_USER_KEY,
    "progress": CLASS_USER_KEY,
    "badges": LEARNER_KEY,
    "medals": LEARNER_KEY,
    "messages": LEARNER_KEY,
}
_LAYOUTS = {
    "logins": Layout(["user_name"], ["user_name"]),
    "class_peaks": Layout(["class_id"], ["class_id"]),
}


@dataclass
class LiveReports:
    """Reports computed on demand. Each method builds one report and reads only the tables it needs.

    `class_id` filters every report; `user_id` filters only those that do not depend on classmates.
    """

    spark: SparkSession
    data: DataLocation
    rules: ScoringRules = DEFAULT_RULES
    medal_names: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: DEFAULT_MEDAL_NAMES
    )
    templates: Mapping[str, str] = field(default_factory=dict)
    class_id: int | None = None
    user_id: int | None = None

    def home(self) -> DataFrame:
        dimension_names = ("courses", "activities", "classes", "enrollment")
        dimensions = {
            name: find_or_derive(self.spark, self.data, name)
            for name in dimension_names
        }
        return catalog.course_overview(
            self._table("users"), dimensions, self._table("student_works")
        )

    def works(self) -> DataFrame:
        tables = map(self._table, ("student_works", "activities", "solutions"))
        return assignments.student_works_report(*tables, self.class_id)

    def progress(self, learners: DataFrame | None = None) -> DataFrame:
        """Compute progress for all submitters plus `learners`, which defaults to everyone enrolled."""
        learners = (
            find_or_derive(self.spark, self.data, "enrollment")
            if learners is None
            else learners
        )
        return standing.compute_class_progress(
            self._table("student_works"),
            learners.select(*CLASS_USER_KEY),
            self.class_id,
        )

    def badges(self) -> DataFrame:
        return medals.badge_report(self._achieved, self.rules)

    def medals(self) -> DataFrame:
        return medals.with_medal_names(
            medals.earned_medals(self._achieved, self.rules), self.medal_names
        )

    def messages(self) -> DataFrame:
        return scores.score_messages(self._achieved, self.rules, self.templates)

    @cached_property
    def _achieved(self) -> DataFrame:
        """Learner achievements, materialized so that three reports share a single scan of the log."""
        log = filter_by_values(
            self._table("access_log"), class_id=self.class_id, user_id=self.user_id
        )
        totals = features.activity_totals(log, self._table("video_lengths"))
        memberships = units.unit_memberships(self._table("syllabus"))
        return materialize(
            medals.achievements(totals, memberships, self.rules), "achievements"
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data, name)


@dataclass(frozen=True)
class StoredReports:
    """All learners' reports in a warehouse, organized by learner, plus the lookup tables used to resolve requests."""

    warehouse: Warehouse

    def replace(self, live: LiveReports) -> dict[str, DataFrame]:
        """Overwrite every report and return the written DataFrames. Each report is replaced atomically."""

        def write_report(name: str, df: DataFrame) -> DataFrame:
            return self._table(name, df.schema).replace(df)

        reports = {name: getattr(live, name)() for name in REPORT_KEYS}
        reports["logins"] = get_user_ids_by_name(self.warehouse.read("users")).select(
            "user_name", "user_id"
        )
        written = dict(
            zip(
                reports,
                run_concurrently(
                    live.spark,
                    [partial(write_report, *report) for report in reports.items()],
                ),
            )
        )
        write_report(
            "class_peaks",
            written["progress"].select("class_id", "peak_density").distinct(),
        )
        return written

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        snapshot_dir = self._table(name, StructType()).snapshot_path()
        if not snapshot_dir:
            raise FileNotFoundError(
                f"{self.warehouse.root} has no stored reports; run refresh_site first"
            )
        return self._table(
            name, self.warehouse.spark.read.parquet(snapshot_dir).schema
        ).read(matching)

    def rows_for(self, name: str, learners: DataFrame) -> DataFrame:
        """Return a report's rows for `learners`. Those missing from the progress report get non-submitter defaults."""
        learners = learners.select(*CLASS_USER_KEY)
        report_df = self.read(name, learners)
        if name != "progress":
            return report_df
        submitters = report_df.filter(F.col("top_percent").isNotNull()).select(
            *CLASS_USER_KEY, "completed", "top_percent"
        )
        peaks = self.read("class_peaks", learners.select("class_id"))
        return standing.with_progress_labels(
            learners.join(submitters, list(CLASS_USER_KEY), "left"), peaks
        )

    def _table(self, name: str, schema: StructType) -> StoredTable:
        return self.warehouse.own_table(
            f"reports/{name}", schema, layout=_LAYOUTS.get(name, BY_LEARNER)
        )


def build_site_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich the home report with each learner's top percent, submission metrics and medal count."""
    count_conditions = {
        "first_places": F.col("submit_rank") == 1,
        "with_solution": F.col("solution_count") > 0,
        "self_checked": is_not_blank(F.col("self_check")),
    }
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    submission_stats = (
        reports["works"]
        .groupBy(*CLASS_USER_KEY)
        .agg(*count_exprs, F.max("self_check_time").alias("last_self_check"))
    )
    return (
        reports["home"]
        .join(
            reports["progress"].select(*CLASS_USER_KEY, "top_percent"),
            list(CLASS_USER_KEY),
            "left",
        )
        .join(submission_stats, list(CLASS_USER_KEY), "left")
        .join(
            reports["badges"].select(*LEARNER_KEY, "medal_count"),
            list(LEARNER_KEY),
            "left",
        )
        .select(
            *reports["home"].columns,
            "top_percent",
            *count_conditions,
            "last_self_check",
            "medal_count",
        )
        .fillna(0, [*count_conditions, "medal_count"])
    )
