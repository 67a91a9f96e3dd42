"""Upsert incoming submissions into the stored works, and revalidate them as more log data arrives.

A rejected work is kept pending, keyed by its missing reference, and is revalidated when the log supplies that record.
Courses, activities and enrolments are only ever added, so an accepted work needs revalidation only if its class is
reassigned to another course. Validation results are persisted before they are applied, so if a run stops between
the two steps, the next run completes it.
"""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coursemill.operators.joins import lookup
from coursemill.operators.merge import find_new_rows
from coursemill.operators.unions import create_empty_df
from coursemill.plans.refresh.dimensions import (
    SIGHTING_KEY,
    Dimensions,
    split_dimension_records,
)
from coursemill.plans.refresh.submissions import (
    SUBMITTED,
    check_submissions,
    latest_submissions,
)
from coursemill.schemas import (
    CLASS_USER_KEY,
    KEYS,
    REJECTED_SUBMISSIONS,
    SUBMISSIONS,
    WORK_KEY,
)
from coursemill.session import run_concurrently
from coursemill.sources.layouts import BY_LEARNER, Layout
from coursemill.sources.scratch import materialize, scratch_scope
from coursemill.sources.stored import REMOVED, StoredTable
from coursemill.sources.warehouse import Warehouse
from coursemill.streaming.landing import Landing
from coursemill.streaming.runner import (
    MicroBatch,
    apply_stream_to_table,
    tune_for_batch,
)

# The dimension tables store a log batch's changes under this prefix plus the batch's tag.
LOG_TAG = "log-"
# A revalidation is tagged with this prefix plus the tag of the last log batch it covers.
_REVIEW_TAG = "review-"
# A reference is identified by the key of the dimension record that would resolve it.
_REFERENCE_FIELDS = list(
    map(StructField, SIGHTING_KEY, (StringType(), LongType(), LongType()))
)
_PENDING_SCHEMA = StructType([*REJECTED_SUBMISSIONS, *_REFERENCE_FIELDS])
# `reason` is null for an accepted work, and `course_id` is the course it was validated against. The reference fields
# identify the record it was previously pending on, if any.
_VALIDATION_SCHEMA = StructType(
    [*_PENDING_SCHEMA, StructField("course_id", LongType())]
)
# Maps each rejection reason to the dimension table with the missing row.
_DIMENSION_BY_REJECT_REASON = {
    "unknown_class": "classes",
    "unknown_course": "courses",
    "not_enrolled": "enrollment",
    "foreign_activity": "activities",
}


def sync_student_works(
    landing: Landing,
    dimensions: Dimensions,
    dimension_records: StoredTable,
    warehouse: Warehouse,
) -> DataFrame:
    """Upsert new submission files into `student_works` and return the table.

    Works affected by changes to `dimension_records` since the last run are revalidated first: a rejected work is
    accepted once the log rows it needs arrive, and an accepted work is reverted if its class is reassigned to a course
    for which it is invalid. The full row is then archived so its entered text and self-check can be restored.
    """
    works = warehouse.table("student_works")
    pending = _open_pending_table(warehouse)
    validations = warehouse.own_table(
        "submission_verdicts", _VALIDATION_SCHEMA, max_change_sets=None
    )
    open_table = partial(warehouse.own_table, key=WORK_KEY, layout=BY_LEARNER)
    latest = open_table("latest_submissions", SUBMISSIONS)
    archive = open_table("works_taken_back", works.schema)
    originals = open_table("works_before_streaming", SUBMISSIONS, initial=works.read())
    run_concurrently(warehouse.spark, [works.store_initial, originals.store_initial])

    def validate_and_apply(submissions: DataFrame, tag: str) -> None:
        with tune_for_batch(
            submissions, works, *map(warehouse.table, ("enrollment", "activities"))
        ):
            enrollment = warehouse.table("enrollment").read(
                matching=submissions.select(*CLASS_USER_KEY)
            )
            validations.apply(
                check_submissions(
                    submissions, {**dimensions, "enrollment": enrollment}
                ),
                tag,
            )
            apply_validation_results(tag)

    def apply_validation_results(tag: str) -> None:
        results = validations.changes(tag)
        is_revalidation = tag.startswith(_REVIEW_TAG)
        if is_revalidation and results.isEmpty():
            return
        rejected = results.filter(F.col("reason").isNotNull())
        desired = results.filter(F.col("reason").isNull()).select(
            *WORK_KEY, F.struct(*SUBMITTED).alias("wanted")
        )
        if is_revalidation:
            archive.apply(works.read(matching=rejected.select(*WORK_KEY)), tag)
            desired = desired.unionByName(
                _revert_to_originals(rejected.select(*WORK_KEY), originals)
            )
        steps = [
            lambda: pending.apply(_build_pending_changes(results), tag),
            lambda: works.apply(_diff_works(desired, works, archive), tag),
        ]
        run_concurrently(warehouse.spark, steps)

    def revalidate() -> None:
        processed_tag = (validations.last_tag(_REVIEW_TAG) or "").removeprefix(
            _REVIEW_TAG
        )
        new_versions = list(
            takewhile(
                lambda version: version.tag != processed_tag,
                dimension_records.versions.change_sets(),
            )
        )
        if not new_versions:
            return
        tag = _REVIEW_TAG + new_versions[0].tag
        candidates = None
        if validations.last_tag():
            new_records = dimension_records.scan(new_versions, dimension_records.schema)
            with tune_for_batch(new_records, pending, latest):
                reassigned = _find_reassigned_classes(
                    new_records,
                    warehouse.table("classes"),
                    since=LOG_TAG + new_versions[-1].tag,
                )
                candidates = pending.read(
                    matching=new_records.select(*SIGHTING_KEY)
                ).drop("reason")
                if not reassigned.isEmpty():
                    pending_keys = pending.read(matching=reassigned).select(
                        *pending.key
                    )
                    affected_works = latest.read(matching=reassigned).join(
                        pending_keys, list(WORK_KEY), "left"
                    )
                    candidates = lookup(
                        candidates, reassigned, "class_id", "left_anti"
                    ).unionByName(affected_works)
                candidates = materialize(candidates, "works-in-doubt")
        if candidates is None or candidates.isEmpty():
            validations.apply(create_empty_df(warehouse.spark, _VALIDATION_SCHEMA), tag)
        else:
            validate_and_apply(candidates, tag)

    def process_batch(batch: MicroBatch) -> None:
        validate_and_apply(batch.changes, batch.tag)

    if (last_tag := validations.last_tag()) and not (
        works.has(last_tag) and pending.has(last_tag)
    ):
        with tune_for_batch(validations.changes(last_tag), works):
            apply_validation_results(last_tag)
    with scratch_scope(warehouse.spark):
        revalidate()
    apply_stream_to_table(
        latest_submissions(landing.read(warehouse, "submissions_export")),
        latest,
        then=process_batch,
    )
    return works.read()


def read_pending_submissions(warehouse: Warehouse) -> DataFrame:
    """Return the currently rejected works with their reasons. Each is retried when its missing reference arrives."""
    return _open_pending_table(warehouse).read().select(*REJECTED_SUBMISSIONS.names)


def _open_pending_table(warehouse: Warehouse) -> StoredTable:
    layout = Layout(bucket_by=SIGHTING_KEY[1:2], index_by=SIGHTING_KEY[1:])
    return warehouse.own_table(
        "waiting_works", _PENDING_SCHEMA, (*SIGHTING_KEY, *WORK_KEY), layout=layout
    )


def _build_pending_changes(validations: DataFrame) -> DataFrame:
    """Build changes that upsert each rejected work under its missing reference and delete stale pending entries."""
    cases = {name: [] for name in SIGHTING_KEY}
    for reason, table in _DIMENSION_BY_REJECT_REASON.items():
        for name, value in zip(SIGHTING_KEY, [F.lit(table), *map(F.col, KEYS[table])]):
            cases[name].append(F.when(F.col("reason") == reason, value))
    missing_ref = {name: F.coalesce(*by_reason) for name, by_reason in cases.items()}
    needs_delete = F.col("table_name").isNotNull() & (
        F.struct(*missing_ref) != F.struct(*missing_ref.values())
    )
    needs_upsert = F.col("reason").isNotNull()
    is_delete = F.col(REMOVED)
    # One validation result can produce both a delete and an upsert, so generate both rows and then filter.
    changes = validations.filter(needs_upsert | needs_delete).withColumn(
        REMOVED, F.explode(F.lit([False, True]))
    )
    changes = changes.filter(F.when(is_delete, needs_delete).otherwise(needs_upsert))
    reference = {
        name: F.when(is_delete, F.col(name)).otherwise(new)
        for name, new in missing_ref.items()
    }
    return changes.withColumns(reference).select(*_PENDING_SCHEMA.names, REMOVED)


def _find_reassigned_classes(
    dimension_records: DataFrame, classes: StoredTable, since: str
) -> DataFrame:
    """Return the classes in `dimension_records` that had a different course just before the changes tagged `since`."""
    class_ids = split_dimension_records(dimension_records)["classes"].select("class_id")
    previous = classes.read(matching=class_ids, before=since).selectExpr(
        "class_id", "course_id AS earlier_course"
    )
    reassigned = (
        classes.read(matching=class_ids)
        .join(previous, "class_id")
        .filter("course_id IS DISTINCT FROM earlier_course")
    )
    return materialize(reassigned.select("class_id"), "moved-classes")


def _revert_to_originals(keys: DataFrame, originals: StoredTable) -> DataFrame:
    """Return each work's values from before streaming began, or null if the work did not exist then."""
    original_values = originals.read(matching=keys).select(
        *WORK_KEY, F.struct(*SUBMITTED).alias("wanted")
    )
    return keys.join(original_values, list(WORK_KEY), "left")


def _diff_works(
    desired: DataFrame, works: StoredTable, archive: StoredTable
) -> DataFrame:
    """Return the changes that set each work to the values in its `wanted` column, or delete it if that is null."""
    stored = works.read(matching=desired.select(*WORK_KEY)).withColumn(
        "stored", F.struct(*SUBMITTED)
    )
    if archive.is_written():
        restored = find_new_rows(
            stored, archive.read(matching=desired.select(*WORK_KEY)), WORK_KEY
        )
        stored = stored.unionByName(restored, allowMissingColumns=True)
    return (
        desired.join(stored, list(WORK_KEY), "left")
        .filter(~F.col("wanted").eqNullSafe(F.col("stored")))
        .withColumns({name: F.col("wanted")[name] for name in SUBMITTED})
        .select(*works.schema.names, F.col("wanted").isNull().alias(REMOVED))
    )
