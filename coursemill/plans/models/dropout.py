"""Predict whether a learner will drop out within six weeks, based on their first three weeks of activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div, logistic, sum_if
from coursemill.functions.times import DAY_MS
from coursemill.operators.joins import lookup
from coursemill.operators.ranking import number_rows
from coursemill.plans.visits import (
    ASSIGNMENT,
    DISCUSSION,
    VIDEO,
    is_activity_type,
    filter_timed_visits,
)
from coursemill.schemas import LEARNER_KEY
from coursemill.sources.scratch import materialize

OBSERVATION_WEEKS = 3
RETENTION_DAYS = 42
# Users whose ID is divisible by this value form the holdout set: they are scored but excluded from training.
HOLDOUT_MODULUS = 5


def _early_feature_aggregates() -> list[Column]:
    """Return aggregates for visit volume, regularity, recency and activity type in the observation window."""
    day = F.col("day")
    week_conditions = [
        day.between(7 * week, 7 * week + 6) for week in range(OBSERVATION_WEEKS)
    ]
    type_conditions = [
        is_activity_type(activity_type)
        for activity_type in (VIDEO, ASSIGNMENT, DISCUSSION)
    ]
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day)")))
    return [
        *[
            F.log1p(F.count_if(condition))
            for condition in (*week_conditions, *type_conditions)
        ],
        *[F.log1p(sum_if(condition, "duration_s")) for condition in week_conditions],
        F.log1p(active_days),
        F.max(day),
        F.max(day) ** 2,
    ]


def _build_examples(log: DataFrame) -> DataFrame:
    """Build each learner's features and `dropped` label, which is null if the log ends before the horizon."""
    visits = filter_timed_visits(log)
    spans = visits.groupBy(*LEARNER_KEY).agg(
        F.min("entered_ms").alias("first_ms"), F.max("entered_ms").alias("last_ms")
    )
    elapsed_ms = F.col("entered_ms") - F.col("first_ms")
    horizon_ms = F.col("first_ms") + RETENTION_DAYS * DAY_MS
    log_end_ms = log.agg(F.max("entered_ms")).scalar()
    return (
        lookup(visits, spans, LEARNER_KEY, "inner")
        .filter(elapsed_ms < 7 * OBSERVATION_WEEKS * DAY_MS)
        .withColumn("day", floor_div(elapsed_ms, DAY_MS).cast("int"))
        .groupBy(*LEARNER_KEY, "first_ms", "last_ms")
        .agg(F.array(*_early_feature_aggregates()).alias("signals"))
        .select(
            *LEARNER_KEY,
            "first_ms",
            F.when(log_end_ms >= horizon_ms, F.col("last_ms") < horizon_ms).alias(
                "dropped"
            ),
            (F.col("user_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            "signals",
        )
    )


def _is_training() -> Column:
    return ~F.col("held_out") & F.col("dropped").isNotNull()


def dropout_risk(log: DataFrame) -> DataFrame:
    """Fit a logistic regression and return each learner's `dropped` label and predicted dropout `risk`."""
    examples = materialize(_build_examples(log), "dropout-examples")
    output_columns = [name for name in examples.columns if name != "signals"]
    examples = examples.withColumns(
        {
            "features": array_to_vector("signals"),
            "label": F.col("dropped").cast("double"),
        }
    )

    training = examples.filter(_is_training())
    learner_count, dropout_count = training.select(
        F.count("*"), F.count_if("dropped")
    ).first()
    if dropout_count in (0, learner_count):
        # A classifier needs both labels in the training set, so fall back to the Laplace-smoothed base rate.
        return examples.select(
            *output_columns,
            F.lit((dropout_count + 1) / (learner_count + 2)).alias("risk"),
        )

    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    # Score with the raw coefficients to stay in whole-stage codegen and avoid serializing the model to tasks.
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * F.col("signals")[i] for i, weight in enumerate(weights)
    )
    return examples.select(*output_columns, logistic(log_odds).alias("risk"))


def evaluate_on_holdout(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and mean squared error for labeled learners in the holdout set.

    `baseline_squared_error` is the error from always predicting the training set's dropout rate. The AUC is
    exact: it is computed from the dropouts' ranks by risk (Mann-Whitney U), using the average rank for ties.
    """
    holdout = predictions.filter(F.col("held_out") & F.col("dropped").isNotNull())
    counts_by_risk = (
        number_rows(holdout, ["held_out"], ["risk", *LEARNER_KEY])
        .groupBy("risk")
        .agg(
            F.avg("place").alias("rank"),
            F.count_if("dropped").alias("left"),
            F.count_if(~F.col("dropped")).alias("stayed"),
        )
    )
    dropout_count = F.zeroifnull(F.sum("left"))
    retained_count = F.zeroifnull(F.sum("stayed"))
    u_statistic = (
        F.sum(F.col("rank") * F.col("left")) - dropout_count * (dropout_count + 1.0) / 2
    )

    def mean_squared_error(predicted: Column) -> Column:
        squared_errors = (
            F.col("left") * (1 - predicted) ** 2 + F.col("stayed") * predicted**2
        )
        return F.try_divide(F.sum(squared_errors), dropout_count + retained_count)

    base_rate = (
        predictions.filter(_is_training())
        .agg(F.avg(F.col("dropped").cast("int")))
        .scalar()
    )
    return counts_by_risk.withColumn("base_rate", base_rate).agg(
        dropout_count.alias("dropouts"),
        retained_count.alias("stayers"),
        F.try_divide(u_statistic, dropout_count.cast("double") * retained_count).alias(
            "area_under_roc"
        ),
        mean_squared_error(F.col("risk")).alias("mean_squared_error"),
        mean_squared_error(F.col("base_rate")).alias("baseline_squared_error"),
    )
