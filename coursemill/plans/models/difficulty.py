"""Estimate assignment difficulty, controlling for the ability of the learners who opened each assignment.

This is the Rasch model with a standard normal prior: an attempt succeeds with probability
1 / (1 + exp(difficulty - ability)). There is one parameter per user and per assignment, too many to fit in a
single process, so they are kept in a DataFrame and joined to the attempts on each iteration. Attempts are
bucketed by user, so each iteration shuffles them only once, by assignment.

Each iteration takes an independent Newton step per parameter. Anderson acceleration (Walker and Ni, 2011) then
combines the last few steps, which requires only their inner products and greatly reduces the iteration count.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import logistic
from coursemill.operators.hybrid import HotKeys, SplitRows, find_hot_keys
from coursemill.operators.joins import lookup
from coursemill.plans.visits import ASSIGNMENT, is_activity_type, filter_visits
from coursemill.schemas import ACTIVITY_KEY, LEARNER_KEY, WORK_KEY
from coursemill.session import run_concurrently
from coursemill.sources.scratch import materialize, materialize_and_measure

# Ability rows set only user_id; difficulty rows set only course_id and activity_id.
PARAMETER_KEY = ("user_id", *ACTIVITY_KEY)
# Abilities and difficulties correct the same residual simultaneously, so undamped steps could oscillate forever.
STEP_DAMPING = 2 / 3
MAX_STEP = 1.0
ANDERSON_HISTORY_SIZE = 6
MAX_ITERATIONS = 200


def build_assignment_attempts(log: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return one row per learner and opened assignment, with `success` set to 1 if submitted and 0 otherwise."""
    opened = (
        filter_visits(log)
        .filter(is_activity_type(ASSIGNMENT))
        .select(*LEARNER_KEY, "activity_id")
        .distinct()
    )
    submitted = submissions.select(*WORK_KEY).distinct().withColumn("success", F.lit(1))
    return opened.join(submitted, list(WORK_KEY), "left").select(
        *PARAMETER_KEY, F.zeroifnull("success").alias("success")
    )


def assignment_difficulty(attempts: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return each assignment's attempt and success counts and its `difficulty`, fitted to within `tolerance`.

    The prior makes the loss strongly convex, so the largest absolute gradient bounds each parameter's distance
    from its optimum.
    """
    attempts = materialize(attempts, "attempts")
    counts = attempts.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("attempts"), F.sum("success").alias("successes")
    )
    hot_key_tasks = [
        partial(find_hot_keys, attempts, keys) for keys in (["user_id"], ACTIVITY_KEY)
    ]
    hot_users, hot_assignments = run_concurrently(attempts.sparkSession, hot_key_tasks)
    attempts_by_user = hot_users.split(attempts).stored()

    empty_history = F.array().cast("array<double>")
    initial_gradients = _slopes(attempts.withColumn("chance", F.lit(0.5)))
    parameters = initial_gradients.withColumns(
        {"value": F.lit(0.0), "steps": empty_history, "targets": empty_history}
    )
    history_size = 0
    for _ in range(MAX_ITERATIONS):
        history_size = min(history_size + 1, ANDERSON_HISTORY_SIZE)
        parameters, metrics = materialize_and_measure(
            _with_next_step(parameters, history_size),
            "rasch-parameters",
            steepest=F.expr("zeroifnull(max(abs(slope + value)))"),
            longest_step=F.expr("max(abs(steps[0]))"),
            products=_step_inner_products(history_size),
        )
        if metrics["steepest"] <= tolerance:
            return counts.join(
                parameters.select(*ACTIVITY_KEY, F.col("value").alias("difficulty")),
                list(ACTIVITY_KEY),
            )

        # Reset the history after a clipped step: far from the optimum the loss is not quadratic,
        # so earlier steps are unreliable.
        weights = (
            [1.0]
            if metrics["longest_step"] >= MAX_STEP
            else _solve_anderson_weights(metrics["products"], history_size)
        )
        history_size = len(weights)
        next_value = sum(
            weight * F.col("targets")[i] for i, weight in enumerate(weights)
        )
        updated_parameters = parameters.select(
            *PARAMETER_KEY, next_value.alias("value"), "steps", "targets"
        )
        parameters = _with_gradients(
            updated_parameters, attempts_by_user, hot_assignments
        )
    raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} passes")


def _slopes(chances: DataFrame) -> DataFrame:
    """Compute each parameter's loss gradient (excluding the prior) and second derivative (including it)."""
    return chances.groupingSets([["user_id"], list(ACTIVITY_KEY)], *PARAMETER_KEY).agg(
        F.expr("sum(chance - success) * if(user_id IS NULL, -1, 1) AS slope"),
        F.expr("sum(chance * (1 - chance)) + 1 AS curvature"),
    )


def _with_gradients(
    parameters: DataFrame, attempts_by_user: SplitRows, hot_assignments: HotKeys
) -> DataFrame:
    attempts = attempts_by_user.lookup(
        parameters.selectExpr("user_id", "value AS ability")
    )
    attempts = hot_assignments.split(attempts).lookup(
        parameters.selectExpr(*ACTIVITY_KEY, "value AS difficulty")
    )
    predictions = attempts.withColumn(
        "chance", logistic(F.col("ability") - F.col("difficulty"))
    )
    return lookup(_slopes(predictions), parameters, PARAMETER_KEY, match_nulls=True)


def _with_next_step(parameters: DataFrame, history_size: int) -> DataFrame:
    """Prepend each parameter's damped, clipped Newton step to `steps` and the resulting value to `targets`."""
    step = F.expr(
        f"greatest(least(-{STEP_DAMPING} * (slope + value) / curvature, {MAX_STEP}), -{MAX_STEP})"
    )
    new_entries = {"steps": step, "targets": F.col("value") + step}
    return parameters.withColumns(
        {
            name: F.slice(F.array_prepend(name, entry), 1, history_size)
            for name, entry in new_entries.items()
        }
    )


def _step_inner_products(history_size: int) -> Column:
    """Return an aggregate for the upper triangle of the step history's curvature-weighted Gram matrix."""
    index_pairs = zip(*np.triu_indices(history_size))
    return F.expr(
        f"array({', '.join(f'sum(curvature * steps[{i}] * steps[{j}])' for i, j in index_pairs)})"
    )


def _solve_anderson_weights(products: list[float], history_size: int) -> list[float]:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of recent steps."""
    gram = np.zeros((history_size, history_size))
    upper_indices = np.triu_indices(history_size)
    gram[upper_indices] = gram.T[upper_indices] = products
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-10 * np.eye(history_size), scale
    )
    return (weights / weights.sum()).tolist()
