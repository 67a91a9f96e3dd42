"""Tests that validate the models using dense NumPy solutions, brute force and held-out accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from coursemill.cli import JOBS
from coursemill.functions.times import DAY_MS
from coursemill.operators.skew import MAX_GROUP_ROWS_SETTING
from coursemill.plans.models import jobs
from coursemill.session import temporary_settings
from coursemill.statements import load_statement
from tests.comparison import assert_same_rows, rows, run_sql, to_tuples
from tests.tables import read_records, make_visit, make_submission


def read_valid_visits(data_dir: str) -> list[dict]:
    log = read_records(data_dir, "access_log")
    return [
        row
        for row in log
        if row["class_id"] is not None and (row["duration_s"] or 0) > 5
    ]


def build_learner_timelines(data_dir: str) -> dict[tuple, list[tuple[int, int]]]:
    """Return each learner's visits as (entered_ms, activity_id) pairs in chronological order."""
    visits = defaultdict(list)
    for row in read_valid_visits(data_dir):
        if row["entered_ms"] is not None:
            visits[row["course_id"], row["class_id"], row["user_id"]].append(
                (row["entered_ms"], row["activity_id"])
            )
    return {learner: sorted(timeline) for learner, timeline in visits.items()}


@pytest.mark.parametrize(
    "job",
    [
        "activity_flow_rank",
        "learner_segments",
        "assignment_difficulty",
        "dropout_risk",
        "next_activity_suggestions",
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, job):
    assert rows(JOBS[job](spark, empty_dir)) == []


def assert_solves_pagerank(spark, data_dir: str) -> list[tuple]:
    nodes = defaultdict(set)
    transitions = defaultdict(Counter)
    for (course, _, _), timeline in build_learner_timelines(data_dir).items():
        path = [activity for _, activity in timeline]
        nodes[course].update(path)
        transitions[course].update(
            edge for edge in zip(path, path[1:]) if edge[0] != edge[1]
        )

    expected = []
    for course in sorted(nodes):
        ids, num_nodes = sorted(nodes[course]), len(nodes[course])
        counts = np.array(
            [[transitions[course][source, target] for target in ids] for source in ids]
        )
        outgoing_counts = counts.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            outgoing_counts > 0, counts / np.maximum(outgoing_counts, 1), 1 / num_nodes
        )
        scores = np.linalg.solve(
            np.eye(num_nodes) - 0.85 * transition_matrix.T,
            np.full(num_nodes, 0.15 / num_nodes),
        )
        expected += zip(
            [course] * num_nodes,
            ids,
            counts.sum(axis=0),
            outgoing_counts.ravel(),
            scores,
        )

    ranked = rows(jobs.activity_flow_rank(spark, data_dir))
    assert [row[:4] for row in ranked] == [row[:4] for row in expected]
    assert [row[4] for row in ranked] == pytest.approx(
        [row[4] for row in expected], rel=1e-3
    )
    return ranked


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_flow_rank_solves_pagerank_equations(spark, request, tables):
    assert_solves_pagerank(spark, request.getfixturevalue(tables))


def test_flow_rank_handles_skewed_course_and_learner(spark, make_data):
    paths = {
        (1, 1): [1, 2, 2, 3, 1, 3, 2, 1, 4],
        (1, 2): [5],
        (1, 3): [3, 4],
        (2, 1): [1, 2],
        (3, 1): range(6),
    }
    log = [
        make_visit(activity, course_id=course, user_id=user, entered_ms=step * DAY_MS)
        for (course, user), path in paths.items()
        for step, activity in enumerate(path)
    ]
    data_dir = make_data(access_log=log + log[:3])
    with temporary_settings(spark, {MAX_GROUP_ROWS_SETTING: "4"}):
        join_based_ranks = assert_solves_pagerank(spark, data_dir)
    assert_same_rows(join_based_ranks, rows(jobs.activity_flow_rank(spark, data_dir)))


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_segments_form_four_near_optimal_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = sorted(to_tuples(run_sql(load_statement("learner_features"), data_dir)))
    log_features = np.log1p(np.array([row[3:] for row in features], dtype=float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    segments = rows(jobs.learner_segments(spark, data_dir))
    labels = np.array([row[3] for row in segments])
    actual_distances = np.array([row[4] for row in segments])
    assert [row[:3] for row in segments] == [row[:3] for row in features]
    assert set(labels) == {0, 1, 2, 3}
    assert actual_distances == pytest.approx(
        compute_distances(labels)[np.arange(len(labels)), labels], abs=1e-6
    )
    assert (compute_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert (actual_distances**2).sum() <= 1.02 * min(
        map(compute_kmeans_cost, range(30))
    )


def test_segments_do_not_depend_on_row_order(spark, awkward_dir, make_data):
    reversed_dir = make_data(
        **{
            name: read_records(awkward_dir, name)[::-1]
            for name in ("access_log", "video_lengths")
        }
    )
    labels = [
        rows(jobs.learner_segments(spark, data_dir).drop("distance"))
        for data_dir in (awkward_dir, reversed_dir)
    ]
    assert labels[0] == labels[1]


def test_segment_count_does_not_exceed_distinct_feature_vectors(spark, make_data):
    log = [
        make_visit(duration_s=seconds, user_id=user)
        for user, seconds in enumerate([10, 10, 10, 90, 90])
    ]
    segments = rows(jobs.learner_segments(spark, make_data(access_log=log)))
    assert [row[3] for row in segments] in ([0, 0, 0, 1, 1], [1, 1, 1, 0, 0])
    assert [row[4] for row in segments] == pytest.approx([0] * 5, abs=1e-9)


def assert_fits_rasch_model(spark, data_dir: str) -> None:
    submission_keys = {
        tuple(row.values())[:3] for row in read_records(data_dir, "submissions_export")
    }
    attempts = {
        (row["course_id"], row["user_id"], row["class_id"], row["activity_id"])
        for row in read_valid_visits(data_dir)
        if row["activity_type"] == "assignment"
    }
    assignments = sorted({(course, activity) for course, _, _, activity in attempts})
    param_index = {
        key: i
        for i, key in enumerate([*assignments, *{user for _, user, _, _ in attempts}])
    }
    design = np.zeros((len(attempts), len(param_index)))
    outcomes = np.zeros(len(attempts))
    for i, (course, user, class_id, activity) in enumerate(attempts):
        design[i, [param_index[user], param_index[course, activity]]] = 1, -1
        outcomes[i] = (user, class_id, activity) in submission_keys

    params = np.zeros(len(param_index))
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-design @ params))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(param_index)
        )
        params -= np.linalg.solve(
            hessian, design.T @ (probabilities - outcomes) + params
        )

    actual = rows(jobs.assignment_difficulty(spark, data_dir))
    counts = zip(assignments, -design.sum(axis=0), -outcomes @ design)
    assert [row[:4] for row in actual] == [
        (*assignment, num_attempts, num_successes)
        for assignment, num_attempts, num_successes in counts
    ]
    assert [row[4] for row in actual] == pytest.approx(
        params[: len(assignments)], abs=0.02
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_difficulties_match_dense_rasch_fit(spark, request, tables):
    assert_fits_rasch_model(spark, request.getfixturevalue(tables))


def test_difficulties_are_finite_when_all_or_no_learners_succeed(spark, make_data):
    log = [
        make_visit(activity, 60, "assignment", user_id=user)
        for user in range(600)
        for activity in (1, 2, 3)
    ]
    submissions = [make_submission(user, 1) for user in range(600)] + [
        make_submission(user, 2) for user in range(0, 600, 3)
    ]
    assert_fits_rasch_model(
        spark, make_data(access_log=log, submissions_export=submissions)
    )


def test_rasch_fit_converges_when_all_learners_attempt_all_assignments(
    spark, make_data
):
    pairs = [(user, activity) for user in range(150) for activity in range(100)]
    log = [
        make_visit(activity, 60, "assignment", user_id=user) for user, activity in pairs
    ]
    submissions = [
        make_submission(user, activity)
        for user, activity in pairs
        if (7 * user + 13 * activity) % 100 >= 27
    ]
    assert_fits_rasch_model(
        spark, make_data(access_log=log, submissions_export=submissions)
    )


def test_dropout_risk_outperforms_base_rate_on_held_out_learners(
    spark, large_sample_dir
):
    predictions = jobs.dropout_risk(spark, large_sample_dir).toPandas()
    assert predictions.risk.between(0, 1).all()
    labeled = predictions.dropna().astype({"dropped": bool})
    test_set = labeled[labeled.held_out]
    positive_scores = test_set.risk[test_set.dropped].to_numpy()
    negative_scores = test_set.risk[~test_set.dropped].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    brier_score = ((test_set.risk - test_set.dropped) ** 2).mean()
    baseline_brier_score = (
        (labeled.dropped[~labeled.held_out].mean() - test_set.dropped) ** 2
    ).mean()
    assert min(len(positive_scores), len(negative_scores)) >= 30
    assert auc >= 0.7 and brier_score < baseline_brier_score

    (metrics,) = rows(jobs.dropout_model_quality(spark, large_sample_dir))
    assert metrics == pytest.approx(
        (
            len(positive_scores),
            len(negative_scores),
            auc,
            brier_score,
            baseline_brier_score,
        ),
        abs=1e-9,
    )


def test_dropout_label_is_null_when_log_ends_before_horizon(spark, awkward_dir):
    log_end = max(
        row["entered_ms"] or 0 for row in read_records(awkward_dir, "access_log")
    )
    expected = []
    for learner, timeline in sorted(build_learner_timelines(awkward_dir).items()):
        horizon = timeline[0][0] + 42 * DAY_MS
        dropped = timeline[-1][0] < horizon if log_end >= horizon else None
        expected.append((*learner, timeline[0][0], dropped, learner[2] % 5 == 0))
    assert rows(jobs.dropout_risk(spark, awkward_dir).drop("risk")) == expected


def test_later_visits_of_held_out_learners_do_not_leak_into_risk_scores(
    spark, awkward_dir, make_data
):
    later_visits = [
        make_visit(
            course_id=course,
            class_id=class_id,
            user_id=user,
            entered_ms=timeline[0][0] + days * DAY_MS,
        )
        for (course, class_id, user), timeline in build_learner_timelines(
            awkward_dir
        ).items()
        for days in (21, 42)
        if user % 5 == 0 and timeline[0][0] < 1_630_000_000_000
    ]
    extended_dir = make_data(
        access_log=read_records(awkward_dir, "access_log") + later_visits
    )
    before, after = (
        [row[-1] for row in rows(jobs.dropout_risk(spark, data_dir))]
        for data_dir in (awkward_dir, extended_dir)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_dropout_risk_defaults_to_half_without_labels(spark, make_data):
    assert rows(jobs.dropout_risk(spark, make_data(access_log=[make_visit()]))) == [
        (1, 10, 1, 0, None, False, 0.5)
    ]


def validate_and_count_hits(spark, data_dir: str) -> tuple[int, int, int]:
    """Assert that all suggestions are valid candidates and return (learners, hits, popularity baseline hits)."""
    paths = {
        learner: list(dict.fromkeys(visit[1] for visit in timeline))
        for learner, timeline in build_learner_timelines(data_dir).items()
    }
    paths = {learner: path for learner, path in paths.items() if len(path) > 1}
    popularity = defaultdict(Counter)
    for (course, _, _), path in paths.items():
        popularity[course].update(path[:-1])

    suggestions = rows(jobs.next_activity_suggestions(spark, data_dir))
    assert [row[:4] for row in suggestions] == sorted(
        (*learner, path[-1]) for learner, path in paths.items()
    )
    hits = baseline_hits = 0
    for course, class_id, user, held_out_activity, suggested in suggestions:
        candidates = set(popularity[course]) - set(paths[course, class_id, user][:-1])
        assert (
            len(candidates.intersection(suggested))
            == len(suggested)
            == min(3, len(candidates))
        )
        hits += held_out_activity in suggested
        baseline_hits += (
            held_out_activity
            in sorted(
                candidates,
                key=lambda activity: (-popularity[course][activity], activity),
            )[:3]
        )
    return len(paths), hits, baseline_hits


def test_suggestions_outperform_popularity_baseline(spark, large_sample_dir):
    num_learners, hits, baseline_hits = validate_and_count_hits(spark, large_sample_dir)
    assert num_learners >= 500 and hits >= 1.3 * baseline_hits


def test_reported_hit_rates_match_reference_counts(
    spark, awkward_dir, large_scale_plans
):
    num_learners, hits, baseline_hits = validate_and_count_hits(spark, awkward_dir)
    (metrics,) = rows(jobs.suggestion_hit_rates(spark, awkward_dir))
    assert metrics == pytest.approx(
        (num_learners, hits / num_learners, baseline_hits / num_learners)
    )


def test_held_out_activity_is_excluded_from_training(spark, make_data):
    log = [
        make_visit(activity, user_id=user, entered_ms=activity)
        for user in (1, 2)
        for activity in (1, 2)
    ]
    suggestions = jobs.next_activity_suggestions(spark, make_data(access_log=log))
    assert rows(suggestions) == [(1, 10, 1, 2, []), (1, 10, 2, 2, [])]
