"""PageRank over the graph of learner transitions between activities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.pagerank import pagerank
from coursemill.operators.timeline import with_running_aggregates
from coursemill.plans.visits import filter_timed_visits
from coursemill.schemas import LEARNER_KEY


def activity_flow_rank(log: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each activity's incoming and outgoing transition counts and its PageRank within the course.

    A transition is two consecutive visits by a learner to different activities, regardless of the time gap.
    """
    order_by = ["entered_ms", "activity_id"]
    visits = with_running_aggregates(
        filter_timed_visits(log).withColumn("visit", F.struct(*order_by)),
        LEARNER_KEY,
        order_by,
        {"visit": F.max},
    )
    source = F.coalesce("visit_before.activity_id", "activity_id")
    target = F.col("activity_id")
    edges = visits.select(
        F.col("course_id").alias("graph"),
        source.alias("source"),
        target.alias("target"),
    )
    weighted_edges = edges.groupBy(*edges.columns).agg(
        F.count_if(F.col("source") != F.col("target")).alias("weight")
    )
    return pagerank(weighted_edges, damping).toDF(
        "course_id", "activity_id", "moves_in", "moves_out", "score"
    )
