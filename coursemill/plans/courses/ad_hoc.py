"""Ad hoc reports from caller-supplied Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Per class and activity of a given type, count submissions, those with a given self-check answer, and solutions.
COMPLETION_COUNTS_SQL = """
WITH completion AS (
    SELECT class_id, activity_id, count(*) AS person_completed, count_if(self_check = :answer) AS with_answer
    FROM student_works
    GROUP BY class_id, activity_id
),
wanted AS (SELECT DISTINCT activity_id FROM activities WHERE activity_type = :activity_type),
published AS (SELECT activity_id, count(*) AS solution_count FROM solutions GROUP BY activity_id),
counted AS (
    SELECT activity_id, coalesce(solution_count, 0) AS solution_count
    FROM wanted LEFT JOIN published USING (activity_id)
)
SELECT completion.*, solution_count
FROM completion JOIN counted ON completion.activity_id <=> counted.activity_id
"""
COMPLETION_COUNTS_PARAMETERS = {"activity_type": "assignment", "answer": "same"}


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run `sql` with `tables` exposed as named CTEs, visible only to this query.

    Each `:name` marker is bound after parsing, which prevents SQL injection through parameter values.
    """
    if not tables:
        return spark.sql(sql, args=dict(parameters))
    ctes = ", ".join(f"{name} AS (FROM {{{name}}})" for name in tables)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({query}\n)", args=dict(parameters), **tables)
