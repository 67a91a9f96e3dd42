"""Load the reference queries (`.sql` files in DuckDB's dialect) that define each job's expected output.

They are written for clarity rather than scale, and the tests compare each job with its reference query. A file can
declare dependencies in a comment such as `-- uses: visits, learner_features`, and these are included as CTEs. An
alias such as `-- uses: merged_users as stored_users` makes later references to `stored_users` read `merged_users`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the query in `<name>.sql`, recursively including its dependencies as CTEs."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        dep.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep[-1]} AS (\n{load_statement(dep[0])}\n)" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
