"""Reference SQL, in DuckDB's dialect, that specifies the expected query results."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

GREAT_CIRCLE_KM_SQL = (
    "(2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians({2} - {0}) / 2), 2)"
    " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))))"
)


def render_specification(name: str) -> str:
    """Render the named SQL template as a self-contained statement.

    ``{{other}}`` expands to that file as a subquery, and ``distance_km(lat1, lon1, lat2, lon2)``
    expands to the great-circle distance computed from the four columns.
    """
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql = re.sub(
        r"distance_km\(([\w.,\s]+)\)",
        lambda match: GREAT_CIRCLE_KM_SQL.format(*match[1].split(",")),
        sql,
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_specification(match[1])})", sql
    )


def get_specification_names() -> set[str]:
    """Return the names of all SQL specifications, including shared subqueries."""
    return set(_SQL_FILES)
