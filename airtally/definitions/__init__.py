"""DuckDB reference implementations that the tests compare the Spark queries against.

Each query's reference SQL is next to its code, in ``sql/<query>.sql``. It favours clarity over
scalability, using range joins, correlated subqueries and recursion where the Spark code is
optimized. Shared SQL fragments live in this directory. ``${name}`` includes a fragment, and
``${name(text)}`` also substitutes ``text`` for its ``$1`` placeholder.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")
_COMMENT = re.compile(r"^\s*--.*\n", re.MULTILINE)


def _render_sql_template(path: Path, argument: str | None = None) -> str:
    sql = _COMMENT.sub("", path.read_text(encoding="utf-8")).strip()
    if argument is not None:
        sql = sql.replace("$1", argument)
    return _PLACEHOLDER.sub(
        lambda match: _render_sql_template(
            _SHARED_SQL_DIR / f"{match[1]}.sql", match[2]
        ),
        sql,
    )


def load_definitions(root: Path = _SHARED_SQL_DIR.parent) -> dict[str, str]:
    """Load the rendered reference SQL from the packages under ``root``, keyed by query name."""
    return {
        path.stem: _render_sql_template(path)
        for path in sorted(root.glob("*/sql/*.sql"))
    }
