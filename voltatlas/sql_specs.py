"""Load the ``.sql`` specs: DuckDB reference queries used to validate job results.

A spec refers to input tables by name. A ``{{name}}`` placeholder refers to the result of another spec.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_spec_names() -> list[str]:
    """Return the names of all SQL specs."""
    return list(_find_spec_files())


def render_spec_sql(name: str) -> str:
    """Return a spec's SQL with its dependencies recursively inlined as subqueries."""
    template = _find_spec_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_spec_sql(match[1])})", template
    )
