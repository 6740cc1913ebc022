"""Reference SQL (DuckDB dialect) stating what several queries return, for testing.

Each file is named for the table it computes. Files may read the raw tables by name and the
derived relations listed in DEPENDS, which `statement` inlines as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Derived relations a statement reads, in the order they must be defined.
DEPENDS = {
    "rolling_stats": ["games"],
    "recent_form": ["games"],
    "win_streak": ["games"],
    "rest_days": ["games"],
    "elo_rating": ["games"],
}
_RELATION_FILE = {"games": "clean_games"}


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The standalone statement for `name`, its derived inputs inlined."""
    deps = DEPENDS.get(name, [])
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_RELATION_FILE.get(d, d))}\n)" for d in deps)
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ctes + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    if body.upper().startswith("WITH"):
        return "WITH " + ctes + ",\n" + body[len("WITH"):].lstrip()
    return "WITH " + ctes + "\n" + body


# Statements over the raw tables alone.
STANDALONE = ["clean_games", "incremental_merge", "table_overwrite_append"]


def names() -> list[str]:
    return STANDALONE + list(DEPENDS)
