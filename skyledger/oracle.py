"""Reference SQL for the queries, runnable on DuckDB over the raw tables.

Each file in ``skyledger/plans/sql`` is one SELECT named for what it
computes.  A first comment line ``-- needs: a, b`` names the other files it
reads as tables; ``query_sql`` inlines those as common table expressions,
dependencies first, so the result is one self-contained statement over the
three raw tables ``flight_records``, ``airport_directory`` and
``weather_observations``.  The test suite compares each Spark query with
its statement.
"""

from __future__ import annotations

from importlib import resources

# Statements that are building blocks only, not answers to a query.
PARTS = {
    "typed_flights", "typed_weather", "fact", "weather_asof", "traffic_groups",
    "study_weather_cancellations",
}


def _text(name: str) -> str:
    return resources.files("skyledger.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    files = resources.files("skyledger.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--")).strip()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(_text(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def query_sql(name: str) -> str:
    """The self-contained statement for ``name``."""
    deps = _order(name, [])
    body = _body(_text(name))
    if not deps:
        return body
    ctes = [f"{d} AS (\n{_body(_text(d))}\n)" for d in deps]
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


ORACLE_SQL = {n: query_sql(n) for n in names() if n not in PARTS}
