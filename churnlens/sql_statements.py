"""DuckDB SQL that states what a report returns, kept beside each operator module as ``<report>.sql``.

The SQL runs over views named after the tables (``accounts``,
``subscriptions``, ...) and serves as an independent statement of the
report's definition in tests.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("churnlens.operators", "churnlens.sources", "churnlens.plans", "churnlens.streaming")


def sql_texts() -> dict[str, str]:
    """``{report name: SQL text}`` for every ``<report>.sql`` file shipped with the package."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def sql_text(name: str) -> str:
    return sql_texts()[name]
