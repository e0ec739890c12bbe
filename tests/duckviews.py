"""DuckDB connections with one view per table of a table folder, for statements of report results."""

from __future__ import annotations

import duckdb

TABLES = ("plans", "accounts", "subscriptions", "billing_invoices", "support_tickets", "team_members",
          "activity_logs", "onboarding_logs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
