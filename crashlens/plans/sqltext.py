"""SQL text that states what an analysis returns, used to check the DataFrame plans.

The statements are plain ANSI SQL over the raw tables registered under their own names. They run on Spark
SQL and on other engines alike, and they keep the literal many-to-many joins, so they are an independent
check on the pre-aggregated DataFrame plans.
"""

from __future__ import annotations

from crashlens import schema


def missing_sql(name: str, kind: str) -> str:
    """Condition for a missing value: null, or NaN in a column of type double."""
    return f"{name} IS NULL OR isnan({name})" if kind == "double" else f"{name} IS NULL"


def clean_view(table: str) -> str:
    """SELECT that cleans one table: rows without any value dropped, missing text to '', missing numbers to 0."""
    cols = schema.COLUMNS[table]
    fills = ", ".join(
        f"CASE WHEN {missing_sql(name, kind)} THEN {"''" if kind == 'string' else '0'} ELSE {name} END AS {name}"
        for name, kind in cols)
    present = " OR ".join(f"NOT ({missing_sql(name, kind)})" for name, kind in cols)
    return f"SELECT {fills} FROM {table} WHERE {present}"


def with_clean(*tables: str) -> str:
    """A WITH clause defining ``clean_<table>`` for each named table."""
    return "WITH " + ",\n".join(f"clean_{t} AS ({clean_view(t)})" for t in tables) + "\n"

