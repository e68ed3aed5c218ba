"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<query>.sql`` file runs over the raw tables registered as views under
their own names (txn_history, txn_messages, card_member, member_score,
zip_lines).  The test suite compares the Spark jobs with these statements.
Times parse only when the text is exactly ``dd-MM-yyyy HH:mm:ss``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """query name -> SQL text, for every .sql file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
