"""DuckDB SQL stating what some jobs return, over the raw tables registered as views.

Each statement lives in ``sql/<job name>.sql`` beside this module; a
``{payment_fact}`` or ``{order_fact}`` line stands for the shared prefix in
``sql/_payment_fact.sql.part`` or ``sql/_order_fact.sql.part``.  They are an independent second
implementation used by the tests to check the Spark jobs; the jobs never run
them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql() -> dict[str, str]:
    prefixes = {
        "{payment_fact}": (SQL_DIR / "_payment_fact.sql.part").read_text(),
        "{order_fact}": (SQL_DIR / "_order_fact.sql.part").read_text(),
    }
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        text = p.read_text()
        for marker, prefix in prefixes.items():
            text = text.replace(marker, prefix.rstrip().rstrip(";"))
        out[p.stem] = text
    return out
