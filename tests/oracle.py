"""Compare a Spark result with reference SQL run by DuckDB over the same tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` in both directions), after normalising
floating values to 6 decimals, decimals to doubles and timestamps to UTC.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = [
    "ratings", "activity", "activity_messages", "rack_events", "logins", "grades", "salaries",
    "payment_messages", "text_lines", "room_readings", "style_dim",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_expr(name: str, dtype: str) -> str:
    q = f'"{name}"'
    t = dtype.upper()
    if t in ("DOUBLE", "FLOAT", "REAL"):
        return f"round({q}, 6) AS {q}"
    if t.startswith("DECIMAL"):
        return f"round(CAST({q} AS DOUBLE), 6) AS {q}"
    if t == "TIMESTAMP" or t.startswith("TIMESTAMP WITH") or t == "TIMESTAMPTZ":
        return f"CAST({q} AS TIMESTAMPTZ) AS {q}"
    if t.startswith("MAP"):
        return f"list_sort(map_entries({q})) AS {q}"
    if t in ("INTEGER", "BIGINT", "SMALLINT", "TINYINT", "HUGEINT"):
        return f"CAST({q} AS BIGINT) AS {q}"
    return q


def _normalised(con, relation_sql: str) -> str:
    desc = con.sql(relation_sql).description
    types = con.sql(f"DESCRIBE {relation_sql}").fetchall()
    cols = ", ".join(_norm_expr(c[0], c[1]) for c in types)
    return f"SELECT {cols} FROM ({relation_sql})" if desc else relation_sql


def assert_matches_sql(df, base_dir: str, sql: str) -> None:
    out = tempfile.mkdtemp(prefix="rillet-oracle-")
    df.write.mode("overwrite").parquet(out + "/got")
    con = duck(base_dir)
    expected_cols = con.sql(sql).columns
    assert df.columns == expected_cols, f"columns {df.columns} != {expected_cols}"
    got = _normalised(con, f"SELECT * FROM read_parquet('{out}/got/*.parquet')")
    want = _normalised(con, sql)
    n_got = con.sql(f"SELECT count(*) FROM ({got})").fetchall()[0][0]
    n_want = con.sql(f"SELECT count(*) FROM ({want})").fetchall()[0][0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    extra = con.sql(f"({got}) EXCEPT ALL ({want}) LIMIT 3").fetchall()
    missing = con.sql(f"({want}) EXCEPT ALL ({got}) LIMIT 3").fetchall()
    assert not extra and not missing, f"unexpected rows {extra}; missing rows {missing}"
