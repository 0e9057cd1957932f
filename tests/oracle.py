"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

from voltaic.sources.tables import PROJECT_TABLES


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*PROJECT_TABLES, "model_answers", "vehicle_signals"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


_FINAL_ORDER = re.compile(r"ORDER BY[^()]*$", re.IGNORECASE)


def assert_same(spark_df, con, sql: str, ordered: bool | None = None) -> None:
    """Rows of ``spark_df`` equal the SQL result, in order when the SQL ends with ORDER BY."""
    if ordered is None:
        ordered = bool(_FINAL_ORDER.search(sql.strip()))
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    assert ref_cols == columns, f"columns differ: {ref_cols} vs {columns}"
    zoned = [d[0] for d in ref.description if "TIME ZONE" in str(d[1]).upper()]
    assert not zoned, f"reference SQL returns zone-aware timestamps in {zoned}"
    want = rows_of([dict(zip(ref_cols, r)) for r in ref.fetchall()], columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
