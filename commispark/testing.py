"""Helpers for testing jobs against reference SQL run by DuckDB.

``reference_sql(name)`` returns the reference SQL of a job, kept beside the
jobs in ``plans/sql``. ``run_reference(sql, root)`` runs it in DuckDB over the
Parquet tables of ``root``, each registered as a view under its table name.
``assert_same_rows`` compares two results as multisets of rows, with a
relative tolerance on floating-point values.
"""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql(name: str) -> str:
    return expand_sql((SQL_DIR / f"{name}.sql").read_text())


def expand_sql(sql: str) -> str:
    """``sql`` with the reference SQL of other jobs in place of their ``{{name}}``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: reference_sql(match[1]), sql)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_reference(sql: str, root: str):
    """Run ``sql`` in DuckDB over ``root``'s tables; returns a pandas DataFrame."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(df) -> list[tuple]:
    if isinstance(df, list):
        return [tuple(_norm(x) for x in r) for r in df]
    if hasattr(df, "collect"):
        return [tuple(_norm(x) for x in r) for r in df.collect()]
    records = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, bool):
            out.append((1, str(int(v))))
        elif isinstance(v, (int,)):
            out.append((1, f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual, expected, columns: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert two results hold the same rows (order ignored)."""
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count differs: {len(a)} != {len(e)}"
    a.sort(key=_key)
    e.sort(key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"column count differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if not _close(x, y, rel):
                name = columns[j] if columns else j
                raise AssertionError(f"row {i} column {name}: {x!r} != {y!r}\n{ra}\n{re_}")
