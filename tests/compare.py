"""Helpers to compare a job's rows with rows from reference SQL."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("predictions_2017", "properties_2017", "airconditioningtype", "architecturalstyletype",
          "buildingclasstype", "heatingorsystemtype", "propertylandusetype", "storytype",
          "typeconstructiontype", "mall_customers", "measurements", "species")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets (floats within tolerance),
    else a description of the first difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {x} vs {y}"
            elif u != v:
                return f"value differs: {x} vs {y}"
    return None
