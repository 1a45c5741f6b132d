"""Pieces for writing reference SQL over the tables: NaN-to-NULL projections.

The reference statements run in DuckDB with each table registered as a view
under its own name; they restate a job's result independently of its code.
"""

from __future__ import annotations

from strata.sources.schemas import SCHEMAS


def columns(table: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in SCHEMAS[table].split(",")]


def clean_select(table: str, exclude: tuple[str, ...] = ()) -> str:
    """SELECT list of ``table`` with NaN turned into NULL in double columns."""
    items = []
    for name, dtype in columns(table):
        if name in exclude:
            continue
        items.append(f"{no_nan(name)} AS {name}" if dtype == "double" else name)
    return ", ".join(items)


def no_nan(name: str) -> str:
    """The column with NaN turned into NULL."""
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
