"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("n", format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        return ("m", tuple(sorted((canon(k), canon(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return ("s", tuple(canon(v) for v in value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(canon(v) for v in value))
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def _duck_canon(value, is_map: bool):
    """DuckDB returns maps and structs as dicts; the column type tells them apart."""
    if isinstance(value, dict):
        if is_map:
            return ("m", tuple(sorted((canon(k), canon(v)) for k, v in value.items())))
        return ("s", tuple(_duck_canon(v, False) for v in value.values()))
    if isinstance(value, list):
        return ("l", tuple(_duck_canon(v, False) for v in value))
    return canon(value)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    maps = [str(d[1]).upper().startswith("MAP") for d in cur.description]
    rows = [tuple(_duck_canon(v, m) for v, m in zip(row, maps)) for row in cur.fetchall()]
    return names, rows


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_left}\nonly in sql ({sum((b - a).values())}): {only_right}"
