"""Helpers for building columns from SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, e.g. ``named_columns(posting_count="count(*)")``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
