"""Quoting and escaping of identifiers and literals in SQL expressions."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote ``name`` as a single column, field or table identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    if text is None:
        return "string(NULL)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
