"""Helpers for quoting SQL identifiers and literals and sanitizing catalog table names."""

import hashlib
import re


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return f"`{name.replace('`', '``')}`"


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def table_name(name: str) -> str:
    """Return the name if it is catalog-safe, otherwise a slug with a hash suffix for uniqueness."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:80]
    return f"t_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
