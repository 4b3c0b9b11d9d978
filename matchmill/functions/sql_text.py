"""Helpers for safely building SQL expression strings."""

from collections.abc import Mapping


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def case_when(expr: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that selects the branch matching ``expr``, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {sql}" for value, sql in branches.items()
    )
    return f"CASE {expr} {when_clauses} END"
