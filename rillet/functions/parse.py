"""Validation of delimited text without exceptions.

Bad input is either quarantined with a reason or, in strict mode, fails the
job with ``raise_error``; it is never silently turned into a wrong value.
Numbers are integers with an optional sign, after trimming U+0020 spaces,
and must fit the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """The integer in ``text`` (spaces trimmed), or null when it is not an
    integer that fits ``type_name``."""
    t = F.trim(_c(text))
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def is_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """True when ``text`` (spaces trimmed) is an integer that fits ``type_name``."""
    return F.coalesce(parse_integer(text, type_name).isNotNull(), F.lit(False))


def blank_or_integer(text: Column | str, type_name: str) -> Column:
    """True when ``text`` trimmed is empty or an integer that fits ``type_name``."""
    return (F.trim(_c(text)) == "") | is_integer(text, type_name)


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or null when all pass.

    Each check is (reason, condition that is True when the check fails).
    """
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def fail_if(reason: Column, what: Column) -> Column:
    """An always-true column that raises when ``reason`` is not null.

    Use in a filter for strict mode: ``df.where(fail_if(reason, id_text))``.
    """
    msg = F.concat(F.lit("bad record ("), reason, F.lit("): "), F.coalesce(what, F.lit("null")))
    return F.when(reason.isNotNull(), F.raise_error(msg)).otherwise(F.lit(True))
