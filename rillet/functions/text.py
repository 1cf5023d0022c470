"""Tokenising and field splitting with the semantics of a Java-style split.

Splitting ``"a b  "`` on a single space gives ``[a, b]`` (trailing empty
tokens are dropped), ``" a  b"`` gives ``["", a, "", b]`` (leading and inner
empty tokens are kept), ``""`` gives ``[""]`` and a string made only of the
separator gives ``[]``. Spark's own ``split`` keeps trailing empty tokens, so
the trailing run of separators is removed first. Everything stays a JVM-side
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _strip_trailing(col: Column, sep: str) -> Column:
    if sep == " ":
        # rtrim with no argument removes trailing U+0020 only.
        return F.rtrim(col)
    return F.regexp_replace(col, re.escape(sep) + r"+\z", "")


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` on every occurrence of the one-character ``sep``.

    Null stays null. See the module docstring for the empty-token rules.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = F.col(col) if isinstance(col, str) else col
    stripped = _strip_trailing(c, sep)
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def split_tokens(col: Column | str) -> Column:
    """Tokens of a text line: split on each U+0020 space, nothing else.

    Tabs, no-break and ideographic spaces and carriage returns stay inside
    tokens; there is no trimming, case folding or normalisation.
    """
    return split_fields(col, " ")


def token_rows(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
               pos_col: str = "pos", token_col: str = "token") -> DataFrame:
    """One row per token of ``line_col`` with its 0-based position.

    Null lines and lines of only spaces give no rows; an empty line gives one
    empty token. ``keep`` lists the input columns carried to every token row.
    """
    keep = list(keep or [])
    return df.select(*keep, F.posexplode(split_tokens(line_col)).alias(pos_col, token_col))


def has_visible_char(col: Column | str) -> Column:
    """True when the text holds a character above U+0020.

    A line made only of U+0000..U+0020 (spaces, tabs, carriage returns and
    other control characters) is blank; U+00A0 and U+3000 are not blank
    characters. Null gives null, so a filter drops null lines.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("[^\\x00-\\x20]")
