"""Column expressions for key/value text records.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict decimal integer: optional sign, then ASCII digits and nothing else.
# \A and \z anchor the whole string; '$' would also match before a final newline.
INT_FORM = r"\A[+-]?[0-9]+\z"

# Mask applied to a 32-bit key before taking it modulo the part count, so that
# negative keys land in a non-negative part (-1 goes to part 1 of 3).
SIGN_MASK = 0x7FFFFFFF


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_key_value(line: str | Column, sep: str = "\t") -> tuple[Column, Column]:
    """Split a line at the first ``sep``: (text before it, everything after it).

    A line without the separator is all key with an empty value; later
    separators stay in the value. Neither part is ever null for a non-null line.
    """
    parts = F.split(_col(line), _regex_quote(sep), 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def strict_int(key: str | Column) -> Column:
    """The 32-bit integer a key spells, or null when the key is not strict decimal.

    Accepts '+7', '007' and '-0'; rejects white space, '7.0', '0x1f', non-ASCII
    digits, the empty string and values outside the 32-bit range.
    """
    k = _col(key)
    return F.when(k.rlike(INT_FORM), k.try_cast("int"))


def int_key_reason(key: str | Column) -> Column:
    """Why a key is not a strict 32-bit integer: 'empty', 'out_of_range',
    'not_integer', or null when it is valid."""
    k = _col(key)
    form = k.rlike(INT_FORM)
    return (
        F.when(k == "", F.lit("empty"))
        .when(~form, F.lit("not_integer"))
        .when(k.try_cast("int").isNull(), F.lit("out_of_range"))
    )


def hash_part(int_key: str | Column, parts: int) -> Column:
    """Part of a 32-bit key: (key AND 0x7fffffff) mod parts, as an int."""
    return (_col(int_key).bitwiseAND(F.lit(SIGN_MASK)) % F.lit(parts)).cast("int")


def bracket(c: str | Column, left: str = "[", right: str = "]") -> Column:
    """Wrap a text or number column in markers; numbers print in plain decimal."""
    return F.concat(F.lit(left), _col(c).cast("string"), F.lit(right))


def first_segment(key: str | Column) -> Column:
    """Key text up to its first '/', or the whole key when it has none."""
    return F.substring_index(_col(key), "/", 1)


def folder_day(path: str) -> Column:
    """The date of the first folder in ``path`` that is named 'dt=YYYY-MM-DD'
    after a day of the calendar; null without one."""
    folders = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    named = F.filter(folders, lambda f: f.rlike(r"^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    days = F.transform(named, lambda f: F.substring(f, 4, 10).try_cast("date"))
    return F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0))
