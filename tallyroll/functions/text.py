"""Text normalisation: feeds pad and re-case enumerations, so comparisons trim
surrounding white space and ignore case, and values are written back in their
canonical spelling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trimmed, lower-cased text used as a comparison key."""
    return F.lower(F.btrim(_col(c), F.lit(_BLANKS)))


def canonical(c: Column | str, allowed: Iterable[str]) -> Column:
    """The canonical spelling of an enumeration value, or NULL when it is not one."""
    key = clean(c)
    out = None
    for value in allowed:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def code_of(c: Column | str, allowed: Iterable[str]) -> Column:
    """The position (from 1) of an enumeration value among ``allowed``, or NULL.

    Numbers fit into the buffers of a hash aggregate; strings don't.
    """
    key = clean(c)
    out = None
    for code, value in enumerate(allowed, 1):
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def value_of(code: Column | str, allowed: Iterable[str]) -> Column:
    """The enumeration value that :func:`code_of` gave a position."""
    out = None
    for position, value in enumerate(allowed, 1):
        cond = _col(code) == position
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def is_null_or_allowed(c: Column | str, allowed: Iterable[str]) -> Column:
    """True when the value is NULL or one of ``allowed`` up to padding and case."""
    return _col(c).isNull() | canonical(c, allowed).isNotNull()
