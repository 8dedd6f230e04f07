"""Strict casts used when staged text is loaded into typed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RE = r"^[+-]?[0-9]+\z"


def int_ok(text: Column) -> Column:
    """True when text is an optional sign and digits within the 32-bit range."""
    return text.rlike(INT_RE) & text.try_cast("int").isNotNull()


def strict_int(text: Column) -> Column:
    """The 32-bit integer of the text, or null when it is not one."""
    return F.when(int_ok(text), text.try_cast("int"))


def last_path_segment(path: Column) -> Column:
    """The part after the last ``/`` (a file's base name, a URL's id)."""
    return F.substring_index(path, "/", -1)
