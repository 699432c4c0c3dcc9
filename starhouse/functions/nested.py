"""Expressions over parsed documents: repeated children and JSON paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def first_child(c) -> Column:
    """First element of a repeated child list (``name[1]``); NULL when empty."""
    return F.try_element_at(_col(c), F.lit(1))


def last_child(c) -> Column:
    """Last element of a repeated child list (``population[last()]``)."""
    return F.try_element_at(_col(c), F.lit(-1))


def or_empty(c) -> Column:
    """A missing repeated child list as an empty list."""
    return F.coalesce(_col(c), F.array().cast("array<string>"))


def size_or_zero(c) -> Column:
    """Number of elements, 0 for a missing list (whatever the session's
    legacy size-of-NULL setting)."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


def concat_children(c) -> Column:
    """All texts of a repeated child concatenated with no separator."""
    return F.array_join(or_empty(c), "")


def join_attribute(array_of_structs, field: str, sep: str = " ") -> Column:
    """One attribute of each repeated child, joined by ``sep``."""
    return F.array_join(F.transform(_col(array_of_structs), lambda x: x[field]), sep)


def json_text(variant, path: str) -> Column:
    """A JSON scalar at ``path`` as text; NULL when missing or JSON null."""
    return F.try_variant_get(_col(variant), path, "string")


def json_elements(variant, path: str = "$") -> Column:
    """Elements of the JSON array at ``path``; NULL when it is not an array."""
    return F.try_variant_get(_col(variant), path, "array<variant>")
