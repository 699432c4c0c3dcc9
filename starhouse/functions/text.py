"""Text expressions: key normalization, blank handling, tokens and file names.

All are JVM-side Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ColumnOrName = Column | str


def _col(c: _ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: _ColumnOrName) -> Column:
    """Matching key for names and codes: outer spaces removed, then upper case.

    Spark's ``upper`` applies the full Unicode case mapping, so ``ß`` matches
    ``SS``. Empty keys become NULL so they never match anything.
    """
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def strip_whitespace(c: _ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: _ColumnOrName) -> Column:
    """Strip white space and turn the empty result into NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))


def base_name(c: _ColumnOrName) -> Column:
    """File name after the last '/'."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def token_list(c: _ColumnOrName) -> Column:
    """Upper-cased, space-separated tokens with empty and repeated ones dropped."""
    return F.array_distinct(F.array_remove(F.split(F.upper(_col(c)), " "), ""))


def tokens_with_repeats(c: _ColumnOrName) -> Column:
    """Upper-cased, space-separated tokens, empty ones dropped, repeats kept."""
    return F.array_remove(F.split(F.upper(_col(c)), " "), "")


def has_token(list_col: _ColumnOrName, token: _ColumnOrName) -> Column:
    """Whole-token test on a space-separated list (padded substring search)."""
    return F.instr(F.concat(F.lit(" "), _col(list_col), F.lit(" ")),
                   F.concat(F.lit(" "), _col(token), F.lit(" "))) > 0


def token_count(c: _ColumnOrName) -> Column:
    """Number of maximal runs of non-space characters."""
    return F.regexp_count(_col(c), F.lit("[^ ]+"))


def strip_lines_containing(c: _ColumnOrName, marker: str) -> Column:
    """Remove every whole line (with its line break) that contains ``marker``."""
    quoted = marker.replace("\\", "\\\\").replace("$", "\\$")
    pattern = r"(?m)^[^\n]*" + _regex_escape(quoted) + r"[^\n]*(\n|$)"
    return F.regexp_replace(_col(c), pattern, "")


def _regex_escape(text: str) -> str:
    specials = set(".^$*+?{}[]|()\\")
    return "".join("\\" + ch if ch in specials else ch for ch in text)
