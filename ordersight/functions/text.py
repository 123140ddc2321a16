"""Text clean-up expressions: white space, literal prefixes, hidden nulls, recodes."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the en quad to hair space range, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space. Spark's `trim` removes only the plain space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Those of them that take one byte.
ASCII_WHITE_SPACE = "\u0009\u000a\u000b\u000c\u000d\u0020"

# The text the export writes for a missing value (after stripping).
HIDDEN_NULL = "NaN"


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    Spark compares a text's ends with every character to remove, so text
    without wide characters, which can only have the short ones, is given those.
    """
    col = F.col(c) if isinstance(c, str) else c
    narrow = F.octet_length(col) == F.length(col)
    return F.btrim(col, F.when(narrow, F.lit(ASCII_WHITE_SPACE)).otherwise(F.lit(WHITE_SPACE)))


def remove_literal(c: Column | str, text: str) -> Column:
    """Remove every occurrence of a literal text (not a pattern), case-sensitive."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(text), F.lit(""))


def null_if_token(c: Column | str, token: str = HIDDEN_NULL) -> Column:
    """Null where the whole value equals the token exactly, else the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(token))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in the mapping; other values and nulls are kept.

    Values are compared whole and mapped once, so a new value that is itself
    in the mapping stays as it is. Other values and nulls pass unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def factor_label(prefix: str, c: Column | str) -> Column:
    """Prefix a value, such as 'Traffic: ' + traffic; a null value gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), col)
