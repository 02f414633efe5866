"""Text helpers shared by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def utrim(c) -> Column:
    """Trim Unicode white space at both ends (Spark's plain trim keeps tabs and
    no-break spaces). A character-set trim, no regular expression."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))
