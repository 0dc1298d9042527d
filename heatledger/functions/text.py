"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving case and accents."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(strip_text(text), F.lit(""))
