"""String normalization for category lists and domain names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with Unicode's White_Space property. Spark's default trim strips U+0020 only.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into an array, keeping empty items. Null input yields one empty item."""
    return F.split(F.coalesce(text, F.lit("")), re.escape(separator))


def bare_domain(name: Column | str) -> Column:
    """Normalize to a lowercase hostname without surrounding spaces, scheme, path, ``www.`` or trailing dot."""
    address = F.regexp_replace(F.lower(F.trim(name)), r"\Ahttps?://", "")
    return F.regexp_replace(F.substring_index(address, "/", 1), r"\Awww\.|\.\z", "")
