"""Label expressions.

The repair removes one final period and then the spaces around the value; nothing else. It is written with
``endswith``/``substr`` rather than a ``\\.$`` pattern because Java's ``$`` also matches before a final line
break, which would strip the period from ``'>50K.\\n'``. ``trim`` removes only U+0020, so tabs and line breaks
stay, as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_period(c) -> Column:
    """Remove one '.' if it is the last character; NULL stays NULL."""
    c = _col(c)
    return F.when(c.endswith("."), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def repaired_label(c) -> Column:
    """Drop one final '.', then strip leading and trailing spaces (U+0020 only)."""
    return F.trim(strip_final_period(c))


def needs_repair(c) -> Column:
    """True for values the repair may change: a final '.' or white space at either end."""
    return _col(c).rlike(r"\.$|^\s+|\s+$")


def normalized_label(c) -> Column:
    """Case-insensitive label for profiling: drop one final '.', upper-case, then strip spaces."""
    return F.trim(F.upper(strip_final_period(c)))


def exact_flag(c, value) -> Column:
    """1 when the column equals ``value`` exactly, else 0; NULL gives 0 (two-valued, as a pandas comparison)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("long")
