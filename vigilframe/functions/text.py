"""String helpers shared by all stages, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string. Spark's trim() removes only spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Characters with a meaning in Java regular expressions, escaped to match literally.
_REGEX_SPECIAL = r"([\\\^\$\.\|\?\*\+\(\)\[\]\{\}])"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (all Unicode white space, like str.strip)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def regex_escape(c: Column) -> Column:
    """Escape a text column so it can be spliced into a regular expression literally."""
    return F.regexp_replace(c, _REGEX_SPECIAL, r"\\$1")


def non_blank(c: Column) -> Column:
    """True when the text is non-null and not empty after stripping."""
    return c.isNotNull() & (strip(c) != "")


def sql_str(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
