"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def email_norm(c) -> Column:
    """E-mail key: surrounding white space removed, lower-cased; NULL when the
    address is NULL or empty after trimming."""
    norm = F.lower(strip_unicode_space(c))
    return F.when(norm != F.lit(""), norm)
