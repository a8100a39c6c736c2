"""Key normalisation for joins, groups and sorts between source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """The form under which the source systems consider two keys equal.

    The extracts come from systems that compare text ignoring case and trailing
    blanks, so ``'cu-1 '`` and ``'CU-1'`` name the same customer.  Stored values
    stay as they are; only joins, partitions and groups use this form.
    """
    return F.upper(F.rtrim(col(c)))
