"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_sql(part: str, total: str) -> str:
    basis_points = f"(20000 * {part} + {total}) DIV nullif(2 * {total}, 0)"
    return f"CAST(({basis_points}) * 0.01 AS DECIMAL(15, 2))"


def percentage(part: str, total: str) -> Column:
    """Return 100 * part / total rounded half up to two decimal places, or null if `total` is zero.

    Integer arithmetic rounds ties exactly: 201 of 20,000 is 1.01, where floats may give 1.00.
    """
    return F.expr(percentage_sql(part, total))
