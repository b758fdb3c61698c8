"""Text formats of the BI layer: percent and millions labels.

Labels are built from exact decimals rounded half away from zero before
``format_number``, which on its own would round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(pct: Column, scale: int = 1) -> Column:
    """'7.3%' from a percentage already on the 0-100 scale."""
    return F.concat(F.format_number(F.round(pct, scale), scale), F.lit("%"))


def millions_label(amount: Column, scale: int, suffix: str) -> Column:
    """'$55.2M originated' from an exact decimal amount in dollars."""
    millions = F.round(amount.cast("decimal(24,2)") / F.lit(1000000).cast("decimal(7,0)"), scale)
    return F.concat(F.lit("$"), F.format_number(millions, scale), F.lit(f"M {suffix}"))
