"""Derived labels used by the reports: age band and operating system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from userfeed.schema import AGE_BANDS, OS_RULES, OTHER_OS, OVERFLOW_BAND

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def age_band(age: Column | str, bands=AGE_BANDS, overflow: str = OVERFLOW_BAND) -> Column:
    """Label of the band holding ``age``; NULL, negative and high ages get ``overflow``."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, lo, hi in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(overflow))


def ascii_lower(text: Column) -> Column:
    """Fold only A-Z to lower case; every other character stays as it is."""
    return F.translate(text, _UPPER, _LOWER)


def classify_user_agent(agent: Column | str, rules=OS_RULES, other: str = OTHER_OS) -> Column:
    """First rule whose substring occurs in ``agent`` (ASCII case folded), else ``other``."""
    agent = F.col(agent) if isinstance(agent, str) else agent
    folded = ascii_lower(agent)
    expr = None
    for needle, label in rules:
        cond = F.instr(folded, needle.translate(str.maketrans(_UPPER, _LOWER))) > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(other))
