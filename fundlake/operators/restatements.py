"""What landed reports would change in the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_KEYS = ("source", "data_date")
TOLERANCE = 1e-9  # of the larger amount


def _differs(a: str, b: str) -> Column:
    apart = F.abs(F.col(a) - F.col(b)) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, F.col(a).isNull() != F.col(b).isNull())


def restatements(stored: DataFrame, landed: DataFrame, replaced: DataFrame) -> DataFrame:
    """Instruments whose holding differs between the stored and the landed report.

    ``replaced`` names the reports (fund and date) that a load would replace;
    those without stored rows are new, not restated, and left out.  Exact
    repeats count once on each side.  Both sides are stacked and grouped once,
    so a missing class or symbol is a group like any other.
    """
    stored = stored.join(replaced, list(REPORT_KEYS), "left_semi").distinct()
    landed = landed.join(stored.select(*REPORT_KEYS).distinct(), list(REPORT_KEYS), "left_semi").distinct()
    amounts = ("quantity", "market_value")
    keys = [*REPORT_KEYS, "financial_type", "symbol"]
    sides = []
    for name, rows in (("stored", stored), ("landed", landed)):
        own = [F.col(c).alias(f"{name}_{c}") for c in amounts]
        sides.append(rows.select(*keys, F.lit(name).alias("side"), *own))
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    sums = [F.sum(f"{side}_{c}").alias(f"{side}_{c}") for c in amounts for side in ("stored", "landed")]
    groups = both.groupBy(*keys).agg(F.min("side").alias("first"), F.max("side").alias("last"), *sums)
    revised = _differs("stored_quantity", "landed_quantity") | _differs("stored_market_value", "landed_market_value")
    change = (
        F.when(F.col("last") == "landed", "added").when(F.col("first") == "stored", "removed").when(revised, "revised")
    )
    return groups.withColumn("change", change).filter("change is not null").select(
        *keys, "change", "stored_quantity", "landed_quantity", "stored_market_value", "landed_market_value"
    )
