"""Point-in-time reference prices: what the feeds said at a given moment.

A position delivered at time ``T`` is reconciled with only the feed rows
received by ``T``.  Its reference day is the latest day on or before the
report date that had any row received by ``T``; its price is that day's
winning quote among the rows received by ``T``.  Both are found without a
range join:

1. *Which day.*  Each instrument-day's first receipt time is known.  An
   as-of lookup proposes the latest day on or before the report date; if that
   day was not yet known at ``T``, the key searches the earlier days in
   windows that grow fourfold per round.  Only unresolved keys take part in
   later rounds, and nearly all keys resolve in the first.
2. *Which quote.*  Within each instrument-day, quotes and query keys are
   sorted by receipt time and a running maximum of (time, price) is carried
   to each key: an as-of on receipt time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.asof import asof_lookup
from fundlake.operators.prices import INSTRUMENT_KEYS
from fundlake.session import ensure_checkpoint_dir

DAY = ("financial_type", "symbol", "price_date")


def known_price_day(keys: DataFrame, prices: DataFrame, first_window: int = 8) -> DataFrame:
    """For distinct ``financial_type, symbol, data_date, known_at`` keys, the
    latest price day on or before ``data_date`` with a row received by
    ``known_at`` (``ref_price_date``, null when none).

    The first round is an as-of lookup of the latest day; a key whose day was
    not yet known at ``known_at`` then searches the days before it in windows
    that grow fourfold per round (an equi-join on instrument and day), so the
    number of rounds grows with the logarithm of the gap, and every key ends
    exactly resolved.
    """
    spark = keys.sparkSession
    ensure_checkpoint_dir(spark)
    key_cols = [*INSTRUMENT_KEYS, "data_date", "known_at"]
    first_known = prices.groupBy(*DAY).agg(F.min("received_at").alias("first_known")).checkpoint()
    first_day = first_known.groupBy(*INSTRUMENT_KEYS).agg(F.min("price_date").alias("_first_day"))
    pending = keys.select(*key_cols).distinct()

    found = asof_lookup(
        pending.withColumn("_upto", F.col("data_date")), first_known, INSTRUMENT_KEYS, "_upto", "price_date",
        ["first_known"], "_day",
    )
    step = pending.join(found.withColumnRenamed("_upto", "data_date"), [*INSTRUMENT_KEYS, "data_date"], "left")
    settled = F.col("_day").isNull() | (F.col("first_known") <= F.col("known_at"))
    done = [step.filter(settled).select(*key_cols, F.col("_day").alias("ref_price_date"))]
    pending = step.filter(~settled).select(*key_cols, F.date_sub("_day", 1).alias("_upto")).checkpoint()

    window = first_window
    while not pending.isEmpty():
        live = pending.join(first_day, list(INSTRUMENT_KEYS), "left")
        exhausted = F.col("_first_day").isNull() | (F.col("_upto") < F.col("_first_day"))
        done.append(live.filter(exhausted).select(*key_cols, F.lit(None).cast("date").alias("ref_price_date")))
        live = live.filter(~exhausted).drop("_first_day")
        days = live.select(
            *key_cols, F.explode(F.sequence(F.date_sub("_upto", window - 1), F.col("_upto"))).alias("price_date")
        )
        hits = (
            days.join(first_known, list(DAY))
            .filter(F.col("first_known") <= F.col("known_at"))
            .groupBy(*key_cols)
            .agg(F.max("price_date").alias("ref_price_date"))
        )
        step = live.join(hits, key_cols, "left")
        done.append(step.filter(F.col("ref_price_date").isNotNull()).select(*key_cols, "ref_price_date"))
        pending = step.filter(F.col("ref_price_date").isNull()).select(
            *key_cols, F.date_sub("_upto", window).alias("_upto")
        ).checkpoint()
        window *= 4
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def known_day_price(day_keys: DataFrame, prices: DataFrame) -> DataFrame:
    """For ``financial_type, symbol, ref_price_date, known_at`` keys, the
    day's winning quote (latest time, then highest price, null lowest) among
    rows received by ``known_at``."""
    keys = day_keys.filter(F.col("ref_price_date").isNotNull()).select(
        *INSTRUMENT_KEYS, F.col("ref_price_date").alias("price_date"), F.col("known_at").alias("_at"),
        F.lit(1).alias("_side"), F.lit(None).cast("struct<price_time:timestamp_ntz,price:double>").alias("_q"),
    ).distinct()
    quotes = prices.select(
        *DAY, F.col("received_at").alias("_at"), F.lit(0).alias("_side"),
        F.struct(F.col("price_time").cast("timestamp_ntz").alias("price_time"), "price").alias("_q"),
    )
    # Quotes received at the key's moment count as known: they sort first.
    running = Window.partitionBy(*DAY).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = quotes.unionByName(keys).withColumn("_best", F.max("_q").over(running))
    return best.filter(F.col("_side") == 1).select(
        *INSTRUMENT_KEYS,
        F.col("price_date").alias("ref_price_date"),
        F.col("_at").alias("known_at"),
        F.col("_best.price").alias("ref_price"),
    )


def reconcile_as_known(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Reconcile non-cash ``positions`` (with ``known_at``, the arrival time of
    their report) against the feed rows received by then."""
    ensure_checkpoint_dir(positions.sparkSession)
    # The positions feed several rounds; materialise them once.
    rows = positions.filter(F.col("financial_type").isNotNull() & (F.col("financial_type") != "CASH")).checkpoint()
    keys = rows.select(*INSTRUMENT_KEYS, "data_date", "known_at")
    days = known_price_day(keys, prices)
    quotes = known_day_price(days, prices)
    resolved = days.join(quotes, [*INSTRUMENT_KEYS, "ref_price_date", "known_at"], "left")
    joined = rows.join(resolved, [*INSTRUMENT_KEYS, "data_date", "known_at"], "left")
    return joined.select(
        "file_id",
        "source",
        "data_date",
        "symbol",
        F.col("financial_type").alias("fin_type"),
        "ref_price_date",
        "ref_price",
        F.col("price").alias("fund_price"),
        (F.col("price") - F.col("ref_price")).alias("diff"),
    )
