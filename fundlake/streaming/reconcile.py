"""A continuously current price reconciliation of landed positions.

Report files and feed rows arrive on streams.  Each micro-batch:

1. parses its report files into positions, appended to a position log
   partitioned by batch id;
2. appends its quotes to a quote log partitioned by price month and batch id;
3. reduces its own quotes to days and merges them with the same days of the
   daily table, so a late quote revises its day and no earlier quote is read again;
4. re-reconciles the positions of the instruments it touched against the
   daily table and rewrites the result buckets holding them, keeping the
   other instruments' stored rows.

The logs' partitions belong to one batch, and the daily table and the result
get a new version that readers see once it is complete, so replaying a batch after a failure gives the same tables, and the
stream's checkpoint makes a restart resume after the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundlake.operators.prices import INSTRUMENT_KEYS, daily_prices
from fundlake.operators.reconcile import reconcile_prices
from fundlake.schema import POSITION_COLUMNS, PRICE_COLUMNS, POSITIONS_SCHEMA, RECONCILIATION_COLUMNS
from fundlake.session import ensure_checkpoint_dir
from fundlake.sources import store
from fundlake.sources.prices import conform_prices
from fundlake.sources.reports import parse_reports
from fundlake.sources.versions import VersionedTable
from fundlake.streaming.prices import add_quotes, daily_table

BUCKETS = 64
FILE_COLUMNS = ("file_id", "folder", "file_name", "size_bytes", "arrived_at")


def _bucket(n: int = BUCKETS):
    return F.pmod(F.xxhash64(*INSTRUMENT_KEYS), F.lit(n)).cast("int")


def _same_instrument(rows: DataFrame, touched: DataFrame, financial_type: str = "financial_type") -> Column:
    """Whether both name the same instrument; a missing class or symbol equals a missing one."""
    return rows[financial_type].eqNullSafe(touched["financial_type"]) & rows["symbol"].eqNullSafe(touched["symbol"])


def events(files: DataFrame, equity_stream: DataFrame, bond_stream: DataFrame) -> DataFrame:
    """One stream of file and quote events with a common schema."""
    quotes = conform_prices(equity_stream, bond_stream)
    file_part = files.select(
        F.lit("file").alias("kind"),
        *[F.col(c) for c in FILE_COLUMNS],
        *[F.lit(None).cast(quotes.schema[c].dataType).alias(c) for c in PRICE_COLUMNS],
    )
    quote_part = quotes.select(
        F.lit("quote").alias("kind"),
        *[F.lit(None).cast(files.schema[c].dataType).alias(c) for c in FILE_COLUMNS],
        *[F.col(c) for c in PRICE_COLUMNS],
    )
    return file_part.unionByName(quote_part)


def _positions_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("file_id", T.LongType())]
        + list(POSITIONS_SCHEMA.fields)
        + [T.StructField("batch_id", T.LongType())]
    )


def _quotes_schema(quotes: DataFrame) -> T.StructType:
    return T.StructType(
        list(quotes.schema.fields)
        + [T.StructField("price_month", T.DateType()), T.StructField("batch_id", T.LongType())]
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    report_lines: Callable[[], DataFrame],
    base: str,
    daily_prices_table: VersionedTable,
    results: VersionedTable,
    buckets: int = BUCKETS,
) -> None:
    tag = F.lit(batch_id).cast("long").alias("batch_id")
    files = batch.filter(F.col("kind") == "file").select(*FILE_COLUMNS)
    quotes = batch.filter(F.col("kind") == "quote").select(*PRICE_COLUMNS)

    parse = parse_reports(files, report_lines())
    new_positions = parse.positions_with_file().select("file_id", *POSITION_COLUMNS)
    store.replace_partitions(new_positions.select("*", tag), base + "/positions", ("batch_id",))
    store.replace_partitions(
        quotes.select("*", F.trunc("price_date", "month").alias("price_month"), tag),
        base + "/quotes",
        ("price_month", "batch_id"),
    )

    # What the batch brought, read back from the logs: nothing is parsed a second time.
    new_positions = store.read_or_empty(spark, base + "/positions", _positions_schema()).filter(F.col("batch_id") == batch_id)
    log = store.read_or_empty(spark, base + "/quotes", _quotes_schema(quotes))
    quotes = log.filter(F.col("batch_id") == batch_id).select(*PRICE_COLUMNS)
    if not quotes.isEmpty():
        add_quotes(daily_prices_table, daily_prices(quotes), batch_id)

    # Instruments this batch touched: new positions or new quotes.
    touched = (
        new_positions.select(*INSTRUMENT_KEYS)
        .unionByName(quotes.select(*INSTRUMENT_KEYS))
        .distinct()
        .withColumn("bucket", _bucket(buckets))
    )
    if touched.isEmpty() or not store.table_exists(spark, base + "/positions"):
        return
    ensure_checkpoint_dir(spark)
    touched = touched.checkpoint()
    positions = store.read_or_empty(spark, base + "/positions", _positions_schema())
    # A position may lack its symbol; it is reported unpriced like any other.
    positions = positions.join(touched, _same_instrument(positions, touched), "left_semi")
    daily = daily_prices_table.read()
    daily = daily.join(touched.select(*INSTRUMENT_KEYS), list(INSTRUMENT_KEYS), "left_semi")
    fresh = reconcile_prices(positions, daily, keep=["file_id"], ordered=False).withColumn(
        "bucket", _report_bucket(buckets)
    )
    # The touched buckets keep their other instruments' rows as stored.
    kept = results.read().join(touched.select("bucket").distinct(), "bucket", "left_semi")
    kept = kept.join(touched, _same_instrument(kept, touched, "fin_type"), "left_anti")
    results.replace(kept.select(*fresh.columns).unionByName(fresh), batch_id)


RESULT_SCHEMA = (
    "file_id bigint, source string, data_date date, symbol string, fin_type string, ref_price_date date, "
    "ref_price double, fund_price double, diff double, bucket int"
)


def result_table(spark: SparkSession, base: str) -> VersionedTable:
    """The reconciliation, replaced by buckets of instruments."""
    return VersionedTable(spark, base + "/reconciliation", RESULT_SCHEMA, ("bucket",))


def _report_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("fin_type"), F.col("symbol")), F.lit(buckets)).cast("int")


def start_reconciliation(
    files: DataFrame,
    equity_stream: DataFrame,
    bond_stream: DataFrame,
    report_lines: Callable[[], DataFrame],
    base: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start keeping ``base/reconciliation`` current from the three streams.

    ``buckets`` sets how finely the result is partitioned: a batch rewrites
    the buckets holding the instruments it touched.  ``report_lines`` is called in
    every batch, so lines that land later are found.  The value must stay the
    same across restarts.
    """
    spark = files.sparkSession
    daily, results = daily_table(spark, base + "/daily"), result_table(spark, base)
    stream = events(files, equity_stream, bond_stream)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, report_lines, base, daily, results, buckets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return result_table(spark, base).read().select("file_id", *RECONCILIATION_COLUMNS)
