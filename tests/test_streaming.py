"""Streaming jobs fed in chunks, restarted between chunks, end equal to the batch results."""

from __future__ import annotations

import collections

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlake.operators.prices import daily_prices, latest_prices
from fundlake.operators.reconcile import reconcile_prices
from fundlake.plans import context
from fundlake.sources.reports import parse_reports
from fundlake.sources.tables import read_table
from fundlake.streaming import ingest, reconcile, prices as stream_prices
from fundlake.streaming.sources import directory_stream

from .conftest import table_folder

CHUNKS = 3


def bag(df):
    return collections.Counter(tuple((x is None, str(x)) for x in r) for r in df.collect())


def land_in_chunks(df, order_col: str, path: str, chunk: int) -> None:
    """Append the ``chunk``-th third of ``df`` (by ``order_col``) to ``path``."""
    ranked = df.withColumn("_n", F.ntile(CHUNKS).over(Window.orderBy(order_col)))
    ranked.filter(F.col("_n") == chunk + 1).drop("_n").coalesce(1).write.mode("append").parquet(path)


def test_streaming_prices_with_restarts(spark, tmp_path):
    folder = table_folder("odd")
    eq, bd = read_table(spark, folder, "equity_prices"), read_table(spark, folder, "bond_prices")
    daily_path, latest_path = str(tmp_path / "daily"), str(tmp_path / "latest")
    for chunk in range(CHUNKS):
        land_in_chunks(eq, "received_at", str(tmp_path / "eq"), chunk)
        land_in_chunks(bd, "received_at", str(tmp_path / "bd"), chunk)
        for start, path, ck in (
            (stream_prices.start_daily_prices, daily_path, "ck_daily"),
            (stream_prices.start_latest_prices, latest_path, "ck_latest"),
        ):
            query = start(
                directory_stream(spark, str(tmp_path / "eq"), eq.schema),
                directory_stream(spark, str(tmp_path / "bd"), bd.schema),
                path,
                str(tmp_path / ck),
            )
            query.awaitTermination()
    daily = daily_prices(context.prices(spark, folder))
    assert bag(stream_prices.read_daily(spark, daily_path)) == bag(daily)
    assert bag(stream_prices.read_latest(spark, latest_path)) == bag(latest_prices(daily, "9999-12-31"))


def test_streaming_ingest_and_reconciliation_with_restarts(spark, tmp_path):
    folder = table_folder("odd")
    files = read_table(spark, folder, "report_files")
    lines = read_table(spark, folder, "report_lines")
    # A made-up position without a symbol joins a file that loads.
    headers = lines.filter("line_no = 1 and line = 'FINANCIAL TYPE,SYMBOL,SECURITY NAME,SEDOL,PRICE,QUANTITY,REALISED P/L,MARKET VALUE'")
    accepted = context.reports(spark, folder).positions_with_file().select("file_id").distinct()
    chosen = headers.join(accepted, "file_id", "left_semi").agg(F.min("file_id").alias("file_id"))
    added = chosen.select("file_id", F.lit(9999).alias("line_no"), F.lit("Equities,,Nameless,,5,2,0,10").alias("line"))
    lines = lines.unionByName(added.filter("file_id is not null"))
    eq, bd = read_table(spark, folder, "equity_prices"), read_table(spark, folder, "bond_prices")
    out_ingest, out_recon = str(tmp_path / "ingest"), str(tmp_path / "recon")
    for chunk in range(CHUNKS):
        land_in_chunks(files, "arrived_at", str(tmp_path / "files"), chunk)
        land_in_chunks(eq, "received_at", str(tmp_path / "eq"), chunk)
        land_in_chunks(bd, "received_at", str(tmp_path / "bd"), chunk)
        ingest.start_report_ingest(
            directory_stream(spark, str(tmp_path / "files"), files.schema), lambda: lines, out_ingest, str(tmp_path / "ck_i")
        ).awaitTermination()
        reconcile.start_reconciliation(
            directory_stream(spark, str(tmp_path / "files"), files.schema),
            directory_stream(spark, str(tmp_path / "eq"), eq.schema),
            directory_stream(spark, str(tmp_path / "bd"), bd.schema),
            lambda: lines,
            out_recon,
            str(tmp_path / "ck_r"),
        ).awaitTermination()
    parse = parse_reports(files, lines)
    assert parse.positions().filter("symbol is null and security_name = 'Nameless'").count() == 1
    assert bag(ingest.ingested_positions(spark, out_ingest)) == bag(parse.positions())
    # Rejects were written per batch as files arrived.
    rejected = spark.read.parquet(out_ingest + "/rejected").drop("batch_id")
    assert bag(rejected.select(*parse.rejected_files().columns)) == bag(parse.rejected_files())
    want = reconcile_prices(
        parse.positions_with_file(), context.daily(spark, folder), keep=["file_id"], ordered=False
    ).select("file_id", "source", "data_date", "symbol", "fin_type", "ref_price_date", "ref_price", "fund_price", "diff")
    assert bag(reconcile.read_reconciliation(spark, out_recon)) == bag(want)


def test_late_quotes_revise_stored_days_without_earlier_quotes(spark, tmp_path):
    # Made-up quotes: a late one that wins its day, one that does not, and one without a price.
    schema = "financial_type string, symbol string, price_date date, price_time timestamp_ntz, price double"
    quotes = spark.sql("""
        select 'Equities' financial_type, s symbol, date(t) price_date, cast(t as timestamp_ntz) price_time, cast(p as double) price, b
        from values ('A', '2024-01-02 10:00:00', 5, 0), ('A', '2024-01-02 16:00:00', 6, 1), ('A', '2024-01-03 16:00:00', 7, 0),
          ('A', '2024-01-03 09:00:00', 8, 1), ('B', '2024-01-02 10:00:00', 1, 0), ('B', '2024-01-02 10:00:00', null, 1),
          ('B', '2024-02-02 10:00:00', 2, 1) as q(s, t, p, b)
    """)
    table = stream_prices.daily_table(spark, str(tmp_path / "daily"))
    for batch in (0, 1, 1):  # the last batch is repeated, as after a failure
        rows = spark.createDataFrame(quotes.filter(F.col("b") == batch).drop("b").collect(), schema)
        stream_prices.add_quotes(table, daily_prices(rows), batch)
    assert bag(stream_prices.read_daily(spark, str(tmp_path / "daily"))) == bag(daily_prices(quotes))
