"""Jobs that write: the positions table, refreshes, merges, exports and the ETL.

Each job writes under the cluster-shared folder (``spark.checkpoint.dir``),
in a folder named for the job and its input, and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.naming import DEFAULT_DATE_SHAPES, DateShapes
from fundlake.operators.performance import best_funds, fund_month_totals, rate_of_return
from fundlake.operators.prices import daily_prices, month_open_prices
from fundlake.operators.reconcile import reconcile_prices
from fundlake.operators.restatements import restatements
from fundlake.plans import context
from fundlake.plans.landing import file_manifest
from fundlake.schema import POSITION_COLUMNS, POSITIONS_SCHEMA
from fundlake.session import ensure_checkpoint_dir, work_dir
from fundlake.sources import store
from fundlake.sources.landing import read_landing_folder
from fundlake.sources.refresh import (
    PROGRESS_SCHEMA,
    merge_report_months,
    merged_rows,
    refresh_funds,
    resumable_refresh,
    winning_files,
)
from fundlake.sources.reports import parse_reports
from fundlake.sources.tables import read_table
from fundlake.sources.versions import VersionedTable


def create_and_append(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed positions table empty, then append the stored and the
    newly parsed positions, keeping every duplicate."""
    path = work_dir(spark, "create_and_append", folder) + "/positions"
    store.create_positions_table(spark, path)
    store.append_positions(context.holdings(spark, folder), path)
    store.append_positions(context.reports(spark, folder).positions(), path)
    return store.read_positions(spark, path)


def _seeded(spark: SparkSession, folder: str, path: str) -> VersionedTable:
    """The job's positions table, started from the stored positions."""
    table = store.positions_table(spark, path)
    table.replace(context.holdings(spark, folder), whole=True)
    return table


def idempotent_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the positions table from the landing files: each fund seen in
    the files is replaced, every other fund is left untouched."""
    table = _seeded(spark, folder, work_dir(spark, "idempotent_refresh", folder) + "/positions")
    refresh_funds(context.reports(spark, folder), table)
    return table.read()


def resume_interrupted_load(spark: SparkSession, folder: str, pieces: int = 8) -> DataFrame:
    """The refresh run as resumable pieces: the run here stops after its first
    piece, as if the cluster had been lost, and a second run finishes it from
    the durable progress log."""
    base = work_dir(spark, "resume_interrupted_load", folder)
    table = _seeded(spark, folder, base + "/positions")
    parse = context.reports(spark, folder)
    # A new log per seeding: this run starts from the stored table again.
    log = base + "/progress"
    _reset_progress_log(spark, log)
    resumable_refresh(spark, parse, table, log, pieces=pieces, max_pieces=1)
    resumable_refresh(spark, parse, table, log, pieces=pieces)
    return table.read()


def _reset_progress_log(spark: SparkSession, log: str) -> None:
    """Start an empty progress log (replacing an earlier one)."""
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("overwrite").parquet(log)


def upsert_report_months(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed reports into the positions one fund-month at a time: the
    latest-arrived accepted file replaces that month's stored rows."""
    path = work_dir(spark, "upsert_report_months", folder) + "/positions"
    table = VersionedTable(spark, path, POSITIONS_SCHEMA, ("source", "data_date"))
    table.replace(context.holdings(spark, folder), whole=True)
    merge_report_months(context.reports(spark, folder).materialized(), table)
    return table.read()


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What landed reports would change in the stored history, per fund, date and instrument."""
    parse = context.reports(spark, folder).materialized()
    return restatements(context.holdings(spark, folder), merged_rows(parse), winning_files(parse))


def etl_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load: price feeds to the long price table, landing files to
    the manifest, the rejects and the refreshed positions table.

    Every written table is replaced or refreshed idempotently.  A run that was
    stopped is resumed from its progress log if the inputs are still the same;
    otherwise a new one starts from the stored positions.
    """
    base = work_dir(spark, "etl", folder)
    prices = context.prices(spark, folder)
    prices.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("financial_type").parquet(base + "/prices")
    # Parsed once; the rejects, the quarantine and the refresh read the result.
    parse = context.reports(spark, folder).materialized()
    file_manifest(spark, folder).write.mode("overwrite").parquet(base + "/manifest")
    parse.rejected_files().write.mode("overwrite").parquet(base + "/rejected_files")
    parse.quarantined_lines().write.mode("overwrite").parquet(base + "/quarantined_lines")
    table, log = store.positions_table(spark, base + "/positions"), base + "/progress"
    key = _input_key(spark, folder)
    if not _unfinished(spark, base + "/run", key):
        _reset_progress_log(spark, log)
        _note_run(spark, base + "/run", key, "started")
    if _unfinished(spark, base + "/run", key) == "started":
        table.replace(context.holdings(spark, folder), whole=True)
        _note_run(spark, base + "/run", key, "seeded")
    resumable_refresh(spark, parse, table, log, run_key=key)
    _note_run(spark, base + "/run", key, "finished")
    return table.read()


def load_report_folder(
    spark: SparkSession, reports: str, table: str, date_shapes: DateShapes = DEFAULT_DATE_SHAPES
) -> DataFrame:
    """Load the CSV reports of a real folder into the positions table at ``table``.

    Every fund seen in the folder is replaced and all others stay; a missing
    table is created.  ``date_shapes`` says how dates are written in file names.
    Returns the files that were rejected, with the reason.
    """
    files, lines = read_landing_folder(spark, reports)
    parse = parse_reports(files, lines, reports.rstrip("/").rsplit("/", 1)[-1], date_shapes).materialized()
    refresh_funds(parse, store.positions_table(spark, table))
    return parse.rejected_files()


RUN_SCHEMA = "run_key string, state string, step bigint"


def _unfinished(spark: SparkSession, notes: str, key: str) -> str | None:
    """How far the latest run came, if it worked on the same inputs and did not finish."""
    last = store.read_or_empty(spark, notes, RUN_SCHEMA).orderBy(F.desc("step")).first()
    return last["state"] if last and last["run_key"] == key and last["state"] != "finished" else None


def _note_run(spark: SparkSession, notes: str, key: str, state: str) -> None:
    step = store.read_or_empty(spark, notes, RUN_SCHEMA).count()
    spark.createDataFrame([(key, state, step)], RUN_SCHEMA).write.mode("append").parquet(notes)


def _input_key(spark: SparkSession, folder: str) -> str:
    """A fingerprint of all rows the load reads, so a stopped run is only resumed over the same ones."""
    parts = []
    for name in ("report_files", "report_lines", "holdings"):
        rows = read_table(spark, folder, name)
        nulls = F.concat_ws("", *(F.col(c).isNull().cast("string") for c in rows.columns))
        row = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns, nulls).cast("decimal(38,0)"))).first()
        parts.append(f"{row[0]}_{row[1]}")
    return "-".join(parts)


def positions_csv_export(spark: SparkSession, folder: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Export the normalised positions as CSV, one output per fund and report
    date; returns the rows written per output, counted from the files."""
    path = work_dir(spark, "positions_csv_export", folder) + "/positions_csv"
    store.export_positions_csv(context.reports(spark, folder).positions(), path, date_format)
    back = store.read_csv(spark, path, positions_csv_schema(), date_format)
    return back.groupBy("source", "data_date").agg(F.count(F.lit(1)).alias("n_rows"))


def positions_csv_schema() -> T.StructType:
    """Schema of the positions CSV export read back: the ten columns, then the
    output folder names."""
    return T.StructType(
        list(POSITIONS_SCHEMA.fields)
        + [T.StructField("fund", T.StringType()), T.StructField("report_date", T.StringType())]
    )


RECONCILIATION_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("data_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fin_type", T.StringType()),
        T.StructField("ref_price_date", T.DateType()),
        T.StructField("ref_price", T.DoubleType()),
        T.StructField("fund_price", T.DoubleType()),
        T.StructField("diff", T.DoubleType()),
    ]
)

BEST_FUND_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("date_month", T.DateType()),
        T.StructField("fund_name", T.StringType()),
        T.StructField("rate_of_return", T.DoubleType()),
    ]
)


def reconciliation_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reconciliation report as ``recon_query_result.csv``."""
    path = work_dir(spark, "exports", folder) + "/recon_query_result.csv"
    report = reconcile_prices(context.holdings(spark, folder), context.daily(spark, folder))
    store.write_csv(report, path)
    return store.read_csv(spark, path, RECONCILIATION_EXPORT_SCHEMA)


def best_fund_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the best-fund-of-month report as ``fund_performance_query_result.csv``.

    The report has one row per month, so it is written as a single file.
    """
    path = work_dir(spark, "exports", folder) + "/fund_performance_query_result.csv"
    returns = rate_of_return(fund_month_totals(context.holdings(spark, folder), context.month_open(spark, folder)))
    store.write_csv(best_funds(returns), path, single_file=True)
    return store.read_csv(spark, path, BEST_FUND_EXPORT_SCHEMA).orderBy("date_month")


RETURNS_SCHEMA = (
    "source string, date_month date, total_pl double, fund_mv_end double, fund_mv_start double, "
    "rate_of_return double, n_unpriced bigint, gone boolean, step int"
)
RETURN_COLUMNS = ("source", "date_month", "total_pl", "fund_mv_end", "fund_mv_start", "rate_of_return", "n_unpriced")


def incremental_fund_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the fund returns table current after a merge of landed reports,
    recomputing only the fund-months the merge touched."""
    ensure_checkpoint_dir(spark)
    # Opening prices feed both the initial and the updated returns: computed once.
    month_open = context.month_open(spark, folder).checkpoint()
    stored = context.holdings(spark, folder)
    path = work_dir(spark, "incremental_fund_returns", folder) + "/returns"
    table = VersionedTable(spark, path, RETURNS_SCHEMA, ("step",))
    initial = rate_of_return(fund_month_totals(stored, month_open))
    table.replace(initial.withColumns({"gone": F.lit(False), "step": F.lit(0)}), whole=True)

    parse = context.reports(spark, folder).materialized()
    winners = winning_files(parse).checkpoint()
    touched = winners.select("source", F.trunc("data_date", "month").alias("date_month")).distinct()
    merged = stored.join(winners, ["source", "data_date"], "left_anti").select(*POSITION_COLUMNS).unionByName(merged_rows(parse))
    update_returns(table, merged, touched, month_open)
    return current_returns(table)


def update_returns(table: VersionedTable, positions: DataFrame, touched: DataFrame, month_open: DataFrame) -> None:
    """Add the returns of the touched fund-months, computed from ``positions``, to the returns table.

    Earlier rows stay as written; a row of a later step takes the place of
    earlier ones of its fund-month.  A fund-month that has no position left is
    marked as gone.
    """
    positions = positions.withColumn("date_month", F.trunc("data_date", "month"))
    positions = positions.join(touched, ["source", "date_month"], "left_semi")
    fresh = rate_of_return(fund_month_totals(positions.drop("date_month"), month_open))
    rows = touched.join(fresh.withColumn("gone", F.lit(False)), ["source", "date_month"], "left")
    step = table.read().agg(F.max("step")).first()[0]
    table.replace(rows.withColumns({"gone": F.coalesce("gone", F.lit(True)), "step": F.lit((step or 0) + 1)}))


def current_returns(table: VersionedTable) -> DataFrame:
    """The latest row of every fund-month."""
    values = F.struct(*(c for c in RETURN_COLUMNS if c not in ("source", "date_month")), "gone")
    latest = table.read().groupBy("source", "date_month").agg(F.max_by(values, "step").alias("last"))
    return latest.filter("not last.gone").select("source", "date_month", "last.*").select(*RETURN_COLUMNS)
