"""Refreshing the stored positions from landed reports.

Three ways to bring landed reports into the positions table:

* :func:`refresh_funds` replaces every fund seen in the landing files with
  the rows of its accepted files (a fund whose files were all rejected is
  left empty) and leaves every other fund untouched;
* :func:`resumable_refresh` does the same in pieces (groups of funds by
  hash): the parse is staged once, and each finished piece is recorded in a
  durable progress log, so a run stopped part-way is finished by the next run
  without redoing or losing work;
* :func:`merge_report_months` replaces single fund-months with the rows of
  the latest-arrived accepted file for that fund and date.

Each replacement is published as one new version of the table
(:mod:`fundlake.sources.versions`): readers see a fund as it was or as it is
now, wherever a job stops.  A rerun with the same files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schema import POSITION_COLUMNS, POSITIONS_SCHEMA
from fundlake.sources import store
from fundlake.sources.reports import ReportParse
from fundlake.sources.versions import VersionedTable

PROGRESS_SCHEMA = "run_key STRING, piece INT"


def seen_funds(parse: ReportParse) -> DataFrame:
    """Funds with at least one admitted file, even if every one was rejected."""
    return parse.manifest_ok.select("source").distinct()


def refresh_funds(parse: ReportParse, table: VersionedTable) -> None:
    """Replace the rows of each seen fund with its newly parsed ones."""
    table.replace(parse.positions(), emptied=seen_funds(parse))


def _piece(n: int):
    return F.pmod(F.xxhash64("source"), F.lit(n)).cast("int")


def resumable_refresh(
    spark: SparkSession,
    parse: ReportParse,
    table: VersionedTable,
    log: str,
    pieces: int = 8,
    max_pieces: int | None = None,
    run_key: str = "default",
) -> int:
    """The refresh of :func:`refresh_funds`, done piece by piece.

    The landed positions are parsed once and staged next to the progress log,
    partitioned by piece (a hash of the fund name), together with the list of
    seen funds.  After a piece is written its number is appended to the
    progress log at ``log``; a later call with the same ``run_key`` skips
    logged pieces and reads the staged rows instead of parsing again.
    ``max_pieces`` bounds the work of one call.  Returns the number of pieces
    left.
    """
    # A run cut into another number of pieces has other pieces, and its own progress.
    run_key = f"{run_key}-{pieces}"
    done = {r["piece"] for r in _logged(spark, log, run_key)}
    stage = f"{log}_staged/{_safe(run_key)}"
    if STAGED not in done:
        piece = _piece(pieces).alias("piece")
        parse.positions().select(*POSITION_COLUMNS, piece).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("piece").parquet(stage + "/rows")
        seen_funds(parse).select("source", piece).write.mode("overwrite").parquet(stage + "/seen")
        _log(spark, log, run_key, STAGED)
    todo = [p for p in range(pieces) if p not in done]
    rows_schema = T.StructType(list(POSITIONS_SCHEMA.fields) + [T.StructField("piece", T.IntegerType())])
    for count, piece in enumerate(todo):
        if max_pieces is not None and count >= max_pieces:
            return len(todo) - count
        rows = store.read_or_empty(spark, stage + "/rows", rows_schema).filter(F.col("piece") == piece)
        seen = spark.read.parquet(stage + "/seen").filter(F.col("piece") == piece)
        table.replace(rows, emptied=seen)
        _log(spark, log, run_key, piece)
    return 0


STAGED = -1


def _logged(spark: SparkSession, log: str, run_key: str) -> list:
    if not store.table_exists(spark, log):
        return []
    return spark.read.schema(PROGRESS_SCHEMA).parquet(log).filter(F.col("run_key") == run_key).collect()


def _log(spark: SparkSession, log: str, run_key: str, piece: int) -> None:
    spark.createDataFrame([(run_key, piece)], PROGRESS_SCHEMA).write.mode("append").parquet(log)


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in key)


def accepted_files(parse: ReportParse) -> DataFrame:
    """Admitted files that were not rejected."""
    return parse.manifest_ok.join(parse.rejected_files().select("file_id"), "file_id", "left_anti")


def winning_files(parse: ReportParse) -> DataFrame:
    """Per fund and report date, the accepted file that arrived last (ties to
    the larger file id)."""
    return accepted_files(parse).groupBy("source", "data_date").agg(
        F.max(F.struct("arrived_at", "file_id")).getField("file_id").alias("file_id")
    )


def merged_rows(parse: ReportParse) -> DataFrame:
    """The positions of all winning files."""
    return parse.positions_with_file().join(winning_files(parse).select("file_id"), "file_id", "left_semi").select(
        *POSITION_COLUMNS
    )


def merge_report_months(parse: ReportParse, table: VersionedTable) -> None:
    """Replace each touched fund-month of a table kept by ``source`` and
    ``data_date`` with the rows of its winning file."""
    table.replace(merged_rows(parse), emptied=winning_files(parse))
