"""The landing area: which delivered files are reports, and what each one is.

A landing area is described by two DataFrames:

* ``report_files``: ``file_id, folder, file_name, size_bytes, arrived_at``,
  one row per delivered file;
* ``report_lines``: ``file_id, line_no, line``, the text lines of those files
  (line 1 is the header).

:func:`read_landing_folder` builds both from a real folder of files; the
stored tables of a fundlake folder hold them directly.  Everything here is
file-level metadata derived with column expressions, so it scales with the
number of files, not their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.naming import DEFAULT_DATE_SHAPES, DateShapes, date_from_name, fund_from_name, fund_text, is_csv_name
from fundlake.session import fresh_dir

LANDING_FOLDER = "in"

STATUS_OK = "ok"
STATUS_NO_DATE = "no_date"
STATUS_NO_FUND = "no_fund"


def discover_files(report_files: DataFrame, landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Report files of the landing folder itself (not its subfolders) whose name
    ends in ``.csv`` in any letter case.  Names starting with ``_`` or ``.``
    and empty files are kept: they are reported on, not hidden."""
    return report_files.filter((F.col("folder") == landing_folder) & is_csv_name("file_name"))


def file_manifest(
    report_files: DataFrame, landing_folder: str = LANDING_FOLDER, date_shapes: DateShapes = DEFAULT_DATE_SHAPES
) -> DataFrame:
    """One row per discovered file with its fund, report date and admission status.

    ``status`` is ``no_date`` when no date can be read from the name, else
    ``no_fund`` when no fund can, else ``ok``.  ``repeated`` flags an admitted
    file whose fund and date another admitted file also carries, such as a
    re-sent correction.  ``date_shapes`` says how dates are written in names.
    """
    found = discover_files(report_files, landing_folder).select(
        "file_id",
        "file_name",
        fund_from_name("file_name").alias("source"),
        date_from_name("file_name", date_shapes).alias("data_date"),
        "arrived_at",
    )
    status = (
        F.when(F.col("data_date").isNull(), F.lit(STATUS_NO_DATE))
        .when(F.col("source").isNull(), F.lit(STATUS_NO_FUND))
        .otherwise(F.lit(STATUS_OK))
    )
    found = found.withColumn("status", status)
    # Files per admitted fund-date, combined map-side; unadmitted files have a
    # null key and never match, so they do not pile up in one group.
    per_report = (
        found.filter(F.col("status") == STATUS_OK)
        .groupBy("source", "data_date")
        .agg(F.count(F.lit(1)).alias("_files"))
    )
    return (
        found.join(per_report, ["source", "data_date"], "left")
        .withColumn("repeated", (F.col("status") == STATUS_OK) & (F.coalesce("_files", F.lit(0)) > 1))
        .select("file_id", "file_name", "source", "data_date", "status", "repeated", "arrived_at")
    )


def admitted_files(
    report_files: DataFrame, landing_folder: str = LANDING_FOLDER, date_shapes: DateShapes = DEFAULT_DATE_SHAPES
) -> DataFrame:
    """Manifest rows with status ``ok``: the files the load will read."""
    return file_manifest(report_files, landing_folder, date_shapes).filter(F.col("status") == STATUS_OK)


def duplicate_report_files(report_files: DataFrame, landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Fund report dates delivered in two or more admitted files, naming the latest arrival."""
    ok = admitted_files(report_files, landing_folder)
    return (
        ok.groupBy("source", "data_date")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.max(F.struct("arrived_at", "file_id")).getField("file_id").alias("latest_file_id"),
        )
        .filter(F.col("n_files") >= 2)
    )


def late_report_files(report_files: DataFrame, max_days: int = 30, landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Admitted files that arrived more than ``max_days`` calendar days after their report date."""
    ok = admitted_files(report_files, landing_folder)
    days_late = F.datediff(F.to_date("arrived_at"), F.col("data_date"))
    return (
        ok.select("file_id", "source", "data_date", "arrived_at", days_late.cast("int").alias("days_late"))
        .filter(F.col("days_late") > max_days)
    )


def fund_name_collisions(report_files: DataFrame, landing_folder: str = LANDING_FOLDER) -> DataFrame:
    """Funds whose admitted files spell the fund text in two or more ways
    (spacing, hyphens, case) that snake-case to the same name."""
    ok = admitted_files(report_files, landing_folder).withColumn("fund_text", fund_text("file_name"))
    return (
        ok.groupBy("source")
        .agg(
            F.count_distinct("fund_text").alias("n_texts"),
            F.sort_array(F.collect_set("fund_text")).alias("texts"),
            F.count(F.lit(1)).alias("n_files"),
        )
        .filter(F.col("n_texts") >= 2)
    )


def _copies_of_hidden_reports(spark: SparkSession, root: str) -> tuple[str | None, list[tuple]]:
    """Copies, under visible names, of the reports that Spark's readers skip.

    Spark hides files whose names start with ``_`` or ``.``.  Such reports are
    rare; their names are listed here, and their bytes stream to the shared
    folder.  Returns the folder and, for each copy, its name and the original's path,
    folder, name and time of change in milliseconds.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    escaped = "".join("\\" + ch if ch in r"\*?[]{}" else ch for ch in root)
    fs = hadoop.Path(root).getFileSystem(conf)
    hidden = [s for s in fs.globStatus(hadoop.Path(escaped + "/{_,.}*.[cC][sS][vV]")) or () if s.isFile()]
    if not hidden:
        return None, []
    copies = hadoop.Path(fresh_dir(spark, "hidden_reports"))
    shared = copies.getFileSystem(conf)
    shared.mkdirs(copies)
    shared.deleteOnExit(copies)
    found = []
    for number, status in enumerate(hidden):
        hadoop.FileUtil.copy(fs, status.getPath(), shared, hadoop.Path(copies, str(number)), False, conf)
        found.append((str(number), status.getPath().toString(), status.getPath().getName(), status.getModificationTime()))
    return copies.toString(), found


def read_landing_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Describe a real folder of delivered files as ``(report_files, report_lines)``.

    Files are listed recursively; ``folder`` in the result is the subfolder
    relative to ``folder``'s parent name, so the landing folder itself keeps its
    own name and an ``archive`` below it reads ``<name>/archive``.  Each file's
    text is split into lines on the executors.  Reports of the landing folder
    itself may have any name; in subfolders, names starting with ``_`` or ``.``
    are left out.
    """
    root = folder.rstrip("/")
    base_name = root.rsplit("/", 1)[-1]

    def contents(path: str) -> DataFrame:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return found.select("path", "modificationTime", "length", "content")

    raw = contents(root)
    copies, hidden = _copies_of_hidden_reports(spark, root)
    if hidden:
        names = spark.createDataFrame(hidden, "copy string, original string, name string, changed bigint")
        copied = contents(copies).withColumn("copy", F.substring_index("path", "/", -1)).join(names, "copy")
        raw = raw.unionByName(copied.select(
            F.col("original").alias("path"), F.timestamp_millis("changed").alias("modificationTime"), "length", "content"
        ))
    # binaryFile paths carry a scheme; strip everything up to the landing folder.
    rel = F.regexp_extract("path", r"^.*?" + _regex_escape(root) + r"/(.*)$", 1)
    files = raw.select(
        F.xxhash64("path").alias("file_id"),
        F.concat_ws("/", F.lit(base_name), F.regexp_extract(rel, r"^(.*)/[^/]*$", 1))
        .alias("folder"),
        F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("content"),
    ).withColumn("folder", F.regexp_replace("folder", "/$", ""))
    report_files = files.drop("content")
    text = F.decode(F.col("content"), "UTF-8")
    # Each line is followed by a line feed, so the last split element is the
    # empty remainder after the final feed.
    pieces = F.split(text, "\n", -1)
    body = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    report_lines = files.filter(F.col("size_bytes") > 0).select(
        "file_id", F.posexplode(body).alias("pos", "line")
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return report_files, report_lines


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
