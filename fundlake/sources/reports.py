"""Parsing landed report lines into normalised positions.

The parse runs entirely as DataFrame operations over ``report_lines``:

1. lines of admitted files are kept (a semi-join with the manifest);
2. line 1 of each file is its header, split into fields and snake-cased;
3. every other non-empty line is split and joined to its file's header (one
   small row per file, so adaptive execution broadcasts it when it fits);
4. a line breaks the format when its field count differs from the header's
   or a number field is not a decimal number; such lines are quarantined;
5. per-file counts decide which files are rejected whole (empty, missing a
   required column, or holding a bad line) and the rest become positions.

Fund and report date always come from the file name, overriding any
``DATA_DATE`` column inside the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.csvtext import is_decimal, parse_fields, strip_carriage_return
from fundlake.functions.naming import DEFAULT_DATE_SHAPES, DateShapes, snake_case
from fundlake.schema import (
    NUMERIC_REPORT_COLUMNS,
    POSITION_COLUMNS,
    REQUIRED_REPORT_COLUMNS,
    STRING_REPORT_COLUMNS,
)
from fundlake.session import ensure_checkpoint_dir
from fundlake.sources.landing import LANDING_FOLDER, admitted_files

REASON_EMPTY = "empty"
REASON_BAD_HEADER = "bad_header"
REASON_BAD_LINES = "bad_lines"
LINE_FIELD_COUNT = "field_count"
LINE_NOT_A_NUMBER = "not_a_number"

# Header columns located in each file: the required ones plus both identifiers.
_LOCATED = REQUIRED_REPORT_COLUMNS + ("isin", "sedol")


def _pos_col(name: str) -> str:
    return f"pos_{name}"


@dataclass
class ReportParse:
    """All outputs of parsing one landing area, sharing one plan.

    Attributes are lazy DataFrames; nothing runs until one is used.
    """

    manifest_ok: DataFrame
    line_counts: DataFrame
    headers: DataFrame
    data_lines: DataFrame

    @classmethod
    def build(
        cls,
        report_files: DataFrame,
        report_lines: DataFrame,
        landing_folder: str = LANDING_FOLDER,
        date_shapes: DateShapes = DEFAULT_DATE_SHAPES,
    ) -> "ReportParse":
        ok = admitted_files(report_files, landing_folder, date_shapes).select("file_id", "file_name", "source", "data_date", "arrived_at")
        lines = (
            report_lines.join(ok.select("file_id"), "file_id", "left_semi")
            .select("file_id", "line_no", "line", strip_carriage_return(F.col("line")).alias("text"))
        )
        raw_names = parse_fields(F.col("text"), empty_as_null=False)
        headers = lines.filter(F.col("line_no") == 1).select(
            "file_id", raw_names.alias("raw_names")
        )
        headers = headers.withColumn("names", F.transform("raw_names", snake_case))
        headers = headers.withColumn("n_header_fields", F.size("names"))
        for name in _LOCATED:
            headers = headers.withColumn(_pos_col(name), F.array_position("names", name).cast("int"))
        has_required = F.lit(True)
        for name in REQUIRED_REPORT_COLUMNS:
            has_required = has_required & (F.col(_pos_col(name)) > 0)
        headers = headers.withColumn("has_required", has_required).join(ok, "file_id")

        data = lines.filter((F.col("line_no") > 1) & (F.col("text") != "")).select(
            "file_id", "line_no", "line", parse_fields(F.col("text")).alias("fields")
        )
        data = data.join(headers.drop("raw_names", "names"), "file_id")
        data = data.withColumn("n_fields", F.size("fields"))

        def value(name: str) -> Column:
            pos = F.col(_pos_col(name))
            return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

        bad_number = F.lit(False)
        for name in NUMERIC_REPORT_COLUMNS:
            v = value(name)
            bad_number = bad_number | F.coalesce(v.isNotNull() & ~is_decimal(v), F.lit(False))
        reason = (
            F.when(F.col("n_fields") != F.col("n_header_fields"), F.lit(LINE_FIELD_COUNT))
            .when(bad_number, F.lit(LINE_NOT_A_NUMBER))
        )
        values = [value(n).alias(n) for n in STRING_REPORT_COLUMNS]
        values += [value(n).try_cast("double").alias(n) for n in NUMERIC_REPORT_COLUMNS]
        values.append(F.coalesce(value("isin"), value("sedol")).alias("inst_id"))
        data = data.select(
            "file_id", "line_no", "line", "source", "data_date", "has_required",
            reason.alias("reason"), *values,
        )
        line_counts = lines.filter(F.col("text") != "").groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        return cls(manifest_ok=ok, line_counts=line_counts, headers=headers, data_lines=data)

    def materialized(self) -> "ReportParse":
        """The same parse with its parts written once to the shared checkpoint
        folder, for jobs that read several outputs: the lines are split and
        checked once, and later steps read the stored result."""
        ensure_checkpoint_dir(self.data_lines.sparkSession)
        return ReportParse(
            manifest_ok=self.manifest_ok.checkpoint(),
            line_counts=self.line_counts.checkpoint(),
            headers=self.headers.checkpoint(),
            data_lines=self.data_lines.checkpoint(),
        )

    # -- outputs ---------------------------------------------------------

    def header_fields(self) -> DataFrame:
        """One row per header field: position, raw text and snake-cased name."""
        return self.headers.select(
            "file_id", F.posexplode("raw_names").alias("pos", "raw_name")
        ).select(
            "file_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_name",
            snake_case("raw_name").alias("name"),
        )

    def header_layouts(self) -> DataFrame:
        """Distinct normalised header layouts with their file counts."""
        return self.headers.groupBy(F.col("names").alias("layout")).agg(
            F.count(F.lit(1)).alias("n_files"), F.min("file_id").alias("first_file_id")
        )

    def quarantined_lines(self) -> DataFrame:
        """Data lines that break the format, from files whose header is complete."""
        return self.data_lines.filter(F.col("has_required") & F.col("reason").isNotNull()).select(
            "file_id", "line_no", "line", "reason"
        )

    def rejected_files(self) -> DataFrame:
        """Admitted files that load no rows, with the reason."""
        non_empty = self.line_counts
        bad = self.quarantined_lines().groupBy("file_id").agg(F.count(F.lit(1)).alias("n_bad"))
        files = (
            self.manifest_ok.join(non_empty, "file_id", "left")
            .join(self.headers.select("file_id", "has_required"), "file_id", "left")
            .join(bad, "file_id", "left")
        )
        reason = (
            F.when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, F.lit(REASON_EMPTY))
            .when(~F.coalesce(F.col("has_required"), F.lit(False)), F.lit(REASON_BAD_HEADER))
            .when(F.coalesce(F.col("n_bad"), F.lit(0)) > 0, F.lit(REASON_BAD_LINES))
        )
        return (
            files.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(
                "file_id",
                "file_name",
                "source",
                "data_date",
                "reason",
                F.when(F.col("reason") == REASON_BAD_LINES, F.col("n_bad"))
                .otherwise(F.lit(0))
                .cast("bigint")
                .alias("n_bad_lines"),
            )
        )

    def positions_with_file(self) -> DataFrame:
        """Normalised positions of accepted files, with the ``file_id`` they came from.

        Only two kinds of rejected file have data lines: those whose header
        lacks a required column, and those with a quarantined line.  Both are
        found from the parsed lines themselves, so this needs no line counts.
        """
        rows = self.data_lines.filter(F.col("has_required"))
        bad_files = rows.filter(F.col("reason").isNotNull()).select("file_id").distinct()
        return rows.join(bad_files, "file_id", "left_anti").select("file_id", *POSITION_COLUMNS)

    def positions(self) -> DataFrame:
        """Normalised positions: the ten columns of the positions table."""
        return self.positions_with_file().select(*POSITION_COLUMNS)

    def identifier_columns(self) -> DataFrame:
        """Per admitted file with a header: identifier columns carried and ids loaded."""
        counts = self.positions_with_file().groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("inst_id").alias("n_inst_id")
        )
        has_isin = F.col(_pos_col("isin")) > 0
        has_sedol = F.col(_pos_col("sedol")) > 0
        id_columns = (
            F.when(has_isin & has_sedol, F.lit("both"))
            .when(has_isin, F.lit("isin"))
            .when(has_sedol, F.lit("sedol"))
            .otherwise(F.lit("none"))
        )
        return self.headers.select("file_id", id_columns.alias("id_columns")).join(counts, "file_id", "left").select(
            "file_id",
            "id_columns",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_inst_id", F.lit(0)).cast("bigint").alias("n_inst_id"),
        )


def parse_reports(
    report_files: DataFrame,
    report_lines: DataFrame,
    landing_folder: str = LANDING_FOLDER,
    date_shapes: DateShapes = DEFAULT_DATE_SHAPES,
) -> ReportParse:
    """Parse a landing area; see :class:`ReportParse` for its outputs."""
    return ReportParse.build(report_files, report_lines, landing_folder, date_shapes)


def market_value_check(positions: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Positions whose market value is not price times quantity (relative tolerance)."""
    expected = F.col("price") * F.col("quantity")
    return (
        positions.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("market_value").isNotNull())
        .withColumn("expected", expected)
        .filter(F.abs(F.col("market_value") - F.col("expected")) > F.lit(rel_tol) * F.abs(F.col("expected")))
        .select(
            "source", "data_date", "symbol", "price", "quantity", "market_value", "expected",
            (F.col("market_value") - F.col("expected")).alias("gap"),
        )
    )
