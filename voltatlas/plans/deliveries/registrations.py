"""Parse delivered registration rows and report on the effects of lenient parsing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.functions.numbers import read_grouped_decimal, truncate_to_int
from voltatlas.operators.sizing import repartition_for_parallelism
from voltatlas.plans.silver import cleaning
from voltatlas.plans.silver.classes import CLASS_SUFFIX, WideLayout, class_totals
from voltatlas.sources.landing import REGISTRATIONS
from voltatlas.sources.tables import read_deliveries, read_table
from voltatlas.storage.datasets import Dataset
from voltatlas.storage.scratch import new_scratch_path

# Sort key for repeated deliveries of the same record; the highest value is the latest.
DELIVERY_ORDER = ("exported_at", "sheet_id", "row_no")

_MERGED_FIELDS = (
    "sheet_id",
    "row_no",
    "sl_no",
    "district",
    "total_sales",
    "state",
    "source_file",
    "data_year",
)


def read_usable_sheets(
    spark: SparkSession, data_dir: str, received_before: datetime | None = None
) -> DataFrame:
    """Read the delivered sheets that have enough columns to load, adding path and header metadata."""
    sheets = read_deliveries(spark, data_dir, "registration_sheets", received_before)
    return cleaning.with_sheet_metadata(
        sheets.filter(F.size("header_cells") >= REGISTRATIONS.columns_needed)
    )


def join_sheet_lines(raw_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Filter out blank lines and notes, and join the remaining raw rows to ``sheets``."""
    return raw_rows.filter(cleaning.is_registration_line()).join(sheets, "sheet_id")


def read_sheet_lines(
    spark: SparkSession, data_dir: str, sheets: DataFrame | None = None
) -> DataFrame:
    """Read the delivered rows and apply `join_sheet_lines` with ``sheets`` (default: all usable sheets)."""
    raw_rows = repartition_for_parallelism(
        read_table(spark, data_dir, "registration_rows"), "sheet_id", "row_no"
    )
    return join_sheet_lines(
        raw_rows, read_usable_sheets(spark, data_dir) if sheets is None else sheets
    )


def read_wide_rows(
    spark: SparkSession, data_dir: str, sheets: DataFrame, layout: WideLayout
) -> DataFrame:
    """Read and parse the delivered rows of ``sheets``, and reshape them to the wide ``layout``."""
    lines = read_sheet_lines(spark, data_dir, layout.locate(sheets))
    return layout.widen(cleaning.parse_registration_cells(lines))


def registration_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and tag delivered registration rows by position and header, with lenient number parsing."""
    parsed = cleaning.parse_registration_cells(read_sheet_lines(spark, data_dir))
    return parsed.select("sheet_id", "row_no", *cleaning.REGISTRATION_COLUMNS)


def registration_schema_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sheets with different class columns into one wide dataset, and report coverage per class.

    Class columns in the output dataset ``registrations_wide`` match the upper-cased headers exactly.
    """
    sheets = read_usable_sheets(spark, data_dir)
    wide_df = read_wide_rows(
        spark, data_dir, sheets, WideLayout.covering(sheets, _MERGED_FIELDS)
    )
    dataset = Dataset(
        spark,
        f"{output_dir or new_scratch_path(spark, 'deliveries')}/registrations_wide",
    )
    return compute_class_coverage(dataset.replace(wide_df).drop("row_no"))


def compute_class_coverage(wide_df: DataFrame) -> DataFrame:
    """For each class, count the sheets and rows that contain it, the rows that don't, and total vehicles."""
    sheet_totals = class_totals(wide_df, ["sheet_id"])
    return sheet_totals.groupBy(
        F.replace("class_name", F.lit(CLASS_SUFFIX)).alias("class_name")
    ).agg(
        F.count("*").alias("n_sheets"),
        F.sum("rows").alias("rows_with"),
        (wide_df.count() - F.sum("rows")).alias("rows_without"),
        F.sum("vehicles").alias("vehicles"),
    )


def registration_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the count cells that the load silently coerces, or accepts even though they are invalid."""
    cells = (
        read_sheet_lines(spark, data_dir)
        .selectExpr(
            "*",
            f"explode(sequence({cleaning.FIRST_CLASS_CELL}, {cleaning.TOTAL_CELL})) AS cell_no",
        )
        .withColumn("raw_text", F.expr("get(cells, cell_no - 1)"))
        # Nearly all cells are short digit strings that need no further validation.
        .filter(F.isnull("raw_text") | ~F.col("raw_text").rlike(r"^\d{1,9}\z"))
        .withColumn("number", read_grouped_decimal(F.col("raw_text")))
    )
    number = F.col("number")
    truncated = truncate_to_int(F.col("number"))
    reason = (
        F.when(F.isnull("raw_text") | F.col("raw_text").rlike(r"^[\s,]*\z"), "missing")
        .when(number.isNull(), "unreadable")
        .when(truncated.isNull(), "overflow")
        .when(number < 0, "negative")
        .when(number != truncated, "fraction")
    )
    loaded_value = F.when(F.col("cell_no") == cleaning.TOTAL_CELL, truncated).otherwise(
        F.zeroifnull(truncated)
    )
    return cells.select(
        "sheet_id",
        "row_no",
        "cell_no",
        F.expr("header_cells[cell_no - 1] AS header_name"),
        "raw_text",
        reason.alias("reason"),
        loaded_value.alias("loaded_value"),
    ).filter("reason IS NOT NULL")
