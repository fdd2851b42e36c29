"""Validate delivered registration sheets using only their path and header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.functions.paths import strict_year
from voltatlas.plans.silver.cleaning import with_sheet_metadata
from voltatlas.sources.landing import REGISTRATIONS
from voltatlas.sources.tables import read_table


def sheet_path_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive state and year from each sheet's path, and flag where lenient and strict year parsing disagree."""
    sheets = with_sheet_metadata(read_table(spark, data_dir, "registration_sheets"))
    return sheets.withColumn(
        "strict_year", strict_year(F.col("source_file"))
    ).selectExpr(
        "sheet_id",
        "state",
        "source_file",
        "coalesce(CAST(data_year AS STRING), 'Unknown') AS year_tag",
        "data_year",
        "strict_year",
        "coalesce(data_year != strict_year, false) AS years_disagree",
    )


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet's header before loading: column count, EV columns, blank and duplicate class names."""
    sheets = with_sheet_metadata(read_table(spark, data_dir, "registration_sheets"))
    audit = sheets.withColumn(
        "named", F.expr("filter(class_names, name -> name != '')")
    ).selectExpr(
        "sheet_id",
        "size(header_cells) AS n_columns",
        f"size(header_cells) >= {REGISTRATIONS.columns_needed} AS wide_enough",
        "pure_ev_position",
        "electric_bov_position",
        "size(class_names) - size(named) AS blank_classes",
        "size(named) - size(array_distinct(named)) AS repeated_classes",
    )
    has_ev_classes = F.isnotnull("pure_ev_position") & F.isnotnull(
        "electric_bov_position"
    )
    is_ready = has_ev_classes & F.expr(
        "wide_enough AND blank_classes = 0 AND repeated_classes = 0"
    )
    return audit.withColumn("ready", is_ready)
