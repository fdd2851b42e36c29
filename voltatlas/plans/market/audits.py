"""Data quality checks for registration issues that would distort shares, growth and name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.domain import OFFICE_KEY, OFFICE_YEAR_KEY
from voltatlas.functions.names import match_key, office_id
from voltatlas.operators.ordered import Total, apply_window_functions
from voltatlas.operators.sizing import materialize_if_large
from voltatlas.plans.silver.classes import row_counts
from voltatlas.sources.tables import read_table, read_table_with_merged_schema


def registration_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile class counts with totals and return each failing row with its most severe problem."""
    registrations_df = read_table_with_merged_schema(spark, data_dir, "registrations")
    sums_df = registrations_df.withColumn(
        "row_counts", row_counts(registrations_df)
    ).selectExpr(
        *OFFICE_YEAR_KEY,
        "source_file",
        "total_sales",
        "aggregate(row_counts, 0L, (total, count) -> total + coalesce(count, 0)) AS class_sum",
        "least(total_sales, array_min(row_counts)) AS least_count",
        "coalesce(pure_ev, 0L) + coalesce(electric_bov, 0L) AS ev_count",
    )
    problem_expr = """
        CASE WHEN total_sales IS NULL THEN 'no_total'
             WHEN least_count < 0 THEN 'negative_count'
             WHEN ev_count > total_sales THEN 'ev_above_total'
             WHEN class_sum != total_sales THEN 'sum_differs' END"""
    checked_df = sums_df.selectExpr(
        "*", "total_sales - class_sum AS difference", f"{problem_expr} AS problem"
    )
    return checked_df.filter("problem IS NOT NULL").drop("least_count", "ev_count")


def registration_panel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each office's missing, duplicate and null years, which would distort growth metrics."""
    conflict_expr = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in ("pure_ev", "electric_bov", "total_sales")
    )
    office_years_df = (
        read_table(spark, data_dir, "registrations")
        .groupBy(*OFFICE_YEAR_KEY)
        .agg(F.count("*").alias("rows"), F.expr(conflict_expr).alias("conflicting"))
    )
    metric_exprs = (
        "min(data_year) AS first_year",
        "max(data_year) AS last_year",
        "count(data_year) AS years_present",
        "coalesce(1L + max(data_year) - min(data_year) - count(data_year), 0) AS years_missing",
        "sum(if(data_year IS NULL, 0, rows - 1)) AS surplus_rows",
        "count_if(data_year IS NOT NULL AND conflicting) AS conflicting_years",
        "sum(if(data_year IS NULL, rows, 0)) AS undated_rows",
    )
    return office_years_df.groupBy(*OFFICE_KEY).agg(*map(F.expr, metric_exprs))


def district_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from office names to match keys, counting the names that share a key within a state."""
    offices_df = (
        read_table(spark, data_dir, "registrations").select(*OFFICE_KEY).distinct()
    )
    keyed_df = materialize_if_large(
        offices_df.select(
            "*", match_key("district").alias("district_key"), F.lit(1).alias("names")
        )
    )
    key_counts_df = apply_window_functions(
        keyed_df, ["state", "district_key"], ["district"], names_with_key=Total("names")
    )
    return key_counts_df.select(
        *OFFICE_KEY,
        "district_key",
        office_id(*OFFICE_KEY).alias("unique_district"),
        "names_with_key",
    )
