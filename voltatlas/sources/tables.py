"""Input table schemas and readers.

A table ``name`` resolves either to plain Parquet at ``<name>.parquet`` or to the dataset ``<name>``
written by one of the jobs. This lets every report run on exported tables as well as on the silver or
serving directory of a refresh.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltatlas.storage import files
from voltatlas.storage.datasets import Dataset, MissingTableError

SCHEMAS = {
    "landing_files": "file_path string, modified_at timestamp, file_bytes binary",
    "landing_revisions": "revision_id bigint, file_path string, modified_at timestamp, file_bytes binary",
    "expected_states": "folder_name string",
    "registration_sheets": """
        sheet_id bigint, file_path string, exported_at timestamp, received_at timestamp,
        header_cells array<string>""",
    "registration_rows": "sheet_id bigint, row_no int, cells array<string>",
    "station_rows": """
        row_id bigint, source_file string, exported_at timestamp, received_at timestamp, sl_no string,
        operators string, govt_private string, state string, district_v1 string, district_v2 string,
        district_code string, city_village string, address string, lat string, lon string,
        chargers_type string, charger_rating string, conn_rating string, total_connector string""",
    # The other vehicle class columns vary by dataset; use `read_table_with_merged_schema` to include them.
    "registrations": """
        sl_no string, district string, pure_ev int, electric_bov int, total_sales int, state string,
        source_file string, data_year int""",
    "stations": """
        operators string, govt_private string, state string, district_v1 string, district_v2 string,
        district_code bigint, city_village string, lat double, lon double, chargers_type string,
        charger_rating int, conn_rating int, total_connector int""",
    # Scores from an external model have no cutoff column, so it is read as null.
    "scored_districts": """
        state string, district string, predicted_ev_share_pct double, total_sales int,
        total_operational_charging_points bigint, charger_to_market_ratio double, cutoff double""",
    "holdout_scores": """
        model_run string, state string, district string, data_year int, predicted_ev_share_pct double,
        observed_ev_share_pct double""",
}


def get_parquet_path(data_dir: str, table_name: str) -> str:
    """Return a table's plain Parquet path under ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's declared columns. The explicit schema avoids a Spark job for schema inference."""
    path = get_parquet_path(data_dir, table_name)
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    column_names = [column.split()[0] for column in SCHEMAS[table_name].split(",")]
    return _read_dataset(spark, data_dir, table_name).select(*column_names)


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    received_before: datetime | None,
) -> DataFrame:
    """Read the rows of a delivery table that arrived before ``received_before``, or all rows if None."""
    df = read_table(spark, data_dir, table_name)
    return df.filter(df.received_at < received_before) if received_before else df


def read_table_with_merged_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, merging the schemas of all its files."""
    path = get_parquet_path(data_dir, table_name)
    if files.exists(spark, path):
        return spark.read.parquet(path, mergeSchema=True)
    return _read_dataset(spark, data_dir, table_name)


def _read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    try:
        return Dataset(spark, f"{data_dir}/{table_name}").read()
    except MissingTableError:
        raise MissingTableError(
            f"There is no table '{table_name}' in {data_dir}."
        ) from None
