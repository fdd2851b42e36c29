"""Streaming jobs for the station feed. Rows are deduplicated by ``row_id``, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltatlas.concurrency import run_concurrently
from voltatlas.domain import STATION_CITY_KEY
from voltatlas.functions.names import plain_name
from voltatlas.plans.deliveries.stations import (
    get_intake_datasets,
    split_valid_and_rejected,
    deduplicate_by_row_id,
)
from voltatlas.plans.silver.cleaning import cast_station_columns
from voltatlas.plans.silver.loads import compute_city_totals
from voltatlas.storage.datasets import Dataset, all_or_nothing
from voltatlas.storage.scratch import new_scratch_path, staged
from voltatlas.streaming.current import MergeOnReadTable
from voltatlas.streaming.feeds import AVAILABLE_NOW, Pace, run_stream, stream_table

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6


def stream_station_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route each incoming station row to the accepted or quarantine table exactly once."""
    output_dir = output_dir or new_scratch_path(spark, "stream")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch, because evaluating it twice would update the state store twice.
        with staged(batch_df) as staged_df, all_or_nothing(
            spark, output_dir
        ) as commit_marker:
            accepted, quarantine = get_intake_datasets(spark, output_dir, commit_marker)
            valid_df, rejected_df = split_valid_and_rejected(staged_df)
            run_concurrently(
                spark,
                lambda: accepted.append(valid_df, batch_id),
                lambda: quarantine.append(rejected_df, batch_id),
            )

    stream_df = deduplicate_by_row_id(
        stream_table(spark, data_dir, "station_rows", pace)
    )
    run_stream(stream_df, route_batch, f"{output_dir}/checkpoints/station_intake", pace)
    accepted, quarantine = get_intake_datasets(spark, output_dir)
    columns = ("row_id", "source_file", "exported_at")
    return (
        accepted.read()
        .selectExpr(*columns, "'accepted' AS destination")
        .unionByName(
            quarantine.read().selectExpr(*columns, "'quarantine' AS destination")
        )
    )


def stream_station_city_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running totals of stations and charging points per city from the station feed."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    typed_df = cast_station_columns(
        stream_table(spark, data_dir, "station_rows", pace), "row_id"
    )
    totals_df = compute_city_totals(
        deduplicate_by_row_id(
            typed_df.select("row_id", *STATION_CITY_KEY, "total_connector")
        )
    )
    table = MergeOnReadTable(
        Dataset(spark, f"{output_dir}/city_totals"), STATION_CITY_KEY
    )
    run_stream(totals_df, table.upsert, f"{output_dir}/checkpoints/city_totals", pace)
    return table.read()


def stream_station_daily_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count total rows and late rows (received over 24 hours after export) per UTC export day and state."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    # Use epoch microseconds to keep day boundaries in UTC regardless of the session time zone.
    exported_micros = F.unix_micros("exported_at")
    received_micros = F.unix_micros("received_at")
    stream_df = stream_table(spark, data_dir, "station_rows", pace).select(
        "row_id",
        F.date_from_unix_date(
            F.floor(exported_micros / _MICROS_PER_DAY).cast("int")
        ).alias("export_day"),
        plain_name("state").alias("state"),
        (received_micros - exported_micros > _MICROS_PER_DAY).alias("late"),
        "received_at",
    )
    keys = ("export_day", "state")
    daily_stats_df = (
        deduplicate_by_row_id(stream_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("late").alias("late_rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    table = MergeOnReadTable(Dataset(spark, f"{output_dir}/daily_exports"), keys)
    run_stream(
        daily_stats_df, table.upsert, f"{output_dir}/checkpoints/daily_exports", pace
    )
    return table.read()
