"""Cleaning and casting rules for raw cells, shared by workbook loads, row deliveries and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.functions.names import plain_name
from voltatlas.functions.numbers import (
    finite_or_null,
    read_decimal,
    read_grouped_decimal,
    truncate_to_int,
)
from voltatlas.functions.paths import file_name, folder_state, loose_year

# Registration sheet layout (1-based): serial number, office, 36 vehicle classes, total.
FIRST_CLASS_CELL = 3
CLASS_CELLS = 36
TOTAL_CELL = FIRST_CLASS_CELL + CLASS_CELLS

# Maps the column name of each EV class to its sheet header.
EV_CLASSES = {"pure_ev": "PURE EV", "electric_bov": "ELECTRIC(BOV)"}

REGISTRATION_COLUMNS = (
    "sl_no",
    "district",
    *EV_CLASSES,
    "class_sum",
    "total_sales",
    "state",
    "source_file",
    "data_year",
)

# The columns of a station sheet, from left to right.
STATION_SHEET_COLUMNS = (
    "sl_no",
    "operators",
    "govt_private",
    "state",
    "district_v1",
    "district_v2",
    "district_code",
    "city_village",
    "address",
    "lat",
    "lon",
    "chargers_type",
    "charger_rating",
    "conn_rating",
    "total_connector",
)
STATION_COLUMNS = tuple(
    name for name in STATION_SHEET_COLUMNS if name not in ("sl_no", "address")
)


def with_sheet_metadata(sheets_df: DataFrame) -> DataFrame:
    """Add registration sheet metadata derived from ``file_path`` and ``header_cells``.

    Adds ``state``, ``source_file``, ``data_year``, the upper-cased ``class_names``, and the cell positions
    ``pure_ev_position`` and ``electric_bov_position``, which are null if the class is absent.
    """
    class_names = F.expr(
        f"transform(slice(header_cells, {FIRST_CLASS_CELL}, {CLASS_CELLS}), name -> upper(name))"
    )
    enriched_df = sheets_df.withColumns(
        {
            "state": folder_state("file_path"),
            "source_file": file_name("file_path"),
            "class_names": class_names,
        }
    )
    positions = {
        f"{column}_position": F.nullifzero(
            F.array_position("class_names", header).cast("int")
        )
        + (FIRST_CLASS_CELL - 1)
        for column, header in EV_CLASSES.items()
    }
    return enriched_df.withColumns(
        {"data_year": loose_year(F.col("source_file")), **positions}
    )


def is_registration_line(cells: Column | str = "cells") -> Column:
    """Check whether ``cells`` has a serial number or an office. Rows with neither are blank lines or notes."""
    return F.get(cells, 0).isNotNull() | F.get(cells, 1).isNotNull()


def read_count(text: Column) -> Column:
    """Parse a vehicle count such as '1,23,456' or ' 12.7 ' to an int; null if malformed or out of range."""
    return truncate_to_int(read_grouped_decimal(text))


def parse_registration_cells(df: DataFrame) -> DataFrame:
    """Add `REGISTRATION_COLUMNS` and the ``class_counts`` array to rows that already have sheet metadata.

    An invalid class count defaults to 0. An invalid total or a class missing from the sheet is null.
    """

    def get_cell(position: Column | int) -> Column:
        return F.get("cells", position - 1)

    def parse_class_count(text: Column) -> Column:
        # Fast path: most classes are rare, so most cells are "0" and need no parsing.
        return F.when(text == "0", 0).otherwise(F.zeroifnull(read_count(text)))

    columns = {
        "sl_no": get_cell(1),
        "district": plain_name(get_cell(2)),
        "class_counts": F.transform(
            F.slice("cells", FIRST_CLASS_CELL, CLASS_CELLS), parse_class_count
        ),
        "total_sales": read_count(get_cell(TOTAL_CELL)),
    }
    for column in EV_CLASSES:
        position = F.col(f"{column}_position")
        columns[column] = F.when(
            position.isNotNull(), parse_class_count(get_cell(position))
        )
    class_sum = F.expr("aggregate(class_counts, 0L, (total, count) -> total + count)")
    return df.withColumns(columns).withColumn("class_sum", class_sum)


def build_station_casts() -> dict[str, Column]:
    """Build expressions that clean and cast the `STATION_COLUMNS`. Missing or invalid numbers default to 0."""
    casts = {
        "govt_private": F.col("govt_private"),
        "chargers_type": F.trim("chargers_type"),
    }
    for name in ("operators", "state", "district_v1", "district_v2", "city_village"):
        casts[name] = plain_name(name)
    for name in ("lat", "lon"):
        casts[name] = F.zeroifnull(finite_or_null(read_decimal(F.col(name))))
    for name in ("district_code", "charger_rating", "conn_rating", "total_connector"):
        casts[name] = F.zeroifnull(truncate_to_int(read_decimal(F.col(name))))
    return casts


def cast_station_columns(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast raw station rows, returning ``passthrough_columns`` followed by the typed `STATION_COLUMNS`."""
    return df.withColumns(build_station_casts()).select(
        *passthrough_columns, *STATION_COLUMNS
    )
