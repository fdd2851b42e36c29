"""Silver layer table definitions."""

from voltatlas.sources.landing import REGISTRATIONS, STATIONS
from voltatlas.storage.catalog import Table

SILVER_REGISTRATIONS = Table(
    "silver_registrations", "registrations", "total_sales", ("data_year",)
)
SILVER_STATIONS = Table("silver_stations", "stations", "total_connector")
SILVER_STATION_TOTALS = Table(
    "silver_station_totals", "station_totals", "sum_total_conn"
)
SILVER_TABLES = (SILVER_REGISTRATIONS, SILVER_STATIONS, SILVER_STATION_TOTALS)

# Target table for each workbook family.
FAMILY_TABLES = {REGISTRATIONS: SILVER_REGISTRATIONS, STATIONS: SILVER_STATIONS}
