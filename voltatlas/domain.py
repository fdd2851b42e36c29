"""Keys and business constants of the EV market, shared by all jobs."""

# Identifies a registration office; the office name is stored in the ``district`` column.
OFFICE_KEY = ("state", "district")
OFFICE_YEAR_KEY = (*OFFICE_KEY, "data_year")

# Location keys used in the charging station data.
STATION_DISTRICT_KEY = ("state", "district_v1")
STATION_CITY_KEY = (*STATION_DISTRICT_KEY, "city_village")
COORDINATE_COLUMNS = ("lat", "lon")

FIRST_YEAR = 2021
# The current year: used for inference and serving, never for training.
SNAPSHOT_YEAR = 2026
REPORTING_YEARS = tuple(range(FIRST_YEAR, SNAPSHOT_YEAR + 1))

# Minimum EV share, in percent, for an office to qualify as a high-adoption zone in each year.
ADOPTION_THRESHOLDS_PCT = {
    2021: 2.0,
    2022: 4.0,
    2023: 6.0,
    2024: 8.0,
    2025: 10.0,
    2026: 10.0,
}
# Business target for EV share.
TARGET_SHARE_PCT = 10.0
# Published cutoff: the minimum predicted share for an office to count as on track for that target.
PUBLISHED_CUTOFF_PCT = 4.46
