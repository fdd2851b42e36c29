"""Extract metadata from workbook paths: the state from the parent folder and the year from the file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year tokens to match in a file name, in priority order.
YEAR_TOKENS = (
    "2022",
    "2023",
    "2024",
    "2025",
    "2026",
    "21",
    "22",
    "23",
    "24",
    "25",
    "26",
)


def file_name(path: Column | str) -> Column:
    """Return the part of ``path`` after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the part of ``path`` before the last '/', or '' if there is none."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def folder_state(path: Column | str) -> Column:
    """Return the lowercased name of the immediate parent folder, or null if there is none."""
    return F.lower(F.try_element_at(F.split(path, "/"), F.lit(-2)))


def loose_year(name: Column) -> Column:
    """Infer the year from the first entry of `YEAR_TOKENS` found anywhere in a file name. Used by the load jobs."""
    return F.coalesce(
        *[F.when(name.contains(token), 2000 + int(token[-2:])) for token in YEAR_TOKENS]
    )


def strict_year(name: Column) -> Column:
    """Extract the year as the first sequence of exactly four digits that starts with '20'."""
    return F.regexp_substr(name, F.lit(r"(?<!\d)20\d\d(?!\d)")).cast("int")
