"""Place name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that identify a registration office's type rather than its location.
OFFICE_WORDS = ("rto", "uo", "rta")

# Use an explicit character class because \b treats accented letters differently across Java versions.
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_KEY_STRIP_PATTERN = rf"(?i)(?<!{_WORD_CHARACTER})(?:{'|'.join(OFFICE_WORDS)})(?!{_WORD_CHARACTER})|[\s,.]"


def plain_name(text: Column | str) -> Column:
    """Lowercase ``text`` and trim surrounding spaces, preserving tabs and non-breaking spaces."""
    return F.trim(F.lower(text))


def match_key(name: Column | str) -> Column:
    """Build a lowercase join key without `OFFICE_WORDS`, whitespace, commas or dots: 'North Vel RTO' -> 'northvel'."""
    return F.lower(F.regexp_replace(name, _KEY_STRIP_PATTERN, ""))


def office_id(state: Column | str, district: Column | str) -> Column:
    """Build a nationwide office ID from state and district, or from the state alone if the district is null."""
    return F.concat_ws("_", F.lower(state), F.lower(district))
