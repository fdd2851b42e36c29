"""Format names and numbers for display on the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltatlas.functions.numbers import finite_or_null

_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_CASE_RUN_PATTERN = rf"[{_CASED}]+|[^{_CASED}]+"
# The largest double has 309 digits, which fit in 18 groups of 18. Doubling a group cannot overflow a bigint.
_GROUPS = _GROUP_DIGITS = 18


def title_text(name: Column | str) -> Column:
    """Title-case each run of letters: 'a-b (east)' becomes 'A-B (East)'. `initcap` splits only on spaces."""

    def capitalize(token: Column) -> Column:
        first_char = F.substring(token, 1, 1)
        return F.concat(
            first_char, F.substr(F.lower(token), F.length(F.lower(first_char)) + 1)
        )

    tokens = F.regexp_extract_all(F.upper(name), F.lit(_CASE_RUN_PATTERN), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def percent_text(value: Column) -> Column:
    """Format a double's exact value to two decimals (half-even rounding) with a '%' suffix; null if not finite."""
    # Java formats only a double's shortest round-trip digits, which are enough for the fractional part on its own.
    magnitude = F.abs(finite_or_null(value))
    frac = F.call_function("format_number", magnitude % 1, F.lit("0.00"))
    int_part = F.when(
        magnitude < 2.0**62,
        (F.floor(magnitude) + F.substring(frac, 1, 1).cast("int")).cast("string"),
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(
        sign,
        int_part.when(magnitude >= 2.0**62, _format_large_double(magnitude)),
        F.substring(frac, 2, 3),
        F.lit("%"),
    )


def count_text(value: Column | str) -> Column:
    """Format ``value`` as an integer with commas as thousands separators."""
    return F.format_number(value, 0)


def _format_large_double(value: Column) -> Column:
    """Return the exact digits of a double that may overflow bigint by repeatedly doubling its integer mantissa."""
    base = 10**_GROUP_DIGITS
    exponent = F.floor(F.log2(value)) - 56
    mantissa = (value / F.pow(2, exponent)).cast("bigint")

    def double_with_carry(acc: Column, _: Column) -> Column:
        return F.transform(
            acc,
            lambda group, i: 2 * group % base
            + F.when(2 * F.get(acc, i + 1) >= base, 1).otherwise(0),
        )

    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _GROUPS - 1), mantissa
    )
    groups = F.aggregate(
        F.sequence(F.lit(1), exponent), initial_groups, double_with_carry
    )
    return F.ltrim(
        F.array_join(
            F.transform(groups, lambda group: F.lpad(group, _GROUP_DIGITS, "0")), ""
        ),
        F.lit("0"),
    )
