"""Monetary expressions. Amounts stay decimal from CSV parsing to reporting; only ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, try_divide, when

from tillhouse.schemas import PRICE_TYPE, TOTAL_TYPE

# Sign, dollar sign, up to 16 digits with optional grouping commas, fraction.
_MONEY_PATTERN = r"\A-?\$?[0-9](?:,?[0-9]){0,15}(?:\.[0-9]+)?\z"


def money_to_decimal(text: Column) -> Column:
    """Parse an amount such as `-$1,234.565`, rounding half away from zero to cents. Return null if malformed."""
    numeric_text = replace(replace(text, lit("$")), lit(","))
    return when(text.rlike(_MONEY_PATTERN), numeric_text.try_cast(PRICE_TYPE))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Decimal division would lose precision."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
