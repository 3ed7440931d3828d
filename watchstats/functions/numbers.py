"""Parse numbers from log text. Invalid input becomes null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone is too permissive: it also accepts "NaN", "Infinity", "1f" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_POSITION_PATTERN = r"\A\d{1,9}\z"


def parse_usage(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces. Zero and negative values are kept."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_position(text: Column) -> Column:
    """Parse an on-screen position as an integer. The text must consist solely of one to nine digits."""
    return F.when(text.rlike(_POSITION_PATTERN), text.try_cast("int"))
