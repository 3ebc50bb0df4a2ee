"""Missing values, number parsing, percentages and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_number, lit, nanvl, rint, when

from meterwatch.schema import quoted

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    column = quoted(col_name)
    return expr(f"if(abs(double({column})) < double('inf'), {column}, NULL)")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``Infinity``, ``1f`` and hexadecimal notation.
    """
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Adding number * 0 turns an overflow (infinity) into NaN and leaves finite values unchanged.
    return nanvl(number + number * 0.0, lit(None))


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` for SQL expressions; null on division by zero."""
    return expr(f"try_divide(100d * ({numerator}), {denominator})")


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return :func:`percent` of two counts, rounded half to even to two decimal places.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a near tie.
    """
    divisor = f"nullif({denominator}, 0)"
    hundredths = f"(10000L * {numerator} DIV {divisor})"
    excess = f"(2 * (10000L * {numerator} - {hundredths} * {divisor}) - {divisor})"
    should_round_up = f"{excess} > 0 OR ({excess} = 0 AND {hundredths} & 1 = 1)"
    return expr(f"({hundredths} + int({should_round_up})) / 100d")


def round_two_decimals(value: Column) -> Column:
    """Round a double to two decimal places, half to even."""
    return rint(value * 100) / 100


def dollars(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, such as ``$1,234``."""
    return concat(lit("$"), format_number(amount, 0))
