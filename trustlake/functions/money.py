"""Parse and sum monetary amounts as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from trustlake.functions.reuse import built_once

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_amount(text: Column) -> Column:
    """Parse a number to two decimal places; null if malformed ('1,200', '$5', 'NaN') or over ten integer digits."""
    # Rescaling a number like 1e-99999999 would stall the task, so the magnitude is checked first.
    scientific = when(F.abs(text.try_cast("double")) < 0.001, "0").otherwise(text)
    return (
        when(text.rlike(_NUMBER_PATTERN + r"\s*+\z"), text)
        .when(text.rlike(_NUMBER_PATTERN + r"[eE][+-]?\d++\s*+\z"), scientific)
        .try_cast(AMOUNT_TYPE)
    )


@built_once
def total(amount: Column | str) -> Column:
    """Return the exact sum as ``TOTAL_TYPE``, so re-aggregating keeps the type; 0 for empty or all-null input."""
    return coalesce_to_zero(F.sum(amount))


def coalesce_to_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)
