"""String expressions for regex matching and run names."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, concat, lit, regexp_substr

from lagline.functions.numbers import nan_to_null

# The name a run's model is stored under: the model family and its eight hyperparameters.
RUN_NAME_FORMAT = (
    "{family}/obs_{obs}_ml_{middle_layers}_n_{neurons}_f_{f_activation}_am_{amnesia}_opt_{optm}"
    "_ep_{epochs}_bs_{batch_size}"
)
_MAX_DECIMAL_PLACES = 340


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of a regular expression, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest decimal string, with at least one decimal place and no scientific notation."""
    return call_function(
        "format_number", value, lit("0.0".ljust(_MAX_DECIMAL_PLACES, "#"))
    )


def run_name() -> Column:
    """Build the run name from the ``family`` and hyperparameter columns. Returns null if any value is missing."""
    parts = []
    for literal, name, _, _ in Formatter().parse(RUN_NAME_FORMAT):
        formatted = (
            plain_decimal(nan_to_null(name))
            if name == "amnesia"
            else col(name).cast("string")
        )
        parts += [lit(literal), formatted]
    return concat(*parts)
