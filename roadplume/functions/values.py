"""Expressions for handling missing values and parsing numbers and JSON from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadplume.functions.formulas import let

# Disable non-standard syntax that Spark's JSON reader accepts by default.
_STRICT_JSON = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'fault')"""


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so ``NaN > 1`` is true."""
    return F.expr(f"nanvl({col_name}, NULL)")


def sum_ignoring_missing(col_name: str) -> Column:
    """Sum a column, treating null and NaN as 0."""
    return F.expr(f"coalesce(sum(nanvl({col_name}, NULL)), 0D)")


def parse_bigint(text: str) -> Column:
    """Parse a whole number such as ``12``, ``12.0`` or ``1.2E1`` as a bigint; null if invalid."""
    decimal_value = f"try_cast({text} AS decimal(38, 18))"
    return F.expr(
        f"IF({decimal_value} % 1 = 0, try_cast({decimal_value} AS bigint), NULL)"
    )


def parse_strict_json(text: str, schema: str) -> Column:
    """Parse ``text``, returning null unless the whole string is valid JSON matching ``schema``.

    ``from_json`` returns partial results for malformed input and ignores trailing content, so the
    text is wrapped in an object whose final sentinel field must be parsed. The text must also form
    a single-element array when bracketed, which prevents it from injecting fields into the wrapper.
    """
    parsed = f"""from_json(concat('{{"document":', {text}, ',"complete":true}}'),
                           'document {schema}, complete boolean, fault string', {_STRICT_JSON})"""
    is_single = f"json_array_length(concat('[', {text}, ']')) = 1"
    result = f"IF(parsed.complete AND parsed.fault IS NULL AND {is_single}, parsed.document, NULL)"
    return F.expr(let("parsed", parsed, result))
