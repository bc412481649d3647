"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs stray quotes and pads short records. Malformed records must be
quarantined instead, so each record is validated against the CSV grammar here. All repetition is
possessive, which keeps matching linear and safe on very long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from assayframe.functions.numeric import finite_or_null

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def split_record(text: Column) -> Column:
    """Split a record into raw fields, or return null if a quote or line break is misplaced."""
    is_unquoted = text.rlike(r'\A[^"\r\n]*+\z')
    is_well_formed = text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_unquoted, F.split(text, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`. Malformed, non-finite and out-of-range numbers become null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return F.when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
    )
