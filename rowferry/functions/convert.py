"""Strict conversion of JSON tokens to column types.

Every conversion returns null for both null tokens and invalid values, so a value is invalid if and only if its
token is non-null and the result is null. Patterns end in ``\\z`` because ``$`` allows a trailing newline.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.sql import literal, typed_null
from rowferry.functions.tokens import (
    array_elements,
    is_string,
    number_text,
    string_text,
    to_token,
)

# String-encoded integers. The digit limits keep values within the 64 bits that conv() accepts.
_DECIMAL_STRING = r"^:[+-]?(?:0|[1-9][0-9]*+)\z"
_HEX_STRING = r"^:[+-]?(?:0[xX]|#)0*([0-9a-fA-F]{1,16})\z"
_OCTAL_STRING = r"^:[+-]?0+(1?[0-7]{1,21})\z"

# ISO dates and timestamps. The offset and the bracketed zone ID are checked for syntax only.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
_OFFSET = r"Z|[+-][0-9]{2}:[0-9]{2}"
_ZONE = rf"(?:(?:{_OFFSET})(?:\[[^\]]++\])?)?"
_OFFSET_STRING = rf"^:{_DAY}{_TIME}({_OFFSET})"
_TIMESTAMP_STRING = rf"^:({_DAY}{_TIME}){_ZONE}\z"
_DATE_STRING = rf"^:({_DAY})(?:{_TIME}{_ZONE})?\z"

_BASE64_STRING = r"^:(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def convert_token(token: str, data_type: DataType) -> str:
    """Convert a token to ``data_type``, returning null if the token is null or invalid.

    Conversion to map, struct and interval types is unsupported. Such columns can only be set to null or passed through.
    """
    sql_type = data_type.simpleString()
    match data_type:
        case IntegralType():
            return f"try_cast({_integer_text(token)} AS {sql_type})"
        case DecimalType():
            return f"try_cast({_decimal_text(token)} AS {sql_type})"
        case FloatType() | DoubleType():
            is_non_finite = f"{token} IN (':NaN', ':Infinity', ':-Infinity')"
            return f"try_cast(IF({is_non_finite}, substring({token}, 2), {number_text(token)}) AS {sql_type})"
        case BooleanType():
            return f"CASE {token} WHEN 'true:' THEN true WHEN 'false:' THEN false END"
        case StringType():
            return string_text(token)
        case TimestampNTZType():
            return f"try_cast(regexp_extract({token}, {literal(_TIMESTAMP_STRING)}) AS {sql_type})"
        case TimestampType():
            return _convert_timestamp(token)
        case DateType():
            return f"try_cast(regexp_extract({token}, {literal(_DATE_STRING)}) AS {sql_type})"
        case BinaryType():
            return f"IF({token} RLIKE {literal(_BASE64_STRING)}, unbase64(substring({token}, 2)), NULL)"
        case ArrayType():
            return _convert_array(token, data_type.elementType)
    return typed_null(data_type)


def typed_literal(value: object, data_type: DataType) -> str:
    """Convert a Python value using the push rules. Spark constant-folds the result, preserving predicate pushdown."""
    return convert_token(literal(to_token(value)), data_type)


def _integer_text(token: str) -> str:
    def build_radix_branch(pattern: str, radix: int) -> str:
        digits = f"conv(regexp_extract({token}, {literal(pattern)}), {radix}, 10)"
        return f"WHEN {token} RLIKE {literal(pattern)} THEN concat(IF(startswith({token}, ':-'), '-', ''), {digits})"

    return (
        f"CASE WHEN NOT {is_string(token)} THEN {number_text(token)} "
        f"WHEN {token} RLIKE {literal(_DECIMAL_STRING)} THEN substring({token}, 2) "
        f"{build_radix_branch(_HEX_STRING, 16)} {build_radix_branch(_OCTAL_STRING, 8)} END"
    )


def _decimal_text(token: str) -> str:
    # Treat values too small for the maximum decimal scale as zero. Rounding 1e-999999999 exactly would stall the task.
    number = number_text(token)
    return f"IF(abs(try_cast({number} AS double)) < 1e-40, '0', {number})"


def _convert_timestamp(token: str) -> str:
    """Convert a token to ``timestamp_ltz`` using its UTC offset, or the session time zone if it has none."""
    local_ts = convert_token(token, TimestampNTZType())
    offset = f"regexp_extract({token}, {literal(_OFFSET_STRING)})"
    return f"try_cast(concat(CAST({local_ts} AS string), {offset}) AS timestamp_ltz)"


def _convert_array(token: str, element_type: DataType) -> str:
    value = convert_token("element", element_type)
    all_valid = f"forall(tokens, element -> element IS NULL OR {value} IS NOT NULL)"
    converted = f"IF({all_valid}, transform(tokens, element -> {value}), NULL)"
    return f"transform(array({array_elements(token)}), tokens -> {converted})[0]"
