"""Reference model for parsing and converting JSON wire format values."""

import base64
import datetime
import decimal
import json
import math
import re

import numpy as np

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "integer": 32, "bigint": 64}
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:(?:Z|[+-]\d\d:\d\d)(?:\[[^\]]+\])?)?",
    re.ASCII,
)
INVALID = object()


class JsonNumber:
    """A JSON number that preserves its original text."""

    def __init__(self, text):
        self.text = text


def _raise_value_error(text):
    raise ValueError(text)


def parse_object(text):
    try:
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_raise_value_error,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def convert(value, type_name):
    """Convert a JSON value to the given type, returning INVALID if conversion fails."""
    try:
        return _convert(value, type_name)
    except (ValueError, ArithmeticError):
        return INVALID


def _require(condition):
    if not condition:
        raise ValueError


def _convert(value, type_name):
    if value is None:
        return None
    if type_name.endswith("[]"):
        _require(isinstance(value, list))
        return tuple(_convert(element, type_name[:-2]) for element in value)
    if type_name in INTEGER_BITS:
        number = _parse_integer(value)
        bound = 1 << INTEGER_BITS[type_name] - 1
        _require(-bound <= number < bound)
        return number
    if type_name.startswith("decimal"):
        _require(isinstance(value, JsonNumber))
        precision, scale = map(int, re.findall(r"\d+", type_name))
        context = decimal.Context(prec=precision, rounding=decimal.ROUND_HALF_UP)
        return context.plus(
            decimal.Decimal(value.text).quantize(
                decimal.Decimal(1).scaleb(-scale), context=context
            )
        )
    if type_name in ("real", "double"):
        _require(
            isinstance(value, JsonNumber) or value in ("NaN", "Infinity", "-Infinity")
        )
        number = float(value.text if isinstance(value, JsonNumber) else value)
        with np.errstate(over="ignore"):
            return float(np.float32(number)) if type_name == "real" else number
    if type_name == "boolean":
        _require(isinstance(value, bool))
        return value
    _require(isinstance(value, str))
    if type_name == "timestamp":
        return _parse_timestamp(value)
    if type_name == "date":
        return _parse_timestamp(value + "T00:00" if len(value) == 10 else value).date()
    if type_name == "varbinary":
        _require(len(value) % 4 == 0)
        return base64.b64decode(value, validate=True)
    return value


def _parse_integer(value):
    if isinstance(value, JsonNumber):
        return int(value.text)
    _require(isinstance(value, str))
    sign, digits = (-1, value[1:]) if value[:1] == "-" else (1, value.removeprefix("+"))
    radix = 8 if digits.startswith("0") else 10
    for prefix in ("0x", "0X", "#"):
        if radix != 16 and digits.startswith(prefix):
            radix, digits = 16, digits[len(prefix) :]
    _require(
        digits.isascii() and set(digits.lower()) <= set("0123456789abcdef"[:radix])
    )
    return sign * int(digits, radix)


def _parse_timestamp(text):
    match = TIMESTAMP_PATTERN.fullmatch(text)
    _require(match)
    *fields, fraction = match.groups(default="0")
    return datetime.datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))


def to_plain_string(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, datetime.datetime):
        return value.isoformat(timespec="microseconds")
    return format(value, "f") if isinstance(value, decimal.Decimal) else str(value)


def comparable(value):
    """Normalize sequences and NaN for hashing and equality comparison."""
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
