"""Numeric expressions with explicit handling of nulls, zeros and malformed strings."""

import math

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^[+-]?\d+(\.0*)?\z"
_MANTISSA_BITS = 53


def number(value: float | None) -> str:
    """Format a Python number as a full-precision double literal."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to the given bounds. Null values are preserved and null bounds are ignored."""
    return f"IF({value} < {lower}, {lower}, IF({value} > {upper}, {upper}, {value}))"


def relative_change(value: str, previous: str) -> str:
    """Compute ``value / previous - 1``, with signed infinity for non-zero/0 and null for 0/0."""
    return (
        f"CASE WHEN {previous} <> 0 THEN {value} / {previous} - 1 "
        f"WHEN {previous} = 0 AND {value} <> 0 THEN {value} * double('inf') END"
    )


def parse_number(text: str, sql_type: str) -> str:
    """Parse a finite decimal as ``double``, or a whole number (3, 3.0) as ``bigint``.

    Invalid input yields null. A plain cast would also accept ``NaN``, ``1f`` and hexadecimal.
    """
    is_decimal = f"{text} RLIKE r'{_DECIMAL_PATTERN}'"
    value = f"try_cast({text} AS DOUBLE)"
    if sql_type == "double":
        return f"IF({is_decimal}, {finite_or_null(value)}, NULL)"
    integer_part = f"substring_index({text}, '.', 1)"
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({integer_part} AS BIGINT) "
        f"WHEN {is_decimal} AND {value} % 1 = 0 THEN try_cast({value} AS BIGINT) END"
    )


def hashed_normal(seed: int, *keys: str) -> str:
    """Derive a standard normal sample from the seed and row keys (Box-Muller on two hashes).

    Unlike ``randn``, it is deterministic regardless of row order, partitioning or task retries.
    """
    radius, angle = (_hashed_uniform(seed, stream, keys) for stream in range(2))
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def _hashed_uniform(seed: int, stream: int, keys: tuple[str, ...]) -> str:
    """Generate a deterministic uniform sample in (0, 1]."""
    digest = f"xxhash64({seed}, {stream}, {', '.join(keys)})"
    return f"((shiftrightunsigned({digest}, {64 - _MANTISSA_BITS}) + 1) / {2**_MANTISSA_BITS}D)"
