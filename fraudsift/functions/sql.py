"""General-purpose helpers for building SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def number(value: float | None) -> str:
    """Format ``value`` as a double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def vector(columns: Iterable[str]) -> str:
    """Combine numeric columns into an array of doubles."""
    return array(f"double({column})" for column in columns)


def inline_records(records: Iterable[Mapping[str, object]]) -> str:
    """Build a SQL generator with one row per record; records map column names to expressions."""
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in row.items()) for row in records
    )
    return f"inline({array(f'named_struct({fields})' for fields in structs)})"


def is_finite(column: str) -> str:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({column} > {number(-math.inf)} AND {column} < {number(math.inf)})"


def finite_or_null(column: str) -> str:
    """Cast the value to double, or return null if it is not finite."""
    return f"IF({is_finite(column)}, double({column}), NULL)"


def unpivot_finite_values(columns: Iterable[str]) -> str:
    """Unpivot columns into ``(column_name, value)`` rows, replacing non-finite values with null."""
    return inline_records(
        {"column_name": f"'{name}'", "value": finite_or_null(name)} for name in columns
    )


def is_binary(column: str) -> str:
    """Check that a label, flag or prediction is 0 or 1."""
    return f"{column} IN (0, 1)"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``."""
    return "(" + " AND ".join(conditions) + ")"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def ceil_division(column: str, divisor: int) -> str:
    """Divide a bigint by a positive integer and round up. Exact even above 2 ** 53."""
    return f"({column} DIV {divisor} + int({column} % {divisor} > 0))"


def format_percent(count: str, total: str, decimals: int) -> str:
    """Format a ratio of counts as a percentage such as ``2.04%``, or null if ``total`` is 0.

    Integer arithmetic guarantees half-up rounding, which floating point does not.
    """
    scale = 10**decimals
    scaled = f"((CAST({count} AS DECIMAL(20)) * {200 * scale} + ({total})) DIV (2 * ({total})))"
    text = (
        f"format_string('%d.%0{decimals}d%%', {scaled} DIV {scale}, {scaled} % {scale})"
    )
    return f"IF(({total}) > 0, {text}, NULL)"


def partition_by(keys: Iterable[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no keys."""
    key_list = ", ".join(keys)
    return f"PARTITION BY {key_list}" if key_list else ""


def random_key(id_col: str, seed: int, salt: str) -> str:
    """Hash the id, seed and salt into a uniformly distributed 64-bit key.

    The key is deterministic across partitionings and task retries. The hash is one-to-one on bigint
    ids, so distinct ids never collide.
    """
    return f"xxhash64('{salt}', {int(seed)}L, {id_col})"


def random_key_threshold(fraction: float) -> int:
    """Return the inclusive upper bound that selects the given fraction of random keys."""
    return min(max(int(fraction * 2**64) - 2**63, -(2**63)), 2**63 - 1)
