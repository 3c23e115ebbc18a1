"""SQL expressions for storing floating-point values in integer columns."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from keyloom.functions.sql import all_of, call, quote

INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}

# The largest double below 0.5. A rounding offset of exactly 0.5 would incorrectly round this value up to 1.
_JUST_UNDER_HALF = math.nextafter(0.5, 0.0)


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(expr: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({expr}, NULL)"


def out_of_range(expr: str, bits: int = 64) -> str:
    """Check whether the rounded value overflows a signed integer of width ``bits``. False for NaN, true for infinity."""
    limit = 2 ** (bits - 1)
    lower_bound = math.nextafter(-limit - 0.5, 0.0) if bits < 64 else float(-limit)
    return f"({expr} < {lower_bound!r}D OR ({expr} >= {limit - 0.5!r}D AND NOT isnan({expr})))"


def any_out_of_range(exprs: Sequence[str], bits: int = 64) -> str:
    """Check whether any value is ``out_of_range``. The result is never null.

    A cheap check on the maximum absolute value short-circuits almost every row. Inlining the exact check for each
    column of a wide table would generate a method too large for the JVM to compile.
    """
    max_abs = call("greatest", ["0D", *(f"abs({expr})" for expr in exprs)])
    exact_check = f"exists({call('array', exprs)}, value -> {out_of_range('value', bits)} IS TRUE)"
    return f"({max_abs} >= {2.0 ** (bits - 2)!r}D AND {exact_check})"


def round_to(expr: str, integer_type: str = "bigint") -> str:
    """Round half away from zero, as a relational database does on insert. NaN becomes null.

    ``round`` returns the same result but allocates a BigDecimal per value; this uses only floating-point arithmetic.
    """
    adjusted_expr = f"{expr} + signum({expr}) * {_JUST_UNDER_HALF!r}D"
    return f"CAST({nan_to_null(adjusted_expr)} AS {integer_type})"


def all_zero(columns: Iterable[str]) -> str:
    """Check whether all the given columns equal 0. Null does not count as 0."""
    return all_of(f"{quote(column)} <=> 0" for column in columns)
