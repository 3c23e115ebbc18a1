"""Small built-in expressions that the native text operators share."""

import string
import struct
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keyloom.session import get_java_class


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it, also inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence[float]) -> Column:
    """Many numbers as a single literal. ``lit`` of a list would make an expression, and a call to the JVM, of each."""
    packed = get_java_class(SparkSession.active(), "java.nio.ByteBuffer").wrap(
        struct.pack(f">{len(values)}d", *values)
    )
    doubles = get_java_class(SparkSession.active(), "java.nio.DoubleBuffer").allocate(
        len(values)
    )
    return F.lit(doubles.put(packed.asDoubleBuffer()).array())


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def characters(text: Column) -> Column:
    """The code points of a text, each as a string."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def interleave(gaps: Column, fillings: Column) -> Column:
    """The text of the first gap, the first filling, the second gap and so on."""
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
        "",
    )
