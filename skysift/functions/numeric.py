"""Column expressions for angles and for readings that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Statistics that agree to this many decimals differ only by floating-point noise.
DECIMALS = 9
TOLERANCE = 1e-9


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, propagating null.

    NaN yields false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), column(value))


def is_true(flag: ColumnOrName) -> Column:
    """Return whether the flag is true, treating null as false."""
    return column(flag).eqNullSafe(True)


def fraction_true(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of all rows where the condition is true."""
    return try_divide(count_if(condition), count("*"))


def magnitude(x: ColumnOrName, y: ColumnOrName, z: ColumnOrName) -> Column:
    """Return the Euclidean norm of a three-axis reading."""
    x, y, z = column(x), column(y), column(z)
    return sqrt(x * x + y * y + z * z)


def turn(degrees: Column) -> Column:
    """Wrap an angle difference to [-180, 180), giving the shortest signed rotation."""
    in_range = (degrees >= -180) & (degrees < 180)
    return when(in_range, degrees).otherwise(heading(degrees + 180) - 180)


def heading(degrees: Column) -> Column:
    """Wrap an angle to [0, 360)."""
    return pmod(degrees, lit(360.0))
