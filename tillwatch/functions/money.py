"""Exact monetary arithmetic on amounts stored as doubles.

Floating-point sums depend on row order, and values such as 2.675 have no exact representation.
These functions use an amount's decimal value instead (the shortest decimal that round-trips to
the same double), so totals are deterministic on any cluster.
"""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.record import AMOUNT_RANGE

_DECIMAL = "decimal(38,18)"
_ADDEND_DECIMAL = "decimal(37,18)"
_MAX_FIXED_POINT_AMOUNT = 1e6
_MIN_OVERFLOW_AMOUNT = 1e14

PARTS_SCHEMA = f"thousandths bigint, rest {_DECIMAL}, huge double"


class Parts(NamedTuple):
    """A monetary value split into three separately summed parts. Each amount populates only one.

    Most amounts are stored as fixed-point ``thousandths``, since integers add several times faster
    than decimals. Others go into the decimal ``rest``. Amounts too large for cent precision stay
    doubles in ``huge``, so a single outlier cannot overflow a decimal and fail a stream.
    """

    thousandths: Column
    rest: Column
    huge: Column

    @classmethod
    def of(cls, amount: Column) -> "Parts":
        """Split an amount into parts. All parts are null if the amount is null."""
        scaled = F.rint(amount * 1_000)
        magnitude = F.abs(amount)
        is_fixed_point = (scaled / 1_000 == amount) & (
            magnitude <= _MAX_FIXED_POINT_AMOUNT
        )
        is_overflow = magnitude >= _MIN_OVERFLOW_AMOUNT
        return cls(
            F.when(is_fixed_point, scaled.try_cast("long")),
            F.when(~is_fixed_point & ~is_overflow, to_decimal(amount)),
            F.when(is_overflow, amount),
        )

    @classmethod
    def in_columns(cls) -> "Parts":
        """Reference existing part columns, using the column names from ``named``."""
        return cls(*map(F.col, cls._fields))

    def named(self) -> dict[str, Column]:
        """Return the parts keyed by column name."""
        return self._asdict()

    def each(self, func: Callable[[Column], Column]) -> "Parts":
        """Apply a function, such as an aggregate, to each part."""
        return Parts(*map(func, self))

    def sums(self) -> list[Column]:
        """Return a sum aggregate for each part, aliased to the part's name."""
        return [F.sum(part).alias(name) for name, part in self.named().items()]

    def exact(self) -> Column:
        """Return the value as a decimal, or null if it is missing or overflows."""
        # Reserve one digit per addend for the carry; otherwise Spark would reduce the scale.
        fixed_point = (F.zeroifnull(self.thousandths) * F.lit(Decimal("0.001"))).cast(
            "decimal(19,3)"
        )
        subtotal = (
            fixed_point + F.zeroifnull(self.huge).try_cast("decimal(22,3)")
        ).try_cast(_ADDEND_DECIMAL)
        has_value = (
            self.thousandths.isNotNull() | self.rest.isNotNull() | self.huge.isNotNull()
        )
        return F.when(
            has_value, subtotal + F.zeroifnull(self.rest).try_cast(_ADDEND_DECIMAL)
        )

    def approximate(self) -> Column:
        """Return the value as a double, or 0 if it is missing."""
        thousandths, rest, huge = self.each(F.zeroifnull)
        return thousandths / 1_000 + rest + huge

    def mean(self, count: Column) -> Column:
        """Divide the value by ``count`` without rounding."""
        return self._figure(lambda value: F.try_divide(value, count))

    def in_cents(self) -> Column:
        """Round the value to cents."""
        return self._figure(to_cents)

    def mean_in_cents(self, count: Column) -> Column:
        """Divide the value by ``count``, then round the result to cents."""
        return self._figure(lambda value: to_cents(value / count))

    def _figure(self, func: Callable[[Column], Column]) -> Column:
        exact = func(self.exact())
        approximate = func(self.approximate())
        return F.coalesce(
            exact.cast("double"), F.when(self.huge.isNotNull(), approximate)
        )


def to_decimal(amount: Column) -> Column:
    """Cast the amount to its shortest round-trip decimal, or null on overflow."""
    return amount.try_cast(_DECIMAL)


def to_cents(value: Column) -> Column:
    """Round a decimal, or a double's decimal value, to cents with ties away from zero."""
    return F.round(value, 2).cast("double")


def total(amount: Column) -> Column:
    """Sum the amounts and round to cents. The aggregate is null if there are no values."""
    return Parts.of(amount).each(F.sum).in_cents()


def clip(amount: Column, bounds: tuple[float, float] = AMOUNT_RANGE) -> Column:
    """Clamp the amount to ``bounds``, preserving nulls."""
    low, high = bounds
    return F.when(amount < low, low).when(amount > high, high).otherwise(amount)
