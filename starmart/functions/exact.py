"""Arbitrary-precision fixed-point addition and subtraction of finite amounts.

A running total in doubles loses small trades added to very large ones, and leaves rounding error where 0.1 + 0.2 - 0.3
should be zero. Here each amount is treated as the shortest decimal that round-trips to its double. It is stored as an
array of 24-digit limbs, most significant first, sized to the data; one limb is enough for typical amounts. The lower
limbs are never negative, so array ordering matches numeric ordering.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    col,
    concat,
    format_string,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    substring,
    transform,
    when,
    zeroifnull,
)

# The limb type holds 38 digits, so 10^14 limbs can be summed before carries must be propagated.
LIMB_DIGITS = 24
_LIMB_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class ExactAmounts:
    """A fixed-point format with ``limbs`` limbs and ``decimals`` digits after the decimal point."""

    limbs: int
    decimals: int

    @classmethod
    def fitting(cls, df: DataFrame, amount_col: str) -> "ExactAmounts":
        """Infer the narrowest format that can represent every value in a column of finite doubles."""
        amount_str = col(amount_col).cast("string")
        exponent = zeroifnull(
            regexp_extract(amount_str, r"E(-?\d+)", 1).try_cast("int")
        )
        scale = length(regexp_extract(amount_str, r"\.(\d+)", 1)) - exponent
        max_scale, max_abs = df.agg(F.max(scale), F.max(F.abs(amount_col))).first()
        max_scale = max(max_scale or 0, 0)
        integer_digits = len(f"{max_abs or 0:.0f}") + 1
        return cls(-(-(integer_digits + max_scale) // LIMB_DIGITS), max_scale)

    @property
    def zero(self) -> Column:
        return array_repeat(lit(0).cast(_LIMB_TYPE), self.limbs)

    def of(self, amount: Column) -> Column:
        """Convert a non-negative double to this format."""
        digits = replace(format_string(f"%.{self.decimals}f", amount), lit("."))
        padded = lpad(digits, self.limbs * LIMB_DIGITS, "0")
        return array(
            *(
                substring(padded, limb * LIMB_DIGITS + 1, LIMB_DIGITS).cast(_LIMB_TYPE)
                for limb in range(self.limbs)
            )
        )

    def carried(self, limb_sums: list[Column]) -> Column:
        """Normalize ``limb_sums``, which may be negative or exceed the limb range, by propagating carries."""
        if self.limbs == 1:
            return array(limb_sums[0].cast(_LIMB_TYPE))
        base = lit(Decimal(10**LIMB_DIGITS))

        def propagate_carry(acc: Column, limb: Column) -> Column:
            remainder = pmod(acc[0], base)
            carry = call_function("div", acc[0] - remainder, base)
            return concat(
                array(limb + carry, remainder).cast(f"array<{_LIMB_TYPE}>"),
                F.slice(acc, 2, self.limbs),
            )

        return aggregate(
            array(*limb_sums[-2::-1]),
            array(limb_sums[-1]).cast(f"array<{_LIMB_TYPE}>"),
            propagate_carry,
        )

    def minus(self, left: Column, right: Column) -> Column:
        return self.carried([left[limb] - right[limb] for limb in range(self.limbs)])

    def to_double(self, value: Column) -> Column:
        """Convert a non-negative fixed-point value to the nearest double."""

        def pad_limb(limb: Column, index: Column) -> Column:
            return when(index == 0, limb).otherwise(lpad(limb, LIMB_DIGITS, "0"))

        limbs = value.cast("array<string>")
        digits = (
            limbs[0] if self.limbs == 1 else array_join(transform(limbs, pad_limb), "")
        )
        return concat(digits, lit(f"E-{self.decimals}")).cast("double")
