"""Classification parameters.

The defaults are the 2026 values: a monthly threshold of 9582.47, vehicle-cost
multipliers 0.52 / 0.68 / 0.97 for categories A / B / C and 1.00 otherwise, a 5%
VAT tolerance, an 8% VAT reference rate and a presumptive base of four times
the threshold. They are held as ``Decimal`` so that no double ever enters the
money arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

DEFAULT_PERIOD = "2026-03"


@dataclass(frozen=True)
class ThresholdParams:
    threshold_amount: Decimal = Decimal("9582.47")
    category_a_multiplier: Decimal = Decimal("0.52")
    category_b_multiplier: Decimal = Decimal("0.68")
    category_c_multiplier: Decimal = Decimal("0.97")
    fallback_multiplier: Decimal = Decimal("1.00")
    tax_discrepancy_tolerance: Decimal = Decimal("0.05")
    iva_reference_rate: Decimal = Decimal("0.08")
    presumptive_base: Decimal = Decimal("38329.88")

    def __post_init__(self) -> None:
        for name, value in self.__dict__.items():
            if not isinstance(value, Decimal):
                object.__setattr__(self, name, Decimal(str(value)))
        if self.iva_reference_rate <= 0:
            raise ValueError("iva_reference_rate must be positive")
        if self.tax_discrepancy_tolerance < 0:
            raise ValueError("tax_discrepancy_tolerance must not be negative")

    @classmethod
    def from_row(cls, row) -> "ThresholdParams":
        """Build from a row of the parameter table (same field names)."""
        return cls(**{name: row[name] for name in cls.__dataclass_fields__})


DEFAULT_PARAMS = ThresholdParams()
