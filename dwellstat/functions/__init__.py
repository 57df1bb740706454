"""Column expressions shared by the operators."""

from dwellstat.functions.parsing import (
    parse_count, parse_measure, parse_number, parse_price, price_unit_present,
)

__all__ = [
    "parse_count", "parse_measure", "parse_number", "parse_price", "price_unit_present",
    
]
