"""Parsers for locale-formatted listing text, as native Spark column expressions.

Listing numbers use a decimal comma and a dot as thousands mark, and carry their
unit along ("46,5 m²", "1.200 m²", "86,96 triệu/m²").  The parsers read the first
run of ASCII digits, commas and dots, delete the dots, read the comma as the
decimal point and parse the rest; anything that does not parse becomes NULL.
They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellstat.config import DATE_FORMATS, OPEN_ENDED_COUNT, OPEN_ENDED_PHRASE, PRICE_UNITS

# First run of ASCII digits, commas and dots; ASCII only, so full-width digits do not count.
NUMBER_RUN = r"[0-9,.]+"
DIGIT_RUN = r"[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Decimal-comma number of the first numeric run of ``c``, or NULL.

    '1.250,5' gives 1250.5, '4.5' gives 45 (the dot is a thousands mark),
    '1,2,3' and a lone '.' give NULL.  Signs and exponents are not read.
    """
    run = F.regexp_extract(_col(c), NUMBER_RUN, 0)
    text = F.translate(F.regexp_replace(run, r"\.", ""), ",", ".")
    return text.try_cast("double")


def parse_measure(c) -> Column:
    """A measure such as area, length, width or floors; the unit is ignored."""
    return parse_number(c)


def parse_price(c, units: Iterable[tuple[str, float]] = PRICE_UNITS) -> Column:
    """Unit price in millions of VND per m².

    The first unit of ``units`` found in the lower-cased text sets the
    multiplier, so '2 tỷ 500 triệu' is 2 (million is tested first).  Text naming
    no unit, or without a parsable number, gives NULL.
    """
    lowered = F.lower(_col(c))
    number = parse_number(c)
    expr = None
    for unit, factor in units:
        value = number if factor == 1 else number * F.lit(float(factor))
        cond = lowered.contains(unit)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("double"))


def price_unit_present(c, units: Iterable[str] = tuple(u for u, _ in PRICE_UNITS)) -> Column:
    """True when the raw price text names one of ``units``, compared case-sensitively.

    NULL text gives NULL, which a filter treats as false.
    """
    cond = None
    for unit in units:
        test = _col(c).contains(unit)
        cond = test if cond is None else (cond | test)
    return cond


def parse_count(c, phrase: str = OPEN_ENDED_PHRASE, open_ended: int = OPEN_ENDED_COUNT) -> Column:
    """Whole count such as bedrooms.

    Text containing the open-ended phrase ("more than") gives ``open_ended``
    whatever number follows; otherwise the first run of ASCII digits as a
    32-bit integer, NULL when it overflows or is absent.
    """
    digits = F.regexp_extract(_col(c), DIGIT_RUN, 0).try_cast("int")
    return F.when(F.lower(_col(c)).contains(phrase), F.lit(open_ended)).otherwise(digits)


def parse_date(c, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Listing date text as a DATE, by the first of ``formats`` that reads it; NULL when none does."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])
