"""Column expressions used by the analyses.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, doesn't match in front of a final line end.
_INT_TEXT = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_integer(label: Column | str) -> Column:
    """First maximal run of ASCII digits in a label, as an int.

    'DAMAGE LEVEL 05' gives 5 and 'DAMAGE LEVEL 7 (HIGHEST)' gives 7.  NULL when
    the label is NULL, holds no ASCII digit (other Unicode digits do not count)
    or the number does not fit in 32 bits; a bad label never fails the job.
    """
    digits = F.regexp_extract(col_of(label), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def damage_level(label: Column | str) -> Column:
    """Numeric level of a damage-scale label such as 'DAMAGE LEVEL 5'."""
    return first_integer(label)


def injury_total(prefix: str = "") -> Column:
    """Incapacitating + non-incapacitating + possible injuries + deaths of a row.

    One NULL term makes the total NULL; no zero is substituted.
    """
    return (
        F.col(prefix + "INCAP_INJRY_CNT")
        + F.col(prefix + "NONINCAP_INJRY_CNT")
        + F.col(prefix + "POSS_INJRY_CNT")
        + F.col(prefix + "DEATH_CNT")
    )


def is_speeding_charge(charge: Column | str = "CHARGE") -> Column:
    """A charge whose text contains SPEED, matched case-sensitively."""
    return col_of(charge).contains("SPEED")


def int_text(text: Column | str) -> Column:
    """Text read as a 32-bit int when it is an optional sign plus ASCII digits, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def is_bad_int_text(text: Column) -> Column:
    """True for a non-empty field that is not a valid 32-bit integer."""
    return (text != "") & int_text(text).isNull()


def is_bad_decimal_text(text: Column) -> Column:
    """True for a non-empty field that is not a plain decimal number."""
    return (text != "") & ~text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")


def strip_outer_space(text: Column | str) -> Column:
    return F.regexp_replace(col_of(text), r"^\s+|\s+$", "")


def death_time_minutes(text: Column | str = "PRSN_DEATH_TIME") -> Column:
    """Minutes after midnight of a recorded time of death.

    Accepts 'H:MM' / 'HH:MM' on a 24-hour clock and the same with hour 1-12
    followed by one space and AM or PM in any case (12 AM is midnight, 12 PM is
    noon).  Outer white space is ignored; anything else, such as 'UNKNOWN',
    gives NULL.
    """
    t = strip_outer_space(text)
    hour = F.regexp_extract(t, r"^([0-9]{1,2}):", 1).try_cast("int")
    minute = F.regexp_extract(t, r":([0-9]{2})", 1).try_cast("int")
    pm = F.upper(F.substring(t, -2, 2)) == "PM"
    clock24 = t.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")
    clock12 = t.rlike(r"^(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]$")
    return (
        F.when(clock24, hour * 60 + minute)
        .when(clock12, (hour % 12 + F.when(pm, 12).otherwise(0)) * 60 + minute)
        .cast("int")
    )


def normalised_charge(text: Column | str = "CHARGE") -> Column:
    """Charge text trimmed, inner white space collapsed to one space, upper-cased."""
    return F.upper(F.regexp_replace(strip_outer_space(text), r"\s+", " "))


# Vehicle identification numbers: characters allowed in a VIN (no I, O or Q), the
# value of each letter in the check-digit sum, and the weight of each position.
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}$"
VIN_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_LETTER_VALUES = "12345678123457923456789"
VIN_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
VIN_CHECK_DIGITS = "0123456789X"


def vin_sum(vin: Column | str) -> Column:
    """Weighted sum of a well-formed VIN's character values, mod 11.

    Letters are mapped to their values in one ``translate``; the weighted sum
    is one array fold, so the VIN is walked once rather than once per position.
    """
    values = F.translate(col_of(vin), VIN_LETTERS, VIN_LETTER_VALUES)
    digits = F.transform(F.split(values, ""), lambda c: F.ascii(c) - 48)
    weights = F.array(*[F.lit(w) for w in VIN_WEIGHTS])
    return F.aggregate(F.zip_with(digits, weights, lambda d, w: d * w), F.lit(0), lambda acc, x: acc + x) % 11


def vin_check_digit(vin: Column | str) -> Column:
    """Check digit of a well-formed VIN: its weighted sum mod 11, 10 as 'X'."""
    return F.substring(F.lit(VIN_CHECK_DIGITS), vin_sum(vin) + 1, 1)


def vin_status(vin: Column | str = "VIN") -> Column:
    """Status of a VIN as stored, first that applies.

    'length' (not 17 characters), 'character' (outside 0-9 and A-Z without
    I, O, Q), 'placeholder' (all 17 characters equal), 'check_digit' (position 9
    differs from the computed check digit), else 'valid'.
    """
    v = col_of(vin)
    return (
        F.when(F.length(v) != 17, "length")
        .when(~v.rlike(VIN_PATTERN), "character")
        .when(v.rlike(r"^(.)\1{16}$"), "placeholder")
        .when(F.substring(v, 9, 1) != vin_check_digit(v), "check_digit")
        .otherwise("valid")
    )
