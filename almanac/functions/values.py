"""Typed values from raw observation text, and value printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around raw values: the Unicode White_Space characters
# plus the separators that Python's str.isspace() also counts.
_SPACE_CHARS = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
                + "".join(chr(c) for c in range(0x2000, 0x200B))
                + "\u2028\u2029\u202f\u205f\u3000")
# The characters a plain decimal numeral may use.
_NUMERAL_CHARS = "0123456789.eE+-"

# Text the upstream service uses for "no value at the source".
MISSING_MARKER = "."


def clean_value(raw: Column) -> Column:
    """Double of a raw value, or null for missing markers and junk text.

    A value is a plain decimal numeral once surrounding white space is
    removed: optional sign, digits with an optional fraction (or a fraction
    alone), optional exponent.  The number parser would also accept hex, type
    suffixes, NaN, Infinity and control characters around a number.  Text that
    begins like a numeral, ends like one and holds no x can be none of these and
    goes to the parser as it is; only other text is trimmed and has all its
    characters checked.  No regular expression runs per value.
    """
    first, last = F.substring(raw, 1, 1), F.substring(raw, -1, 1)
    plain = (first.between("+", "9") & (last.between("0", "9") | (last == "."))
             & ~F.contains(raw, F.lit("x")) & ~F.contains(raw, F.lit("X")))
    text = F.btrim(raw, F.lit(_SPACE_CHARS))
    numeral_chars_only = F.translate(text, _NUMERAL_CHARS, "") == ""
    return (F.when(raw.isNull() | (raw == MISSING_MARKER), F.lit(None).cast("double"))
            .when(plain, raw.try_cast("double"))
            .when(numeral_chars_only, text.try_cast("double")))


def is_junk_value(raw: Column) -> Column:
    """A raw value that is present, not the missing marker, and not a number."""
    return raw.isNotNull() & (raw != MISSING_MARKER) & clean_value(raw).isNull()


def clean_date(raw: Column) -> Column:
    """Calendar date of YYYY-MM-DD text; null for any other text or invalid day.

    The shape is checked by position: ten characters, dashes at 5 and 8, a digit
    at the end.  The date cast then rejects what is no digit elsewhere, and
    impossible days.
    """
    shaped = ((F.length(raw) == 10) & (F.substring(raw, 5, 1) == "-") & (F.substring(raw, 8, 1) == "-")
              & F.substring(raw, 10, 1).between("0", "9"))
    return F.when(shaped, raw.try_cast("date"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable,
    so a value used many times does not repeat its expression tree."""
    return F.get(F.transform(F.array(value), body), 0)


def _shortest_digits(x: Column) -> Column:
    """Struct(d, e): the fewest significant digits that read back as ``x``
    (a finite non-zero double), and the decimal exponent of the first digit.

    Candidates with 1 to 17 significant digits are formatted in scientific
    notation; the first that parses back to the same double is kept.
    """
    target = F.abs(x)
    candidates = F.array(*[F.format_string(f"%.{k - 1}e", target) for k in range(1, 18)])
    chosen = F.get(F.filter(candidates, lambda c: c.try_cast("double") == target), 0)

    def split(c):
        mant = F.substring_index(c, "e", 1)
        digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
        return F.struct(F.when(digits == "", F.lit("0")).otherwise(digits).alias("d"),
                        F.substring_index(c, "e", -1).cast("int").alias("e"))

    return _let(chosen, split)


def _fixed(digits: Column, exp10: Column, whole_end: str) -> Column:
    """Digits in fixed notation; whole numbers end in ``whole_end``."""
    n = F.length(digits)
    return (F.when(exp10 < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), digits))
            .when(n <= exp10 + 1, F.concat(digits, F.repeat(F.lit("0"), exp10 + 1 - n), F.lit(whole_end)))
            .otherwise(F.concat(F.substring(digits, F.lit(1), exp10 + 1), F.lit("."),
                                F.substring(digits, exp10 + 2, n))))


def shortest_repr(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in Python's float style.

    Fixed notation with '.0' for whole numbers when the decimal exponent is
    in [-4, 16); otherwise 'd.ddde+XX'.
    """
    def render(p):
        digits, exp10 = p["d"], p["e"]
        n = F.length(digits)
        fixed = _fixed(digits, exp10, ".0")
        sci = F.concat(
            F.substring(digits, 1, 1),
            F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, n))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.abs(exp10) < 10, F.lit("0")).otherwise(F.lit("")),
            F.abs(exp10).cast("string"))
        return F.when((exp10 >= -4) & (exp10 < 16), fixed).otherwise(sci)

    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(F.abs(x) == F.lit(float("inf")), F.concat(sign, F.lit("inf")))
            .when(x == 0, F.concat(sign, F.lit("0.0")))
            .otherwise(F.concat(sign, _let(_shortest_digits(x), render))))


# Below this, the whole part of a double fits a bigint.
_BIGINT_DOUBLES = 9.0e18


def round3_half_away(x: Column) -> Column:
    """Exact value of a double rounded to 3 decimals, halves away from zero,
    as decimal(38,3); null from 9e18 upwards, where doubles are whole numbers.

    The whole part is split off first, which is exact.  The fraction times
    1000 is then split into its rounded product and exact error (Dekker's
    two-product), so ties are decided on the exact binary value rather than
    on its shortest decimal spelling.
    """
    a = F.when(F.abs(x) < _BIGINT_DOUBLES, F.abs(x))
    whole = F.floor(a)
    f = a - whole.cast("double")
    p = f * F.lit(1000.0)
    c = f * F.lit(134217729.0)
    f_hi = c - (c - f)
    err = (f_hi * F.lit(1000.0) - p) + (f - f_hi) * F.lit(1000.0)
    frac = p - F.floor(p)
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    units = F.floor(p) + F.when(up, F.lit(1)).otherwise(F.lit(0))
    magnitude = (whole.cast("decimal(20,0)")
                 + (units.cast("decimal(5,0)") * F.lit("0.001").cast("decimal(4,3)"))).cast("decimal(38,3)")
    return F.when(x < 0, -magnitude).otherwise(magnitude)


def en_us_number(x: Column) -> Column:
    """en-US display text with at most three decimals, or 'N/A' for null.
    From 9e18 upwards the digits are those that identify the double, then zeros."""
    def text(number: Column) -> Column:
        return F.call_function("format_number", F.abs(number), F.lit("#,##0.###"))

    shown = F.when(F.abs(x) < _BIGINT_DOUBLES, text(round3_half_away(x))).otherwise(text(x))
    return (F.when(x.isNull(), F.lit("N/A"))
            .when(x < 0, F.concat(F.lit("-"), shown))
            .otherwise(shown))


def plain_decimal(x: Column) -> Column:
    """A double in full as plain decimal text: the shortest digits that read
    back as the same double, no exponent and no trailing zeros."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(x == 0, F.lit("0"))
            .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x.cast("string"))
            .when(x.isNotNull(), F.concat(sign, _let(_shortest_digits(x), lambda p: _fixed(p["d"], p["e"], "")))))
