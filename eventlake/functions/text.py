"""Text rules for splitting, measuring and rendering values.

The jobs split lines the way ``java.lang.String.split`` does and render doubles
the way ``Double.toString`` does, because the downstream consumers expect that
exact text. Everything here is a plain Column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    A line without the separator is one piece, even when empty. Otherwise the
    pieces between separators, with trailing empty pieces dropped, so a line of
    only separators gives an empty array. Leading and inner empties stay.
    """
    line = _col(line)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(line, f"({quoted})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(F.instr(line, sep) == 0, F.array(line))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts twice)."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def double_text(v: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double, always with a fraction.

    Spark's cast already produces the shortest digits (``35.0``, ``-3.25``); only
    magnitudes that it writes in exponent form are re-rendered: the decimal point moves,
    the digits stay.
    """
    v = _col(v)
    s = v.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.(?:0|([0-9]+))E(-?[0-9]+)\z", i)
    sign, whole, fraction, power = part(1), part(2), part(3), part(4).try_cast("int")
    digits = F.concat(whole, fraction)
    zeros = lambda n: F.repeat(F.lit("0"), n)
    plain = (F.when(power < 0, F.concat(F.lit("0."), zeros(-power - 1), digits))
             .when(F.length(fraction) <= power, F.concat(digits, zeros(power - F.length(fraction)), F.lit(".0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), power + 1), F.lit("."), F.substr(digits, power + 2))))
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)


# Both end with the text itself: "$" would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of a Column).

    A lambda variable is computed once per row, while an expression used
    several times is inlined (and evaluated) at every use, also after
    predicate pushdown. Binding an expensive intermediate such as a split
    line this way keeps it to one evaluation.
    """
    return F.get(F.transform(F.array(value), body), 0)


def integer_field(s: Column | str) -> Column:
    """BIGINT from text holding an optional minus and digits only, else null."""
    s = _col(s)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def decimal_field(s: Column | str) -> Column:
    """Finite DOUBLE from text that is a decimal number after trimming blanks, else null."""
    t = F.trim(_col(s))
    d = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def decimal_2(text: Column | str, precision: int = 10) -> Column:
    """Decimal text (blanks trimmed) rounded half up to two places as ``DECIMAL(precision, 2)``.

    Rounds from the exact text, never through a double; null when the text is
    not a decimal number or the rounded value does not fit. The third place decides, so
    the text is cut after it; a cast of more places would round a first time.
    """
    t = F.trim(_col(text))
    cut = F.regexp_replace(t, r"(\.[0-9]{3})[0-9]+\z", "$1")
    exact = F.when(t.rlike(DECIMAL_TEXT), cut.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast(f"decimal({precision},2)")
