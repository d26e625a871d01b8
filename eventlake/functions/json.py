"""Typed field access into JSON payloads, with the JSON type of each field checked.

Payloads are parsed once into a VARIANT (``try_parse_json``: null when the text
is not valid JSON). Field readers then look at the field's JSON type, so a
quoted ``"66"`` and a bare ``66`` can be told apart, and convert with
``try_variant_get`` so a bad field becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import DECIMAL_TEXT, INTEGER_TEXT

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column | str) -> Column:
    """VARIANT of a payload that is one whole JSON object, else null (bad JSON, arrays, scalars).

    The parser stops after the first value. Text that follows it breaks at least one
    of two values that hold the payload, a list and an object, so both must parse.
    """
    t = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(t)
    whole = [F.try_parse_json(F.concat(F.lit(a), t, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & whole[0] & whole[1], v)


def field_type(obj: Column, name: str) -> Column:
    """JSON type of a field: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``VOID`` (null) ... or null when missing."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def is_missing(obj: Column, name: str) -> Column:
    return field_type(obj, name).isNull()


def string_field(obj: Column, name: str) -> Column:
    """The field when it is a JSON string, exactly as written; otherwise null."""
    return F.when(field_type(obj, name) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def is_integral_number(obj: Column, name: str) -> Column:
    t = field_type(obj, name)
    return t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def integer_field(obj: Column, name: str, type_: str = "bigint", allow_text: bool = False) -> Column:
    """An integral JSON number (or, with ``allow_text``, a string of digits) in ``type_``, else null.

    Values outside the range of ``type_`` give null.
    """
    t = field_type(obj, name)
    num = F.when(is_integral_number(obj, name), F.try_variant_get(obj, f"$.{name}", type_))
    if not allow_text:
        return num
    s = F.try_variant_get(obj, f"$.{name}", "string")
    txt = F.when((t == "STRING") & s.rlike(INTEGER_TEXT), s.try_cast(type_))
    return F.coalesce(num, txt)


def numeric_field(obj: Column, name: str, type_: str = "double", integral: bool = False) -> Column:
    """A JSON number or a string holding a decimal number, converted to ``type_``; else null.

    With ``integral`` the value must be a whole number (``12`` or ``"12"``;
    ``12.5`` gives null).
    """
    t = field_type(obj, name)
    s = F.try_variant_get(obj, f"$.{name}", "string")
    is_num = t.isin(*_INTEGRAL) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    ok = is_num | ((t == "STRING") & s.rlike(DECIMAL_TEXT))
    d = F.when(ok, F.try_variant_get(obj, f"$.{name}", "decimal(38,10)"))
    dbl = F.when(ok, F.try_variant_get(obj, f"$.{name}", "double"))
    if integral:
        return F.when(d.isNotNull() & (d == F.floor(d)), d.try_cast(type_))
    return dbl if type_ == "double" else F.when(ok, F.try_variant_get(obj, f"$.{name}", type_))
