"""Reading loosely typed vendor JSON with built-in expressions only.

Vendor documents are parsed once with ``from_json`` into structs whose fields
are VARIANT, which keeps each value's JSON type.  The helpers below give the
two lookup styles vendor documents are read with:

* ``first_truthy(a, b)`` -- like Python's ``a or b``: skips absent, null,
  false, 0, empty text, ``[]`` and ``{}``;
* ``unless_absent(v, d)`` -- like ``dict.get(key, d)``: ``d`` only when the
  key is absent, a JSON null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ZERO_NUMBER = r"^-?0+(\.0*)?([eE][-+]?[0-9]+)?$"
_INTEGER_TEXT = r"^-?[0-9]+$"
_DIGITS = r"^[0-9]+$"


def json_text(v: Column) -> Column:
    """JSON text of a variant value; NULL when the key is absent."""
    return F.to_json(v)


def is_json_null(v: Column) -> Column:
    """True when the key is present and holds JSON null."""
    return v.isNotNull() & F.is_variant_null(v)


def is_present(v: Column) -> Column:
    """True when the key exists, even if it holds JSON null."""
    return v.isNotNull()


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value (absent counts as false).

    Containers are tested without serializing them: a non-empty array has a
    first element, an object is tested by its key count; only scalars are
    turned into JSON text.
    """
    t = json_text(v)
    scalar_truthy = ~t.isin("null", "false", '""', "[]", "{}") & ~t.rlike(_ZERO_NUMBER)
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(F.try_variant_get(v, "$[0]", "variant").isNotNull(), F.lit(True))
        .when(as_object.isNotNull(), F.size(as_object) > 0)
        .otherwise(F.coalesce(scalar_truthy, F.lit(False)))
    )


def first_truthy(*values: Column) -> Column:
    """``a or b or ...`` over variant values; NULL when none is truthy."""
    return F.coalesce(*[F.when(is_truthy(v), v) for v in values])


def unless_absent(v: Column, default: Column) -> Column:
    """``dict.get(key, default)``: the value, or ``default`` if the key is absent."""
    return F.when(v.isNull(), default).otherwise(v)


def field(v: Column, name: str) -> Column:
    """Child value of a JSON object (variant), NULL when absent or not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_text(v: Column) -> Column:
    """Scalar as text (numbers keep their JSON spelling); NULL for JSON null."""
    t = json_text(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t.startswith('"'), F.try_variant_get(v, "$", "string"))
        .otherwise(t)
    )


def _numeric_or_null(v: Column, target: str) -> Column:
    t = json_text(v)
    return F.when(
        t.isNotNull() & ~t.isin("true", "false", "null") & ~t.startswith("{") & ~t.startswith("["),
        F.try_variant_get(v, "$", target),
    )


def as_double(v: Column) -> Column:
    """Number, or numeric text, as double; NULL otherwise."""
    return _numeric_or_null(v, "double")


def as_money(v: Column, precision: int = 10, scale: int = 2) -> Column:
    """Number, or numeric text, as a decimal; NULL for null, non-numeric or too large for the type."""
    return _numeric_or_null(v, "double").try_cast(f"decimal({precision + 8},{scale + 6})").try_cast(
        f"decimal({precision},{scale})"
    )


def as_long(v: Column) -> Column:
    """Integer, or text of digits, as bigint; NULL for anything else."""
    t = json_text(v)
    s = F.try_variant_get(v, "$", "string")
    return F.when(t.rlike(_INTEGER_TEXT), F.try_variant_get(v, "$", "bigint")).when(
        t.startswith('"') & s.rlike(_DIGITS), s.try_cast("bigint")
    )


def as_int(v: Column) -> Column:
    """Integer, or text of digits, as int; NULL for anything else."""
    return as_long(v).try_cast("int")


def array_of(v: Column) -> Column:
    """JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def object_check(body: Column, parsed: Column) -> Column:
    """True when ``body`` is exactly one JSON object.

    ``parsed`` must come from ``from_json`` with a ``_corrupt_record`` field.
    ``from_json`` reads the first object and ignores what follows, so a body in
    which one object may follow another is parsed again as a list of one.
    Most bodies begin and end with a brace; only others are searched for white space around them.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>")) == 1
    return (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & F.when(body.startswith("{"), True).otherwise(body.rlike(r"^\s*\{"))
        & F.when(body.endswith("}"), True).otherwise(body.rlike(r"\}\s*$"))
        & F.when(body.rlike(r"\}\s*,?\s*\{"), F.coalesce(alone, F.lit(False))).otherwise(True)
    )


def empty_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{\s*\}\s*$")


def parse_object(body: Column, schema: str) -> Column:
    """``from_json`` that records malformed input in ``_corrupt_record``."""
    return F.from_json(
        body,
        f"struct<{schema}, _corrupt_record: string>",
        # Strict JSON: single-quoted strings are not JSON.
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"},
    )


def parsed_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Adds ``parsed`` as column ``name``, evaluated once per row.

    The one-element ``explode`` is a plan boundary: a later filter on fields
    of ``name`` stays above it instead of being pushed below and inlined,
    which would parse the same body once per field the filter reads.
    """
    return df.withColumn(name, F.explode(F.array(parsed)))


def variant_struct(*names: str) -> str:
    """Schema text for a struct whose fields are all VARIANT."""
    return ", ".join(f"`{n}`: variant" for n in names)
