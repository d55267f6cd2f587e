"""Decoding rating messages and stored recommendation lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed fields of one rating event.
EVENT_SCHEMA = "UserId STRING, Score FLOAT, Time BIGINT, ProductId STRING"

# Names and text must stand in double quotes.
STRICT_JSON = {"allowSingleQuotes": "false"}

# A JSON string in its quotes, and the characters of a JSON number.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
# A number that is a member's value, after all that stands before it.
_NUMBER_VALUE = rf'\G((?:[^"]|{_STRING}(?!\s*+:\s*+{_NUMBER}))*+{_STRING}\s*+:\s*+)({_NUMBER})'

# One entry of a stored recommendation list, as lookups return it.
ENTRY_TYPE = "struct<item_index:int,rating:float,ProductId:string,Score:float>"

# Variant type names of integral JSON numbers.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def message_text(value: Column) -> Column:
    """The UTF-8 text of a binary message value."""
    return value.cast("string")


def is_json(text: Column, allow_nan: bool = False) -> Column:
    """True when the whole of ``text`` is one JSON value; false otherwise.

    Repeated keys are allowed, and the bare literal NaN if ``allow_nan``. Spark's
    parsers stop after the first value, so the text is read as the first entry of
    a list whose second is a digest of the text: anything after the value moves
    or hides that.
    """
    digest = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    entries = F.from_json(wrapped, "array<string>", {**STRICT_JSON, "allowNonNumericNumbers": str(allow_nan).lower()})
    whole = (F.size(entries) == 2) & (F.get(entries, 1) == digest)
    if allow_nan:  # the parser then takes infinite numbers too
        whole &= ~(text.rlike("INF|Infinity") & F.regexp_replace(text, _STRING, "").rlike("INF|Infinity"))
    return F.coalesce(whole, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds one JSON object and nothing else (bare NaN literals allowed)."""
    return text.rlike(r"^\s*\{") & is_json(text, allow_nan=True)


def decode_event(text: Column) -> Column:
    """Decode message text into struct(UserId, Score, Time, ProductId).

    Non-object or unreadable text gives all-null fields. Keys match by exact
    name. Ids keep string values unchanged and render other JSON values as their
    JSON text (7 gives '7', 7.10 gives '7.10'). Score takes a JSON number or the
    bare literal NaN; a quoted value gives null. Time takes a JSON integer; a
    quoted value gives null. A mistyped field nulls only itself.
    """
    parsed = F.from_json(text, EVENT_SCHEMA, STRICT_JSON)
    # from_json also accepts the quoted strings "NaN" and "Infinity" for a FLOAT
    # field; such a value is quoted, so it must read as null. Bare NaN makes the
    # text unreadable as strict JSON, so the variant check below is null then.
    score = parsed.getField("Score")
    special = F.isnan(score) | (F.abs(score) == F.lit(float("inf")))
    quoted = variant_kind(F.try_variant_get(F.try_parse_json(text), "$.Score", "variant")) == F.lit("STRING")
    score = F.when(special & F.coalesce(quoted, F.lit(False)), F.lit(None).cast("float")).otherwise(score)

    def id_text(name: str) -> Column:
        # The parser rewrites numbers (7.10 as 7.1), so they are read as text.
        value = parsed.getField(name)
        as_text = F.from_json(F.regexp_replace(text, _NUMBER_VALUE, '$1"$2"'), f"{name} STRING", STRICT_JSON)
        return F.when(value.rlike(rf"^{_NUMBER}\z") & value.rlike("[.E]"), as_text.getField(name)).otherwise(value)

    fields = {"UserId": id_text("UserId"), "Score": score, "Time": parsed.getField("Time"), "ProductId": id_text("ProductId")}
    obj = is_json_object(text)
    return F.struct(*(F.when(obj, value).alias(name) for name, value in fields.items()))


def payload_variant(text: Column) -> Column:
    """Parse stored text as a variant; null when it is not valid JSON.

    A variant cannot hold repeated keys. A list whose entries have some is
    reduced to the fields of ``ENTRY_TYPE``, each with its last value; another
    such object becomes an empty one.
    """
    fields = ", ".join(f"{name} variant" for name in ("item_index", "rating", "ProductId", "Score"))
    entries = F.transform(F.from_json(text, "array<string>"), lambda e: F.coalesce(F.to_json(F.from_json(e, fields)), F.lit("null")))
    reduced = F.when(text.rlike(r"^\s*\["), F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]"))).otherwise("{}")
    return F.when(is_json(text), F.coalesce(F.try_parse_json(text), F.try_parse_json(reduced)))


def variant_kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def variant_entries(v: Column) -> Column:
    """The entries of a JSON array variant, as array<variant>; null otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def _field_kind(entry: Column, name: str) -> Column:
    return variant_kind(F.try_variant_get(entry, f"$.{name}", "variant"))


def entry_int(entry: Column, name: str) -> Column:
    """An integral JSON field of an entry as INT, else null."""
    return F.when(_field_kind(entry, name).isin(*_INTEGRAL), F.try_variant_get(entry, f"$.{name}", "int"))


def entry_float(entry: Column, name: str) -> Column:
    """A numeric JSON field of an entry as FLOAT, else null."""
    numeric = _field_kind(entry, name).isin(*_INTEGRAL, "DECIMAL", "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(entry, f"$.{name}", "float"))


def entry_text(entry: Column, name: str) -> Column:
    """A JSON field of an entry as text: strings unchanged, other values as JSON text."""
    field = F.try_variant_get(entry, f"$.{name}", "variant")
    kind = variant_kind(field)
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(entry, f"$.{name}", "string"))
        .when(field.isNull() | (kind == F.lit("VOID")), F.lit(None).cast("string"))
        .otherwise(F.to_json(field))
    )


def entry_struct(entry: Column) -> Column:
    """struct(item_index, rating, ProductId, Score) of one stored entry."""
    return F.struct(
        entry_int(entry, "item_index").alias("item_index"),
        entry_float(entry, "rating").alias("rating"),
        entry_text(entry, "ProductId").alias("ProductId"),
        entry_float(entry, "Score").alias("Score"),
    )


def payload_class(text: Column) -> Column:
    """Shape of stored list text: null, invalid_json, not_list, empty or list."""
    v = payload_variant(text)
    entries = variant_entries(v)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(variant_kind(v) != F.lit("ARRAY"), F.lit("not_list"))
        .when(F.size(entries) == 0, F.lit("empty"))
        .otherwise(F.lit("list"))
    )
