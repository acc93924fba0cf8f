"""Column expressions for the wire formats of the logs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# JSON white space: the only characters allowed around the payload object.
JSON_WHITESPACE = " \t\n\r"

# The payload is parsed between two marks that carry its hash. Only a text that is exactly one JSON object leaves
# one object between equal marks; anything after it breaks the frame.
# customer and category are parsed as variants so their JSON type can be checked
# (a number or object there must not pass as text); amount and occurred are parsed
# straight to 64-bit integers, which rejects quoted numbers, decimals, exponents
# and values beyond 64 bits.
_MARK = "~mark~"
_PAYLOAD_SCHEMA = (
    f"framed ARRAY<STRUCT<customer: VARIANT, amount: BIGINT, category: VARIANT, occurred: BIGINT, `{_MARK}`: BIGINT>>, "
    "_corrupt_record STRING"
)
# The same payload with numbers of any JSON type, for records whose numbers were sent as text.
_LENIENT_SCHEMA = _PAYLOAD_SCHEMA.replace("amount: BIGINT", "amount: VARIANT").replace("occurred: BIGINT", "occurred: VARIANT")
_PAYLOAD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Defaults of absent or null payload fields.
DEFAULT_CUSTOMER = ""
DEFAULT_AMOUNT = 0
DEFAULT_CATEGORY = ""
DEFAULT_OCCURRED = 0


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def long_to_be8(col: Column) -> Column:
    """A long as 8 bytes, big-endian two's complement (hex of a negative long is already 16 digits)."""
    return F.unhex(F.lpad(F.hex(col), 16, "0"))


def be8_to_long(col: Column) -> Column:
    """8 big-endian two's-complement bytes as a long; null unless exactly 8 bytes."""
    return F.when(F.octet_length(col) == 8, F.conv(F.hex(col), 16, -10).cast("long"))


def _is_text_or_null(v: Column) -> Column:
    return v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID")


def _payload_checks(raw: Column, text: Column):
    """(present, framed) conditions checked before the JSON parser runs."""
    present = raw.isNotNull() & (F.octet_length(raw) > 0)
    framed = (
        F.is_valid_utf8(text)
        & F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")
        & F.rtrim(text, F.lit(JSON_WHITESPACE)).endswith("}")
    )
    return present, framed


def _framed(text: Column) -> Column:
    """The text as the middle element of an array, between two marks with the text's hash."""
    mark = F.concat(F.lit(f'{{"{_MARK}":'), F.xxhash64(text).cast("string"), F.lit("}"))
    return F.concat(F.lit('{"framed":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))


def parse_payload(raw: Column, lenient: bool = False) -> Column:
    """Parse a JSON transaction payload (binary or string) into a struct; null when it is not framed as an object.

    With ``lenient``, amount and occurred may have any JSON type; see :func:`numbers_from_text`.
    """
    text = raw.cast("string")
    present, framed = _payload_checks(raw, text)
    return F.when(present & framed, F.from_json(_framed(text), _LENIENT_SCHEMA if lenient else _PAYLOAD_SCHEMA, _PAYLOAD_OPTIONS))


def _transaction(parsed: Column) -> Column:
    return F.get(parsed["framed"], F.lit(1))


def _one_object(parsed: Column) -> Column:
    """Whether the text was one JSON value: it alone stands between the two marks."""
    marks = [F.get(parsed["framed"], F.lit(k))[_MARK] for k in (0, 2)]
    return F.coalesce((F.size(parsed["framed"]) == 3) & (marks[0] == marks[1]), F.lit(False))


def payload_ok(parsed: Column) -> Column:
    """True when a parsed payload decodes under the transaction rule."""
    return (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & _one_object(parsed)
        & _transaction(parsed).isNotNull()
        & _is_text_or_null(_transaction(parsed)["customer"])
        & _is_text_or_null(_transaction(parsed)["category"])
    )


def payload_fields(parsed: Column) -> dict[str, Column]:
    """The four decoded fields with their defaults for absent or null values."""
    fields = _transaction(parsed)
    return {
        "customer": F.coalesce(F.try_variant_get(fields["customer"], "$", "string"), F.lit(DEFAULT_CUSTOMER)),
        "amount": F.coalesce(fields["amount"], F.lit(DEFAULT_AMOUNT).cast("long")),
        "category": F.coalesce(F.try_variant_get(fields["category"], "$", "string"), F.lit(DEFAULT_CATEGORY)),
        "occurred": F.coalesce(fields["occurred"], F.lit(DEFAULT_OCCURRED).cast("long")),
    }


def numbers_from_text(parsed: Column) -> tuple[Column, dict[str, Column]]:
    """Whether a leniently parsed payload decodes once texts are read as the integers they spell, and its fields.

    A text spells an integer if it is an optional minus sign and digits 0 to 9, within signed 64 bits.
    """
    ok, fields = payload_ok(parsed), {}
    for name, default in (("amount", DEFAULT_AMOUNT), ("occurred", DEFAULT_OCCURRED)):
        value = _transaction(parsed)[name]
        kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
        number = F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"\A-?[0-9]+\z")), text.try_cast("long"))
        absent = value.isNull() | (kind == "VOID")
        ok = ok & (absent | number.isNotNull())
        fields[name] = F.coalesce(number, F.lit(default).cast("long"))
    texts = {name: F.coalesce(F.try_variant_get(_transaction(parsed)[name], "$", "string"), F.lit(default))
             for name, default in (("customer", DEFAULT_CUSTOMER), ("category", DEFAULT_CATEGORY))}
    return F.coalesce(ok, F.lit(False)), texts | fields


def _one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value: followed by 0 in an array, it leaves two elements."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    last, more = F.try_variant_get(pair, "$[1]", "int"), F.try_variant_get(pair, "$[2]", "variant")
    return F.coalesce((last == 0) & more.isNull(), F.lit(False))


def payload_reason(raw: Column, parsed: Column) -> Column:
    """Why a payload does not decode; null when it does. Only bad rows reach the later branches."""
    text = raw.cast("string")
    present, framed = _payload_checks(raw, text)
    return (
        F.when(raw.isNull(), F.lit("null value"))
        .when(F.octet_length(raw) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid UTF-8"))
        .when(~framed, F.lit("not a JSON object"))
        .when(~_one_value(text), F.lit("malformed JSON"))
        .when(parsed["_corrupt_record"].isNotNull(), F.lit("amount or occurred is not a 64-bit integer"))
        .when(~_is_text_or_null(_transaction(parsed)["customer"]), F.lit("customer is not a string"))
        .when(~_is_text_or_null(_transaction(parsed)["category"]), F.lit("category is not a string"))
    )


def transaction_json(customer: Column, amount: Column, category: Column, occurred: Column) -> Column:
    """A transaction as UTF-8 JSON bytes with exactly the four fields."""
    return F.encode(
        F.to_json(F.struct(customer.alias("customer"), amount.alias("amount"),
                           category.alias("category"), occurred.alias("occurred"))),
        "UTF-8",
    )


def checked_long(value: Column, what: str) -> Column:
    """A long-valued total, raising an error instead of wrapping when it left 64 bits.

    ``value`` is a wider number (decimal) to be range-checked here; it is null when even that overflowed.
    """
    return F.when(
        value.isNotNull() & value.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), value.cast("long")
    ).otherwise(F.raise_error(F.lit(f"{what} is outside signed 64 bits")).cast("long"))
