"""Typed parsing of landed JSON Lines.

A line is an event when it is one JSON object. Each of the nine contract
fields is taken only when its JSON type matches the contract: strings for the
text fields, an integer for ``quantity`` and any number for ``price``. An
absent key, JSON ``null`` or a value of another JSON type gives NULL, and the
line is flagged as having a wrong type. Unknown keys are ignored.

Spark's JSON reader would turn a number in a string field into text and accept
``"29.99"`` as a price, so lines are parsed into VARIANT instead, whose
``schema_of_variant`` exposes the JSON type of every value. Everything stays in
the JVM and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schema import EVENT_FIELDS, STRING_FIELDS

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def strip_line_end(value: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(value, r"\r$", "")


def _json_type(doc: Column, field: str) -> Column:
    """Type name of a top-level value: NULL if absent, VOID for JSON null."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


def line_object(value: Column) -> Column:
    """The line as VARIANT if it is one JSON object, else NULL."""
    # The parser stops after the first value. What may follow it inside an array can't follow it inside an
    # object, so a line that is valid in both is one value and nothing else.
    first = F.variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))), "$[0]", "variant")
    alone = F.try_parse_json(F.concat(F.lit('{"line":'), value, F.lit("}"))).isNotNull()
    return F.when(value.rlike(r"^\s*\{") & alone, first)


def typed_fields(doc: Column) -> Column:
    """Struct of the nine typed fields of a :func:`line_object` plus ``is_object`` and ``wrong_type``."""
    fields = {}
    wrong = []
    for name in STRING_FIELDS:
        kind = _json_type(doc, name)
        fields[name] = F.when(kind == "STRING", F.variant_get(doc, f"$.{name}", "string"))
        wrong.append(kind.isNotNull() & ~kind.isin("VOID", "STRING"))
    qkind = _json_type(doc, "quantity")
    fields["quantity"] = F.when(qkind.isin(*_INTEGER_TYPES), F.try_variant_get(doc, "$.quantity", "bigint"))
    wrong.append(qkind.isNotNull() & (qkind != "VOID") & fields["quantity"].isNull())
    pkind = _json_type(doc, "price")
    numeric = pkind.startswith("DECIMAL") | pkind.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES)
    fields["price"] = F.when(numeric, F.try_variant_get(doc, "$.price", "decimal(10,2)"))
    wrong.append(pkind.isNotNull() & (pkind != "VOID") & fields["price"].isNull())
    any_wrong = wrong[0]
    for w in wrong[1:]:
        any_wrong = any_wrong | w
    return F.struct(
        *[fields[n].alias(n) for n in EVENT_FIELDS],
        doc.isNotNull().alias("is_object"),
        F.coalesce(any_wrong, F.lit(False)).alias("wrong_type"),
    )


def parse_event_line(value: Column) -> Column:
    """The :func:`typed_fields` of a line. Over whole tables, ``with_parsed`` parses each line fewer times."""
    return typed_fields(line_object(value))


def is_blank_line(value: Column) -> Column:
    """True for an empty or whitespace-only line."""
    return value.rlike(r"(?U)^\s*$")
