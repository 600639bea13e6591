"""Parsing one JSON document per line, field by field.

A line is accepted when it is one JSON object. Its fields are typed with
Spark's JSON reader; a field of the wrong type (a quoted age, a float, a
string inside the score list) becomes null on its own without discarding the
other fields of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicweave.functions.text import trim_ascii

# Field types of an uploaded document.
DOCUMENT_FIELDS = [
    ("name", "string"),
    ("age", "int"),
    ("tag", "array<string>"),
    ("score", "array<int>"),
]
_CORRUPT = "_corrupt_record"
_SCHEMA = ", ".join(f"{n} {t}" for n, t in DOCUMENT_FIELDS) + f", {_CORRUPT} string"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def is_json_object(line: Column) -> Column:
    """True when the trimmed line is a single JSON object, with nothing after it.

    Spark's JSON functions stop at the end of the first value. So the line must
    also be the only element when put in an array, and the only field's value
    when put in an object.
    """
    c = trim_ascii(line)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    closed = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & closed, F.lit(False))


def parse_document(line: Column) -> Column:
    """``struct(name, age, tag, score)`` of a JSON-object line.

    The whole line is parsed once; only when some field fails its type is
    each field parsed again on its own, so one bad field nulls only itself.
    """
    whole = F.from_json(line, _SCHEMA, _OPTIONS)
    fields = []
    for name, dtype in DOCUMENT_FIELDS:
        alone = F.from_json(line, f"{name} {dtype}", {"mode": "PERMISSIVE"}).getField(name)
        fields.append(F.when(whole.getField(_CORRUPT).isNull(), whole.getField(name)).otherwise(alone).alias(name))
    return F.struct(*fields)
