"""Message codecs: bytes to text, JSON parsing and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Timestamp format for JSON output: ISO-8601 with microseconds and an offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str) -> Column:
    """Message bytes as UTF-8 text that never fails.

    Each maximal invalid byte subsequence becomes one U+FFFD, as the Unicode
    standard recommends; valid text (JSON escapes included) is unchanged.
    A null value stays null and an empty value gives ''.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_json(text: Column | str, schema: T.StructType | str) -> Column:
    """Permissive JSON parse against a fixed schema.

    Field names match exactly (case-sensitive); a number read into a string
    field becomes its JSON text; a member of the wrong type gives null in that
    field only; malformed, non-object or JSON-null input gives all nulls, and so
    does text after the object's end.
    """
    return F.from_json(F.when(is_single_json(text), _col(text)), schema, {"mode": "PERMISSIVE"})


def is_single_json(text: Column | str) -> Column:
    """True when the text is one valid JSON value and nothing else; null for a null text."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]"))) == 1,
                      F.when(_col(text).isNotNull(), F.lit(False)))


def is_json_object(text: Column | str) -> Column:
    """True when the text is a JSON object, false when it is null, empty,
    malformed, or valid JSON of another kind (array, scalar, null)."""
    return F.coalesce(is_single_json(text) & F.json_object_keys(_col(text)).isNotNull(), F.lit(False))


def extract_field(text: Column | str, name: str = "text") -> Column:
    """One top-level member of a JSON object, without a full schema.

    A string member gives its decoded string, a number or boolean its JSON text;
    JSON null, an absent member or input that is not a JSON object gives null.
    """
    field = T.StructType([T.StructField(name, T.StringType())])
    return parse_json(text, field).getField(name)


def extract_string(text: Column | str, name: str = "text") -> Column:
    """One top-level string of a JSON object; null when the member is absent or of another type."""
    member = parse_json(text, T.StructType([T.StructField(name, T.VariantType())])).getField(name)
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), member.cast("string"))


def encode_json(*columns: Column | str) -> Column:
    """Serialize columns as one JSON object, in order, writing nulls as null.

    Timestamps are written in UTC with microseconds, so parsing the text back
    gives the row's values exactly.
    """
    cols = [_col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*cols), {
        "ignoreNullFields": "false",
        "timestampFormat": JSON_TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    })
