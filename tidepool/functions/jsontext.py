"""JSON texts that must be exactly one object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def sealed_object(text: Column, schema: str) -> Column:
    """The fields of ``schema`` from a JSON object, as ``v``, parsed inside an outer object.

    Spark's parser stops after the first complete value. Here a field ``z`` with a hash of
    the text follows it, which is found only if nothing but white space stands around the
    object. Take the column first and then ask ``is_one_object`` of it, so it is parsed once.
    """
    whole = F.concat(F.lit('{"v":'), text, F.lit(',"z":"'), _seal(text), F.lit('"}'))
    return F.from_json(whole, f"v struct<{schema}>, z string", STRICT)


def is_one_object(parsed: Column, text: Column) -> Column:
    """Whether ``text`` is one JSON object; never null."""
    return F.coalesce(parsed["v"].isNotNull() & (parsed["z"] == _seal(text)), F.lit(False))


def _seal(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def literal_text(value: Column, field: str, text: Column) -> Column:
    """A variant's string, or its boolean or number as ``text`` writes it; null for all others.

    ``field`` is the name under which the value stands in ``text``."""
    kind = F.schema_of_variant(value)
    found = F.try_variant_get(value, "$", "string")
    number = F.regexp_extract(text, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = number.try_cast("double") == found.try_cast("double")
    return F.when(kind.isin("STRING", "BOOLEAN"), found).when(~kind.rlike("^(OBJECT|ARRAY|VOID)"), F.when(same, number).otherwise(found))
