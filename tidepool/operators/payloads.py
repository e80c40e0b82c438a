"""Avro payload jobs over binary columns: decode framed messages with their own writer
schema, present them in a reader schema's columns, set undecodable values aside,
render them as JSON for SQL, and encode rows back into framed Avro.

The registry of schemas is a small table (subject, version, schema_id, schema_json);
its size is checked before it is shipped to executors inside the UDF closures.
Decoding itself runs in Arrow-batched UDFs, one Python call per batch. The UDFs are
marked non-deterministic only so that the optimizer evaluates each once per row
instead of copying the call into every filter and projection that reads its result.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.functions import avro
from tidepool.session import ship_package

MAX_REGISTRY_ROWS = 100_000


def latest_versions(schemas: DataFrame) -> DataFrame:
    """One row per subject: its highest version with that version's id and schema."""
    latest = schemas.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema_json"), F.col("version")).alias("l"))
    return latest.select("subject", "l.version", "l.schema_id", "l.schema_json")


def registry(schemas: DataFrame, max_rows: int = MAX_REGISTRY_ROWS) -> dict[int, str]:
    """schema_id -> schema_json for every registered schema (size-checked collect)."""
    rows = schemas.select("schema_id", "schema_json").distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"schema registry holds more than {max_rows} schemas")
    return {int(r.schema_id): r.schema_json for r in rows}


def latest_schema(schemas: DataFrame, subject: str) -> tuple[int, str]:
    """(schema_id, schema_json) of the subject's highest version."""
    row = latest_versions(schemas.where(F.col("subject") == subject)).first()
    if row is None:
        raise ValueError(f"no schema registered for subject {subject}")
    return int(row.schema_id), row.schema_json


def version_schema(schemas: DataFrame, subject: str, version: int) -> tuple[int, str]:
    """(schema_id, schema_json) of one version of a subject."""
    row = schemas.where((F.col("subject") == subject) & (F.col("version") == version)).first()
    if row is None:
        raise ValueError(f"no version {version} of subject {subject}")
    return int(row.schema_id), row.schema_json


def _arrow(dt: T.DataType) -> pa.DataType:
    return to_arrow_type(dt)


DECODE_STATUS = [T.StructField("schema_id", T.IntegerType()), T.StructField("reason", T.StringType())]


def framed_decoder(spark, writers: Mapping[int, str], reader_json: str):
    """UDF: framed value -> struct(schema_id, reason, record).

    Each value is decoded with the writer schema named by its frame and the result
    is presented in the reader schema's fields, matched by name; a reader field the
    writer lacks is null. A null value gives a null record and null reason;
    otherwise reason is null on success or 'bad_frame', 'unknown_schema', 'bad_body'.
    """
    ship_package(spark)
    parsed = {int(k): avro.parse_schema(v) for k, v in writers.items()}
    reader = avro.parse_schema(reader_json)
    names = avro.record_fields(reader)
    rec_type = avro.spark_type(reader)
    out_type = T.StructType(DECODE_STATUS + [T.StructField("record", rec_type)])
    arrow_out = _arrow(out_type)

    def decode_one(v):
        if v is None:
            return {"schema_id": None, "reason": None, "record": None}
        sid = None
        try:
            sid, body = avro.unframe(v)
            if sid not in parsed:
                raise avro.AvroError("unknown_schema")
            rec = avro.decode_body(parsed[sid], body)
            if not isinstance(rec, dict):
                raise avro.AvroError("bad_body", "not a record")
            return {"schema_id": sid, "reason": None, "record": {n: rec.get(n) for n in names}}
        except avro.AvroError as exc:
            return {"schema_id": sid, "reason": exc.reason, "record": None}

    @F.arrow_udf(out_type)
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([decode_one(v) for v in values.to_pylist()], type=arrow_out)

    return decode.asNondeterministic()


def json_decoder(spark, writers: Mapping[int, str]):
    """UDF: framed value -> JSON text of the record in its writer schema (null when
    the value is null or does not decode). Longs stay exact JSON integers."""
    ship_package(spark)
    parsed = {int(k): avro.parse_schema(v) for k, v in writers.items()}

    def to_json(v):
        if v is None:
            return None
        try:
            sid, body = avro.unframe(v)
            if sid not in parsed:
                return None
            return json.dumps(avro.decode_body(parsed[sid], body), ensure_ascii=False,
                              default=lambda b: b.hex() if isinstance(b, bytes) else str(b))
        except avro.AvroError:
            return None

    @F.arrow_udf(T.StringType())
    def decode_json(values: pa.Array) -> pa.Array:
        return pa.array([to_json(v) for v in values.to_pylist()], type=pa.string())

    return decode_json.asNondeterministic()


def body_decoder(spark, schema_json: str):
    """UDF: unframed body -> record of ``schema_json``, null when it is not exactly one
    valid record."""
    ship_package(spark)
    schema = avro.parse_schema(schema_json)
    rec_type = avro.spark_type(schema)
    arrow_out = _arrow(rec_type)

    def one(v):
        if v is None:
            return None
        try:
            return avro.decode_body(schema, v)
        except avro.AvroError:
            return None

    @F.arrow_udf(rec_type)
    def decode_body(values: pa.Array) -> pa.Array:
        return pa.array([one(v) for v in values.to_pylist()], type=arrow_out)

    return decode_body.asNondeterministic()


def _normalized(name: str) -> str:
    return name.replace("_", "").lower()


def framed_encoder(spark, schema_id: int, schema_json: str, field_map: Mapping[str, str] | None = None):
    """UDF: struct of row fields -> framed Avro bytes under ``schema_json``.

    Schema fields take the struct field of the same name, or failing that the one
    equal after removing underscores and ignoring case (``failure_reason`` feeds
    ``failureREason``); ``field_map`` overrides. A value that does not fit its wire
    type raises, failing the job rather than writing a wrong record.
    """
    ship_package(spark)
    schema = avro.parse_schema(schema_json)
    wire = avro.record_fields(schema)
    explicit = dict(field_map or {})

    @F.arrow_udf(T.BinaryType())
    def encode(rows: pa.Array) -> pa.Array:
        out = []
        source_names = [f.name for f in rows.type]
        lookup = {_normalized(n): n for n in source_names}
        mapping = {w: explicit.get(w) or (w if w in source_names else lookup.get(_normalized(w))) for w in wire}
        for r in rows.to_pylist():
            if r is None:
                out.append(None)
                continue
            rec = {w: (r.get(src) if src else None) for w, src in mapping.items()}
            out.append(avro.frame(schema_id, avro.encode_body(schema, rec)))
        return pa.array(out, type=pa.binary())

    return encode.asNondeterministic()


def frame_parts(value: Column) -> tuple[Column, Column]:
    """(first byte is 0 and length >= 5, schema id) of a framed value, as built-ins."""
    ok = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(bytes([0])))
    sid = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return ok, F.when(sid >= 2 ** 31, sid - 2 ** 32).otherwise(sid).cast("int")
