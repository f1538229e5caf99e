"""Documents in the store's extended JSON, one per line, as typed columns.

The canonical form wraps typed values in objects (``{"$oid": ...}``,
``{"$numberInt": "5"}``, ``{"$date": {"$numberLong": ...}}``); the relaxed form
writes numbers plainly and dates as ISO-8601 text.  Both give the same columns.
Fields that no schema declares are found in the data and keep the type they show,
inside declared structs and lists too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Wrappers of numbers, from the narrowest type to the widest.
_NUMBERS = {"$numberInt": "int", "$numberLong": "bigint", "$numberDouble": "double"}


def _field_text(c: Column, name: str) -> Column:
    """Field ``name`` of an object that is held as JSON text; null for other text."""
    return F.get_json_object(c, f"$['{name}']")


def _instant(c: Column, have: T.DataType) -> Column:
    """The value of a ``$date``: milliseconds in a wrapper, or ISO-8601 text."""
    if isinstance(have, T.StructType):
        return F.timestamp_millis(c["$numberLong"].cast("bigint"))
    text = c.cast("string")
    return F.coalesce(F.timestamp_millis(_field_text(text, "$numberLong").try_cast("bigint")), F.try_to_timestamp(text))


def _unwrapped(c: Column, have: T.StructType) -> Column | None:
    """The plain value of a column of wrappers; None if it holds ordinary objects."""
    there = {f.name: f.dataType for f in have.fields}
    if there.keys() <= _NUMBERS.keys():
        widest = [kind for name, kind in _NUMBERS.items() if name in there][-1]
        return F.coalesce(*[c[name].cast(widest) for name in there])
    if there.keys() <= {"$oid", "$binary"}:
        decoded = {"$oid": lambda v: F.unhex(v), "$binary": lambda v: F.unbase64(v["base64"])}
        return F.coalesce(*[decoded[name](c[name]) for name in there])
    if there.keys() == {"$date"}:
        return _instant(c["$date"], there["$date"])
    if there.keys() == {"$numberDecimal"}:  # as text, which keeps all 34 digits
        return c["$numberDecimal"]
    return None


def _from_text(c: Column, want: T.DataType) -> Column:
    """A declared value of a field that holds plain text, or different kinds of values, in the export."""
    if isinstance(want, (T.StructType, T.ArrayType)):
        return F.from_json(c, want)
    if isinstance(want, T.BinaryType):
        wrapped = F.unbase64(_field_text(_field_text(c, "$binary"), "base64"))
        return F.coalesce(wrapped, F.unhex(F.coalesce(_field_text(c, "$oid"), c)))
    if isinstance(want, T.TimestampType):
        return _instant(F.coalesce(_field_text(c, "$date"), c), T.StringType())
    if isinstance(want, T.StringType):
        return c
    return F.coalesce(c.try_cast(want), *[_field_text(c, name).try_cast(want) for name in _NUMBERS])


def plain(c: Column, have: T.DataType, want: T.DataType | None = None) -> Column:
    """``c`` without wrappers at any depth; ``want`` is the declared type, if there is one."""
    if isinstance(have, T.ArrayType):
        element = want.elementType if isinstance(want, T.ArrayType) else None
        return F.transform(c, lambda e: plain(e, have.elementType, element))
    if isinstance(have, T.StructType):
        value = _unwrapped(c, have)
        if value is not None:
            return value
        declared = {f.name: f.dataType for f in want.fields} if isinstance(want, T.StructType) else {}
        fields = [plain(c[f.name], f.dataType, declared.get(f.name)).alias(f.name) for f in have.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return _from_text(c, want) if isinstance(have, T.StringType) and want is not None else c


def _as_read(want: T.DataType) -> T.DataType:
    """How a declared field is read that no document fills."""
    if isinstance(want, T.StructType):
        return T.StructType([T.StructField(f.name, _as_read(f.dataType)) for f in want.fields])
    return T.ArrayType(_as_read(want.elementType)) if isinstance(want, T.ArrayType) else T.StringType()


def _with_declared(found: T.StructType, want: T.StructType) -> T.StructType:
    """``found`` with the declared fields it lacks, so that an empty object isn't taken for a missing one."""
    declared = {f.name: f.dataType for f in want.fields}
    fields = []
    for f in found.fields:
        inner = declared.pop(f.name, None)
        both = isinstance(inner, T.StructType) and isinstance(f.dataType, T.StructType)
        fields.append(T.StructField(f.name, _with_declared(f.dataType, inner) if both else f.dataType))
    return T.StructType(fields + [T.StructField(name, _as_read(kind)) for name, kind in declared.items()])


def read_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The documents under ``path`` with plain values; one pass over the data finds their fields.

    ``schema`` says what text is to become where an export has plain text for
    an id or a date.  A line that is not JSON fails the read, as a cut-off
    export is not a whole collection.
    """
    want = schema or T.StructType([])
    found = _with_declared(spark.read.option("mode", "FAILFAST").json(path).schema, want)
    raw = spark.read.schema(found).option("mode", "FAILFAST").json(path)
    declared = {f.name: f.dataType for f in want.fields}
    return raw.select(*[plain(F.col(f"`{f.name}`"), f.dataType, declared.get(f.name)).alias(f.name) for f in found.fields])
