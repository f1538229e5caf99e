"""Document ids: 12-byte object ids as hex text and as creation times.

Ids are stored as 12 bytes; references between documents use the same id as
24 lowercase hex characters.  The first four bytes are the big-endian Unix
seconds of creation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_BYTES = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_id_hex(c: Column | str, strict: bool = False) -> Column:
    """12 id bytes as 24 lowercase hex characters; null stays null.

    A value that is not exactly 12 bytes long gives null, or fails the query
    when ``strict`` is true.
    """
    c = _col(c)
    hexed = F.lower(F.hex(c))
    if not strict:
        return F.when(F.length(c) == ID_BYTES, hexed)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(c) == ID_BYTES, hexed)
        .otherwise(F.raise_error(F.concat(F.lit("object id is not 12 bytes: "), F.hex(c))))
    )


def object_id_created_at(c: Column | str) -> Column:
    """The UTC instant held in the first four bytes of an id (whole seconds).

    Accepts the binary id or its hex text.
    """
    c = _col(c)
    return F.timestamp_seconds(F.conv(F.substring(F.hex(c), 1, 8), 16, 10).cast("long"))


def object_id_created_at_hex(c: Column | str) -> Column:
    """As :func:`object_id_created_at`, for an id already given as hex text."""
    c = _col(c)
    return F.timestamp_seconds(F.conv(F.substring(c, 1, 8), 16, 10).cast("long"))


def hex_id_column(df: DataFrame, name: str, strict: bool = False) -> Column:
    """Hex text for column ``name`` of ``df``: binary ids are converted, text ids kept."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.BinaryType):
        return object_id_hex(F.col(name), strict)
    return F.col(name)


def object_id_strings(df: DataFrame, *names: str, strict: bool = False) -> DataFrame:
    """Replace each binary id column in ``names`` with its hex text, in place."""
    return df.withColumns({n: hex_id_column(df, n, strict) for n in names})


def bytes_as_hex(df: DataFrame, *names: str) -> DataFrame:
    """Binary columns among ``names`` (by default all) as lowercase hex text, two characters per byte, of any length."""
    binary = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BinaryType) and f.name in (names or df.columns)]
    return df.withColumns({name: F.lower(F.hex(F.col(f"`{name}`"))) for name in binary})
