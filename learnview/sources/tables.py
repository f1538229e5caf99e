"""Reading source collections as DataFrames.

Sources are document-store exports: Parquet (the default) or JSON lines in
the store's extended JSON (:mod:`learnview.sources.extended_json`).  Reads apply a declared schema to the columns a job
needs and pass any other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnview.sources import schemas
from learnview.sources.extended_json import read_documents


def typed(column: Column, have: T.DataType, want: T.DataType) -> Column:
    """``column`` with the declared type; struct fields are matched by name.

    Declared fields come first, missing ones as null; undeclared fields follow.
    """
    if have == want:
        return column
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(column, lambda c: typed(c, have.elementType, want.elementType))
    if not (isinstance(have, T.StructType) and isinstance(want, T.StructType)):
        return column.cast(want)
    there = {f.name: f.dataType for f in have.fields}
    fields = [
        (typed(column[f.name], there[f.name], f.dataType) if f.name in there else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in want.fields
    ]
    fields += [column[name].alias(name) for name in there if name not in want.fieldNames()]
    return F.when(column.isNotNull(), F.struct(*fields))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` the declared columns of ``schema``, keeping extra columns.

    Declared columns come first, in declared order: a present column is cast
    to the declared type when it differs (:func:`typed`), and a missing one is a typed null
    (a field absent from every document).  Columns not declared follow
    unchanged.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    declared: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            declared.append(typed(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            declared.append(F.col(field.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{n}`") for n in df.columns if n not in names]
    return df.select(*declared, *extra)


def project_fields(df: DataFrame, fields: dict[str, str], keep_id: bool = True, id_col: str = "_id") -> DataFrame:
    """Select and rename fields by dotted path: ``{output name: path}``.

    A path may reach into structs (``learningObject.cuid``).  A top-level
    field the source does not have gives a null string column, as a field
    missing from every document would.  ``_id`` comes first unless
    ``keep_id`` is false.
    """
    present = set(df.columns)
    cols = []
    if keep_id and id_col in present:
        cols.append(F.col(id_col))
    for out, path in fields.items():
        top = path.split(".", 1)[0]
        if top in present:
            cols.append(F.col(path).alias(out))
        else:
            cols.append(F.lit(None).cast("string").alias(out))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its declared schema applied."""
    df = spark.read.parquet(table_path(root, name))
    if declared and name in schemas.TABLES:
        return conform(df, schemas.TABLES[name])
    return df


def collection_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Load an exported document collection, keeping nested fields.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines, extended JSON allowed).
    With ``schema``, the declared columns come first, typed, and fields that it
    does not declare follow, inside structs too.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "json":
        df = read_documents(spark, path, schema)
    else:
        raise ValueError(f"unsupported collection format {fmt!r}")
    return conform(df, schema) if schema is not None else df
