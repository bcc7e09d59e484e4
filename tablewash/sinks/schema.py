"""Declared table schemas and conforming rows to them.

A schema may be given as a ``StructType``, as Spark DDL
(``"ID BIGINT, FirstName STRING"``), as ``"name:TYPE,name:TYPE"`` text, or as
a list of ``{"name": ..., "type": ...}`` fields.  Warehouse type names map to
Spark types: INTEGER/INT64 -> BIGINT and FLOAT/FLOAT64 -> DOUBLE (64-bit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.columns import qcol

# Warehouse type names and the Spark type each one maps to.
WAREHOUSE_TYPES = {
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "BYTES": "binary",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


class SchemaError(ValueError):
    """A declared schema, or rows that do not fit one."""


def _spark_type(name: str) -> T.DataType:
    key = name.strip().upper()
    ddl = WAREHOUSE_TYPES.get(key, name.strip())
    return T._parse_datatype_string(ddl)


def parse_schema(spec) -> T.StructType:
    """Turn any supported schema form into a StructType; repeated names are refused."""
    if isinstance(spec, T.StructType):
        fields = list(spec.fields)
    elif isinstance(spec, (list, tuple)):
        fields = [T.StructField(f["name"], _spark_type(f["type"]), True) for f in spec]
    elif isinstance(spec, str) and ":" in spec and "<" not in spec:
        fields = []
        for part in spec.split(","):
            name, typ = part.split(":", 1)
            fields.append(T.StructField(name.strip(), _spark_type(typ), True))
    elif isinstance(spec, str):
        parsed = T._parse_datatype_string(spec)
        fields = list(parsed.fields)
    else:
        raise SchemaError(f"unsupported schema {spec!r}")
    seen: set[str] = set()
    for f in fields:
        key = f.name.lower()
        if key in seen:
            raise SchemaError(f"column {f.name!r} is declared more than once")
        seen.add(key)
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


def strict_cast(c: Column, data_type: T.DataType, label: str) -> Column:
    """Cast that fails the job when a non-NULL value does not convert."""
    converted = c.try_cast(data_type)
    failure = F.raise_error(F.concat(F.lit(f"cannot convert {label} value '"), c.cast("string"), F.lit("'")))
    return F.when(c.isNull(), F.lit(None).cast(data_type)).otherwise(
        F.coalesce(converted, failure.cast(data_type))
    )


def conform_columns(
    df: DataFrame, schema: T.StructType, ignore_case: bool = False, exclude: tuple[str, ...] = ()
) -> list[Column]:
    """Columns of ``df`` selected in schema order, cast strictly by name.

    A schema column missing from ``df`` becomes NULL; a ``df`` column the
    schema lacks (other than those in ``exclude``) is an error.
    """
    def key(n: str) -> str:
        return n.lower() if ignore_case else n

    names = [c for c in df.columns if c not in exclude]
    by_key = {key(c): c for c in names}
    wanted = {key(f.name) for f in schema.fields}
    extra = [c for c in names if key(c) not in wanted]
    if extra:
        raise SchemaError(f"columns not in the target schema: {extra}")
    out = []
    source_types = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        src = by_key.get(key(f.name))
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif source_types[src] == f.dataType:
            out.append(qcol(src).alias(f.name))
        else:
            out.append(strict_cast(qcol(src), f.dataType, f.name).alias(f.name))
    return out


def conform(df: DataFrame, schema: T.StructType, ignore_case: bool = False) -> DataFrame:
    """``df`` conformed to ``schema`` (see :func:`conform_columns`)."""
    return df.select(*conform_columns(df, schema, ignore_case))
