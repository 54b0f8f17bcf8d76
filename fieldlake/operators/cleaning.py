"""Schema-driven cleaning: drop header rows, fill blanks with defaults, cast.

All three are single ``select``s generated from the schema, so a wide table
costs one projection instead of a chain of ``withColumn`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default per type for NULL (and, for text, empty) values.
DEFAULTS = {
    T.StringType: "0",
    T.BooleanType: False,
    T.IntegerType: 0,
    T.DoubleType: 0.0,
}


def drop_header_rows(df: DataFrame, name_col: str, header_values: tuple[str, ...] = ("", "Player")) -> DataFrame:
    """Remove repeated table headers and blank rows (NULL names go too)."""
    return df.where(F.col(name_col).isNotNull() & ~F.col(name_col).isin(*header_values))


def _filled(c: Column, dtype: T.DataType, overrides: dict | None) -> Column:
    overrides = overrides or {}
    for t, v in overrides.items():
        if isinstance(dtype, t):
            return F.coalesce(c, F.lit(v))
    if isinstance(dtype, T.StringType):
        return F.when(c.isNull() | (c == ""), F.lit("0")).otherwise(c)
    if isinstance(dtype, T.StructType):
        fields = [_filled(c[f.name], f.dataType, overrides).alias(f.name) for f in dtype.fields]
        return F.struct(*fields)
    for t, v in DEFAULTS.items():
        if isinstance(dtype, t):
            return F.coalesce(c, F.lit(v))
    return c


def fill_defaults(df: DataFrame, columns: list[str] | None = None, overrides: dict | None = None) -> DataFrame:
    """Replace NULL or ``""`` by a per-type default, recursing into structs.

    Text becomes ``"0"``, booleans false, ints 0, doubles 0.0; other types
    (long, date, arrays) are left as they are.  A whitespace-only string is not
    blank.  ``columns`` limits the fill to some columns.
    """
    targets = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if targets is None or f.name in targets:
            out.append(_filled(c, f.dataType, overrides).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast named columns; text that does not read as the type becomes NULL."""
    return df.select(*[
        (F.col(f"`{n}`").try_cast(types[n]).alias(n) if n in types else F.col(f"`{n}`")) for n in df.columns
    ])
