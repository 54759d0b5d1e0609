"""Reshaping nested data: flattening structs and lists of structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _field_getter(name: str):
    return lambda x: x[name]


def _leaves(schema: StructType, path: list[str], col: Column | None, in_array: Column | None):
    for f in schema.fields:
        p = path + [f.name]
        c = col[f.name] if col is not None else F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            yield from _leaves(f.dataType, p, c, in_array)
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType) and in_array is None:
            for sub in f.dataType.elementType.fields:
                yield p + [sub.name], F.transform(c, _field_getter(sub.name))
        else:
            yield p, c


def flatten(df: DataFrame, path_names: bool = False, sep: str = "_") -> DataFrame:
    """Every leaf field as a top-level column, in schema order.

    Struct fields become scalars (null when the struct is null); a list of
    structs becomes one list per field, holding that field of each element
    in order (null when the list is null, empty when it is empty). Columns
    are named by leaf name, or by their path joined with ``sep`` when
    ``path_names`` is set; two leaves with one name are an error.
    """
    cols, seen = [], {}
    for path, c in _leaves(df.schema, [], None, None):
        name = sep.join(path) if path_names else path[-1]
        if name in seen:
            raise ValueError(f"leaf name {name!r} is used by {seen[name]} and {'.'.join(path)}; "
                             "use path_names=True")
        seen[name] = ".".join(path)
        cols.append(c.alias(name))
    return df.select(*cols)
