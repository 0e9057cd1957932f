"""Expressions over all text inside a column, however deeply arrays, maps and structs nest it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType


def holds_text(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return holds_text(kind.elementType)
    if isinstance(kind, MapType):
        return holds_text(kind.keyType) or holds_text(kind.valueType)
    if isinstance(kind, StructType):
        return any(holds_text(f.dataType) for f in kind.fields)
    return isinstance(kind, StringType)


def any_text(c: Column, kind: DataType, test: Callable[[Column], Column]) -> Column:
    """True when ``test`` holds for some text inside ``c``, else false."""
    if isinstance(kind, StringType):
        found = test(c)
    elif isinstance(kind, ArrayType) and holds_text(kind):
        found = F.exists(c, lambda item: any_text(item, kind.elementType, test))
    elif isinstance(kind, MapType):
        found = (any_text(F.map_keys(c), ArrayType(kind.keyType), test)
                 | any_text(F.map_values(c), ArrayType(kind.valueType), test))
    elif isinstance(kind, StructType):
        found = F.lit(False)
        for f in kind.fields:
            found = found | any_text(c.getField(f.name), f.dataType, test)
    else:
        found = F.lit(False)
    return F.coalesce(found, F.lit(False))


def change_text(c: Column, kind: DataType, change: Callable[[Column], Column]) -> Column:
    """``c`` with ``change`` applied to every text inside it; its type stays.

    When keys of a map become equal, the entry of the first one stays.
    """
    if not holds_text(kind):
        return c
    if isinstance(kind, StringType):
        return change(c)
    if isinstance(kind, ArrayType):
        return F.transform(c, lambda item: change_text(item, kind.elementType, change))
    if isinstance(kind, StructType):
        fields = [change_text(c.getField(f.name), f.dataType, change).alias(f.name) for f in kind.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    values = F.transform(F.map_values(c), lambda v: change_text(v, kind.valueType, change))
    if not holds_text(kind.keyType):
        return F.map_from_arrays(F.map_keys(c), values)
    keys = F.transform(F.map_keys(c), lambda k: change_text(k, kind.keyType, change))
    entries = F.zip_with(keys, values, lambda key, value: F.struct(key.alias("key"), value.alias("value")))
    firsts = F.filter(entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1)
    return F.map_from_entries(firsts)
