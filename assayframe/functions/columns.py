"""Helpers for quoting column names, building structs and looking up constants."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces, as in indicator names, are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quoted(name))


def record(**fields: Column) -> Column:
    """Build a struct column with the given named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def constant_map(
    mapping: Mapping[str, object] | Mapping[int, object], value_type: str
) -> Column:
    """Build a map that Spark constant-folds, which is much faster than hundreds of `lit` calls."""
    key_type = "int" if all(isinstance(key, int) for key in mapping) else "string"
    parsed = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return parsed.cast(f"map<{key_type}, {value_type}>")
