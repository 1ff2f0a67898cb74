"""Column expressions for company-to-stake maps. Entries are sorted by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps with more entries than this are built by a separate expression.
LARGE_MAP_THRESHOLD = 500


def collect_map(key_col: str, value_col: str) -> Column:
    """Aggregate a group's rows into a map. Keys must be unique.

    Rows with a null key are skipped, so a group with only null keys yields an empty map. This
    preserves the rows of holders that have no holdings.
    """
    entries = _collect_entries(key_col, value_col)
    return _build_map_from_entries(F.sort_array(entries), F.size(entries))


def collect_nested_map(key_col: str, map_col: str) -> Column:
    """Aggregate a group's rows into a map of maps. See :func:`collect_map`."""
    entries = _collect_entries(key_col, map_col)
    # Maps are not orderable, so sort (key, index) pairs and look up the entries by index.
    indexed_keys = F.transform(
        entries, lambda entry, index: F.struct(entry["key"], index.alias("at"))
    )
    sorted_entries = F.transform(
        F.sort_array(indexed_keys), lambda pair: entries[pair["at"]]
    )
    return _build_map_from_entries(sorted_entries, F.size(entries))


def add_maps(left: Column, right: Column) -> Column:
    """Sum two maps by key. Unmatched keys keep their values; a null map is treated as empty."""
    summed = F.map_zip_with(left, right, lambda _, a, b: F.coalesce(a + b, a, b))
    entries = F.sort_array(F.map_entries(F.coalesce(summed, left, right)))
    return _build_map_from_entries(entries, F.greatest(F.size(left), F.size(right)))


def _collect_entries(key_col: str, value_col: str) -> Column:
    entry = F.struct(F.col(key_col).alias("key"), F.col(value_col).alias("value"))
    return F.collect_list(F.when(F.col(key_col).isNotNull(), entry))


def _build_map_from_entries(entries: Column, size: Column) -> Column:
    """Build a map like ``map_from_entries``, optimized for heavily skewed map sizes.

    Each Spark map expression reuses one hash table, which never shrinks and is cleared for every
    row. After a large map, such as a fund's, every small map would cost just as much. Large maps
    therefore use a second expression with its own hash table.
    """
    large_map = F.map_from_arrays(entries["key"], entries["value"])
    return F.when(size > LARGE_MAP_THRESHOLD, large_map).otherwise(
        F.map_from_entries(entries)
    )
