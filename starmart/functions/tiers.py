"""Derive a customer's current tier and benefits from their array of tier entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    flatten,
    lit,
    sort_array,
    try_element_at,
    when,
)


def active_entries(entries: Column) -> Column:
    """Return the entries whose ``active`` flag is true, preserving their order."""
    return F.filter(entries, lambda entry: entry["active"])


def current_tier(entries: Column) -> Column:
    """Return the tier of the last active entry, even if that tier is null."""
    return try_element_at(active_entries(entries), lit(-1))["tier"]


def active_benefits(entries: Column) -> Column:
    """Return the sorted, distinct benefits of all active entries regardless of tier, or null if there are none."""
    all_benefits = flatten(array_compact(active_entries(entries)["benefits"]))
    benefits = sort_array(array_distinct(array_compact(all_benefits)))
    return when(array_size(benefits) > 0, benefits)
