"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"


def json_string_map(col: str | Column) -> Column:
    """Parse a JSON object of string values into ``map<string,string>``;
    malformed text gives NULL. Dotted keys are kept whole."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, STRING_MAP)


def sorted_map(entries: Column) -> Column:
    """A map built from an array of (key, value) structs, keys in sorted order."""
    return F.map_from_entries(F.array_sort(entries))


def label_key(labels: str | Column) -> Column:
    """A groupable, order-independent key for a label map: its entries sorted by key."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(c))


def label_value(labels: str | Column, name: str) -> Column:
    """Value of one label, '' when the label is absent (as monitoring selectors read it)."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.coalesce(F.try_element_at(c, F.lit(name)), F.lit(""))


def utc_wall_clock(ts: str | Column) -> Column:
    """The timestamp shifted so that date and format functions, which work in
    the session time zone, see its UTC calendar date and time whatever that
    zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(c, F.current_timezone())
