"""Header (key-value card) access on ``map<string,string>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def card(header: Column, name: str) -> Column:
    """Value of card ``name`` with the key compared case-insensitively.

    NULL when the card is absent.  Works on the map's entries so a header
    holding the same key in two spellings does not raise.
    """
    hit = F.filter(F.map_entries(header), lambda e: F.upper(e["key"]) == F.lit(name.upper()))
    return F.try_element_at(hit, F.lit(1))["value"]


def card_names(header: Column) -> Column:
    """The header's card names upper-cased, in map order.

    Keep it as a column of its own and look cards up with
    :func:`card_in`; each lookup is then a plain array search.
    """
    return F.transform(F.map_keys(header), lambda k: F.upper(k))


def card_in(header: Column, names: Column, name: str) -> Column:
    """Value of card ``name`` given the header's :func:`card_names`.

    Same result as :func:`card`: the first entry whose name matches
    case-insensitively, NULL when there is none.
    """
    pos = F.array_position(names, F.lit(name.upper()))
    return F.get(F.map_values(header), (pos - F.lit(1)).cast("int"))


def upper_keys(header: Column) -> Column:
    """The header with card names upper-cased.

    Where a card appears in two spellings the first one is kept, as
    :func:`card` does.  Built once per row, it turns later case-insensitive
    lookups into plain key lookups.
    """
    entries = F.transform(F.map_entries(header),
                          lambda e: F.struct(F.upper(e["key"]).alias("key"),
                                             e["value"].alias("value")))
    first = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, F.lit(1), i), lambda p: p["key"] == e["key"]))
    return F.map_from_entries(first)


def exact_card(header: Column, name: str) -> Column:
    """Value of card ``name``, key compared exactly; NULL when absent."""
    return F.try_element_at(header, F.lit(name))


def as_double(text: Column) -> Column:
    """Text to double; ``NaN`` text gives NaN, garbage gives NULL."""
    return F.trim(text).try_cast("double")


def as_long(text: Column) -> Column:
    """Text holding a whole number to long; anything else (``12.5``) gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def as_int(text: Column) -> Column:
    return F.trim(text).try_cast("int")
