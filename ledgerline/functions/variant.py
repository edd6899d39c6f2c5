"""Typed reads from semi-structured (variant) change images.

A missing member, a JSON null and a value that cannot be cast all give NULL,
so staging never fails on one odd message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(member: str) -> str:
    return member if member.startswith("$") else f"$.{member}"


def v_get(v: Column | str, member: str, type_name: str) -> Column:
    """Member of a variant cast to a Spark type, NULL when absent or not castable."""
    return F.try_variant_get(F.col(v) if isinstance(v, str) else v, _path(member), type_name)


def v_text(v, member: str) -> Column:
    """Member as text exactly as sent (strings unchanged, JSON null gives NULL)."""
    return v_get(v, member, "string")


def v_long(v, member: str) -> Column:
    """Member as a 64-bit integer; the JSON number 12.0 gives 12."""
    return v_get(v, member, "bigint")


def v_double(v, member: str) -> Column:
    return v_get(v, member, "double")


def v_int_text(v, member: str) -> Column:
    """Integer member written as integer text, so 12.0 gives '12'."""
    return v_long(v, member).cast("string")


def v_instant(v, member: str) -> Column:
    """An instant sent either as epoch microseconds or as an ISO-8601 string."""
    return F.coalesce(F.timestamp_micros(v_long(v, member)), v_get(v, member, "timestamp"))


def v_has(v, member: str) -> Column:
    """True when the member is present, even if its value is a JSON null."""
    return v_get(v, member, "variant").isNotNull()


def is_nonempty_object(v: Column, usual: str | None = None) -> Column:
    """True for a variant object with at least one member.

    Reading the object as a map of members walks its top level and copies it;
    any other value (array, scalar, JSON null) gives NULL, hence False. Objects
    that have the ``usual`` member are known by it, without that copy.
    """
    filled = F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))
    return filled if usual is None else F.when(v_has(v, usual), F.lit(True)).otherwise(filled)
