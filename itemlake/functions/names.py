"""Rules for attribute and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column name policies. ``strict`` keeps names made only of ASCII letters and
# digits; ``identifier`` also allows the underscore; ``any`` keeps every name.
POLICIES = {
    "strict": r"^[A-Za-z0-9]+\z",
    "identifier": r"^[A-Za-z0-9_]+\z",
    "any": r"(?s)^.*\z",
}


def passes(name: Column, policy: str) -> Column:
    """Whether ``name`` is kept under ``policy``. The pattern is anchored at
    the very end of the text, so a trailing newline fails."""
    return F.coalesce(name.rlike(POLICIES[policy]), F.lit(False))


def target_table_name(table_name: Column) -> Column:
    """Published name of a store table: lower-cased, ``.`` replaced by ``_``,
    then every character outside a-z, 0-9 and ``_`` replaced by ``_``."""
    return F.regexp_replace(F.replace(F.lower(table_name), F.lit("."), F.lit("_")),
                            r"[^a-z0-9_]", "_")
