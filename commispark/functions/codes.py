"""Business codes: movement signs, parent customer codes, flags, KPI families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movement statuses that count as a sale (+1); any other status, null
# included, is a reversal (-1). Matching is exact: case and padding matter.
POSITIVE_STATUSES = ["ADDS", "NEWS", "DEOF", "REAC"]

# A carrier value that means the number was not ported.
NOT_DETERMINED = "No Determinado"

# Characters that a contract adds to its parent customer's code.
PARENT_SUFFIX = 13

# KPI family of a legend slot column, by slot name without its number.
KPI_FAMILIES = {"CAPTURA": 1, "GESTION": 2, "DESARROLLO": 3}


def movement_sign(status: Column) -> Column:
    """+1 for a sale status, -1 for anything else (null included)."""
    return F.when(status.isin(*POSITIVE_STATUSES), F.lit(1)).otherwise(F.lit(-1))


def parent_code(code: Column, suffix_len: int = PARENT_SUFFIX) -> Column:
    """Parent customer code.

    A code starting with '1', or no longer than the suffix, is its own parent;
    otherwise the parent is the code without its last ``suffix_len`` characters.
    Null stays null.
    """
    length = F.char_length(code)
    return (F.when(code.startswith("1") | (length <= suffix_len), code)
            .otherwise(F.substring(code, F.lit(1), length - F.lit(suffix_len))))


def portability_flag(carrier: Column) -> Column:
    """'No' when the donor carrier is null or 'No Determinado', else 'Si'."""
    return F.when(carrier.isNull() | (carrier == F.lit(NOT_DETERMINED)), F.lit("No")).otherwise(F.lit("Si"))


def kpi_family(slot: Column) -> Column:
    """Family number of a slot name such as 'captura_2' (name minus its last two characters)."""
    base = F.upper(F.substring(slot, F.lit(1), F.char_length(slot) - F.lit(2)))
    mapping = F.create_map(*[x for k, v in KPI_FAMILIES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, base).cast("int")
