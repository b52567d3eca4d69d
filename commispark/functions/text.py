"""Text clean-up and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters deleted from every text cell when an extract is loaded:
# double quote, ampersand and carriage return.
INGEST_STRIP = '"&\r'

# Characters deleted from names before the sales audit: comma, carriage
# return, double quote and the C1 control character U+0091.
AUDIT_STRIP = ',\r"\u0091'

# A mis-decoded capital N with tilde, and its repair.
BROKEN_ENYE = "Ã"
ENYE = "Ñ"


def strip_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def repair_enye(c: Column) -> Column:
    return F.replace(c, F.lit(BROKEN_ENYE), F.lit(ENYE))


def scrub_string_columns(df: DataFrame, chars: str = INGEST_STRIP,
                         columns: list[str] | None = None) -> DataFrame:
    """Delete ``chars`` from every string column (or the listed ones)."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not targets:
        return df
    return df.withColumns({c: strip_chars(F.col(c), chars) for c in targets})


def concat_labels(*cols: Column, sep: str = "|") -> Column:
    """Pipe-joined comparison key; a null part counts as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def owner_label(first_names: Column, surname: Column) -> Column:
    """' (<initial>. <first surname>)', or empty text without a first name."""
    has_name = first_names.isNotNull() & (F.char_length(first_names) > 0)
    return F.when(has_name, F.concat(F.lit(" ("), F.substring(first_names, 1, 1), F.lit(". "),
                                     F.coalesce(surname, F.lit("")), F.lit(")"))).otherwise(F.lit(""))
