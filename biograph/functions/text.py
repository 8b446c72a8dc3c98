"""Text expressions: TSV field splitting, name lists and fixed-width lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One TSV field, matched together with the tab before it; a line gets one before
# its first field.
# A field that opens with a double quote runs to its closing quote and may hold
# tabs and doubled quotes; text after the closing quote, up to the next tab, is
# kept literally.  Any other field runs to the next tab.
_TSV_FIELD = r'\t("[^"]*+(?:""[^"]*+)*+(?:"|\z)[^\t]*|[^\t]*)'
# Parts of a quoted field: the quoted body and what follows the closing quote.
_QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if there is one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(
        line
    )


def split_tab_fields(line: Column) -> Column:
    """Split on every tab, quotes being ordinary characters; keeps empty fields."""
    return F.split(line, "\t", -1)


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, _QUOTED_PARTS, 1)
    rest = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(
        field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)
    ).otherwise(field)


def split_tsv_fields(line: Column) -> Column:
    """Split a TSV line into fields, honouring double-quoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_TSV_FIELD), F.lit(1))
    return F.transform(raw, _unquote)


def join_names(names: Column, empty: str = "(none)") -> Column:
    """Join a list of names with ', ', or give ``empty`` for an empty list."""
    return F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit(empty))


def fixed_width(fmt: str, *cols: Column) -> Column:
    """printf-style line; unlike rpad/lpad, longer values are never cut."""
    return F.format_string(fmt, *cols)
