"""Symbols derived from delivered file names, and groups of symbols."""

from pyspark.sql import Column, functions as F


def symbol_of_path(col: str | Column) -> Column:
    """The symbol a delivered file stands for: its base name without the final '.csv'.

    'inbox/2026-04-06/ABCDE.A.csv' gives 'ABCDE.A'; case and every other
    character are kept.  Only the last '.csv' is removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def decoded_path(col: str | Column) -> Column:
    """A file path as Spark's `_metadata` reports it (URL-encoded), decoded to its real text.

    A literal '+' is kept: it is never encoded in such paths, so it must not
    turn into a space.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def symbol_of_file(col: str | Column = "_metadata.file_name") -> Column:
    """Symbol of the file a row was read from, e.g. '%5EKVX.csv' (that is '^KVX.csv') gives '^KVX'."""
    return symbol_of_path(decoded_path(col))


SYMBOL_GROUPS = 32


def symbol_group(symbol: str) -> Column:
    """The group, from 0, of the symbols that share a table's folders; changing it needs such tables to be written anew."""
    return F.pmod(F.xxhash64(symbol), F.lit(SYMBOL_GROUPS)).cast("int")
