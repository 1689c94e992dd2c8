"""Text expressions: trimming exported names and cutting statements out of batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rstrip_ws(col: Column | str) -> Column:
    """Remove trailing white space (spaces, tabs, line ends); case and leading text are kept."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"\s+$", "")


def rstrip_spaces(col: Column | str) -> Column:
    """Remove trailing blanks only, as fixed-width exported names are padded with spaces."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def counter_object_name(col: Column | str) -> Column:
    """Counter object name without its padding and its instance prefix (text up to the first ':')."""
    return F.regexp_replace(rstrip_spaces(col), r"^[^:]*:", "")


def cut_statement(text: Column | str, start: Column | str, end: Column | str) -> Column:
    """Cut one statement out of its batch text by byte offsets (two bytes per character).

    From character ``start div 2 + 1`` for ``(end - start) div 2`` characters,
    or to the end of the batch when ``end`` is -1.  Offsets past the end give
    the available part or an empty string; a NULL text gives NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    begin = F.floor(s / 2).cast("int") + 1
    length = F.when(e == -1, F.greatest(F.length(t) - begin + 1, F.lit(0))).otherwise(
        F.greatest(F.floor((e - s) / 2).cast("int"), F.lit(0)))
    return t.substr(begin, length)
