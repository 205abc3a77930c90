"""Text expressions: literal token splits, case folding and block extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between city and state in a port label.
PORT_SEPARATOR = ", "

#: Characters stripped from both ends of a label-file code or label.
LABEL_TRIM_CHARS = " '\t"

#: Line ends accepted in label files: CRLF, CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: Column | str, sep: str = PORT_SEPARATOR) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, 1)


def last_token(c: Column | str, sep: str = PORT_SEPARATOR) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, -1)


def fold_case(c: Column | str) -> Column:
    """Lower-case a join key.  Spaces are kept: keys compare untrimmed."""
    return F.lower(_col(c))


def trim_chars(c: Column | str, chars: str = LABEL_TRIM_CHARS) -> Column:
    """Strip any of ``chars`` from both ends of the text."""
    return F.btrim(_col(c), F.lit(chars))


def text_between(c: Column | str, marker: Column | str, end: str = ";") -> Column:
    """Text from the first occurrence of ``marker`` up to, not including, the next ``end``.

    ``marker`` is a literal string or a string column.  A missing marker,
    or a marker with no ``end`` after it, raises a runtime error in the
    task naming the marker, instead of silently yielding the rest of the
    text (``position`` and ``substring_index`` alone never fail).
    """
    text = _col(c)
    mark = F.lit(marker) if isinstance(marker, str) else marker
    start = F.position(mark, text)
    tail = F.substr(text, start, F.length(text))
    return (
        F.when(start == 0, F.raise_error(F.concat(F.lit("label marker not found: "), mark)))
        .when(
            F.position(F.lit(end), tail) == 0,
            F.raise_error(F.concat(F.lit(f"no {end!r} after label marker: "), mark)),
        )
        .otherwise(F.substring_index(tail, end, 1))
    )


def explode_lines(c: Column | str) -> Column:
    """One row per line, splitting at CRLF, CR or LF."""
    return F.explode(F.split(_col(c), LINE_BREAK_PATTERN))
