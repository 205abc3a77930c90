"""Code-label extraction from description text files.

A description file holds blocks such as::

    /* I94MODE: how the traveller came */
        value modefmt
        1 = 'Air'
        2 = 'Sea' ;

A block runs from the first case-sensitive occurrence of its marker up to,
not including, the next ``;``.  Comments and quotes get no special
treatment, so a block may run through comments (the visa block lives in
one).  Each block line holding ``=`` yields one entry: the code is the text
before the first ``=``, the label the text between the first and second
``=``; both are stripped of spaces, tabs and single quotes at both ends.
Codes stay text, so ``'047'`` keeps its zero.

The parse is a chain of column expressions over one row per file, so no
text goes through the Spark driver and many files parse in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.functions.text import explode_lines, text_between, trim_chars

#: Block markers of the arrivals description file, in file order.
DEFAULT_MARKERS = ("I94CIT", "I94PORT", "I94MODE", "I94ADDR", "I94VISA")

#: Lookup table fed by each marker.  Citizenship and residence share one.
LOOKUP_TABLES = {
    "I94CIT": "i94cit_res",
    "I94PORT": "i94port",
    "I94MODE": "i94mode",
    "I94ADDR": "i94addr",
    "I94VISA": "i94visa",
}


def label_entries(
    texts: DataFrame,
    markers: Sequence[str] | Mapping[str, str] = DEFAULT_MARKERS,
    text_col: str = "content",
    marker_col: str = "marker",
) -> DataFrame:
    """Turn marked ``code = label`` blocks into rows ``(marker, code, value)``.

    ``texts`` has one row per file with the whole text in ``text_col``.
    When ``markers`` is a mapping, its values replace the marker in the
    output (for example ``I94PORT`` -> ``i94port``).  Repeated lines give
    repeated rows; a missing marker or terminator fails the job.
    """
    names = dict(markers) if isinstance(markers, Mapping) else {m: m for m in markers}
    pairs = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(n).alias("n")) for m, n in names.items()])
    blocks = texts.select(F.explode(pairs).alias("p"), F.col(text_col).alias("t")).select(
        F.col("p.n").alias(marker_col), text_between(F.col("t"), F.col("p.m")).alias("block")
    )
    lines = blocks.select(marker_col, explode_lines("block").alias("line")).where(F.col("line").contains("="))
    return lines.select(
        marker_col,
        trim_chars(F.split_part("line", F.lit("="), F.lit(1))).alias("code"),
        trim_chars(F.split_part("line", F.lit("="), F.lit(2))).alias("value"),
    )


def lookup_entries(texts: DataFrame, text_col: str = "content") -> DataFrame:
    """All five arrivals lookups as ``(lookup, code, value)``."""
    return label_entries(texts, LOOKUP_TABLES, text_col=text_col, marker_col="lookup")
