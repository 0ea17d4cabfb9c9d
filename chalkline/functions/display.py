"""Number and text formatting for the published report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.values import ColumnOrName, as_column, nan_to_null

_HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def to_percent(share: ColumnOrName) -> Column:
    """Convert a fraction to a percentage, returning null for non-numeric input."""
    return nan_to_null(as_column(share).try_cast("double")) * 100


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, rounding half to even. ``-0.0%`` keeps its sign."""
    # Unlike format_string, format_number rounds based on the exact binary value.
    return F.concat(F.call_function("format_number", percent, F.lit("0.0")), F.lit("%"))


def edge_class(edge: ColumnOrName) -> Column:
    """Classify an edge as ``positive``, ``negative``, or ``none`` if it is zero or missing."""
    edge = nan_to_null(edge)
    return F.when(edge > 0, "positive").when(edge < 0, "negative").otherwise("none")


def html_text(text: ColumnOrName) -> Column:
    """Escape text as single-line HTML element content. Null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
