"""Column expressions that recover fund names and report dates from file names.

Reports arrive as ``<fund text>.<date text><optional description>.<ext>``; the
fund and the date exist only in that name.  These are plain column
expressions, so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(c: ColumnOrName) -> Column:
    """Snake case of a text column.

    In order: delete every character that is not a Unicode letter, digit,
    underscore, whitespace (no-break space included) or hyphen; turn each run
    of whitespace and hyphens into one ``_``; put ``_`` between an ASCII
    lower-case letter or digit and a following ASCII capital; lower-case.
    Nothing is trimmed.
    """
    kept = F.regexp_replace(_col(c), r"(?U)[^\p{L}\p{N}_\s-]", "")
    joined = F.regexp_replace(kept, r"(?U)[\s-]+", "_")
    split_camel = F.regexp_replace(joined, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(split_camel)


def fund_text(file_name: ColumnOrName) -> Column:
    """The text before the first ``.``; null when there is no dot or it comes first."""
    name = _col(file_name)
    return F.when(F.instr(name, ".") > 1, F.substring_index(name, ".", 1))


def fund_from_name(file_name: ColumnOrName) -> Column:
    """Fund name (snake case of the text before the first dot), or null."""
    snake = snake_case(fund_text(file_name))
    return F.when(snake != "", snake)


# Regular expressions whose first group is a date text, each with the formats to try on it.
DateShapes = Sequence[tuple[str, Sequence[str]]]

# Date shapes searched in a file name, each with the formats tried on its
# leftmost match, in order.  A shape whose match is not a valid date gives way
# to the next shape, never to a later match of the same shape.
DEFAULT_DATE_SHAPES: tuple[tuple[str, tuple[str, ...]], ...] = (
    (r"(\d{4}-\d{2}-\d{2})", ("yyyy-MM-dd",)),
    (r"(\d{2}-\d{2}-\d{4})", ("MM-dd-yyyy", "dd-MM-yyyy")),
    (r"(\d{2}_\d{2}_\d{4})", ("MM_dd_yyyy", "dd_MM_yyyy")),
    (r"(\d{8})", ("yyyyMMdd",)),
)


def shapes_of(patterns: Sequence[str]) -> DateShapes:
    """Date shapes for a caller's own patterns, their matches read in every known format.

    A text fits the formats of one shape only, so trying all of them is safe.
    """
    formats = [fmt for _, known in DEFAULT_DATE_SHAPES for fmt in known]
    return [(pattern, formats) for pattern in patterns]


def date_from_name(
    file_name: ColumnOrName,
    shapes: DateShapes = DEFAULT_DATE_SHAPES,
) -> Column:
    """Report date recovered from a file name, or null.

    ``shapes`` pairs a regular expression (capture group 1 is the date text)
    with the Spark date patterns tried on it.  The first valid date with a
    year of at least 1 wins.
    """
    name = _col(file_name)
    candidates = []
    for pattern, formats in shapes:
        text = F.regexp_extract(name, pattern, 1)
        for fmt in formats:
            parsed = F.try_to_date(F.when(text != "", text), fmt)
            candidates.append(F.when(F.year(parsed) >= 1, parsed))
    return F.coalesce(*candidates)


def is_csv_name(file_name: ColumnOrName) -> Column:
    """True for names ending in ``.csv`` in any letter case."""
    return F.lower(_col(file_name)).endswith(".csv")
