"""Column expressions that parse comma-separated report lines.

Landing reports are stored as text lines, so parsing happens in Spark as
column expressions: a line becomes an array of fields without leaving the JVM.
Quoting follows the usual CSV rule: a comma inside double quotes does not
split, enclosing quotes are removed and a doubled quote stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that does not occur in report text; it replaces the commas that
# separate fields so the line can be split on it.
_FIELD_BREAK = "\u0000"

# From the end of the previous match, a run of quoted segments and ordinary
# characters followed by a separating comma.  The quantifiers are possessive,
# so a comma inside quotes can never be taken for a separator.
_SEPARATOR = r'\G((?:"[^"]*+"?+|[^,"])*+),'

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, as written by some senders."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Raw fields of a line, split at commas outside double quotes."""
    return F.split(F.regexp_replace(line, _SEPARATOR, "$1" + _FIELD_BREAK), _FIELD_BREAK, -1)


def unquote(field: Column, empty_as_null: bool = True) -> Column:
    """Field value: enclosing quotes removed and ``""`` read as ``"``.

    An empty field is null unless ``empty_as_null`` is false.
    """
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    if empty_as_null:
        return F.when(field != "", value)
    return value


def parse_fields(line: Column, empty_as_null: bool = True) -> Column:
    """Array of field values of a line (see :func:`unquote`)."""
    return F.transform(split_fields(line), lambda f: unquote(f, empty_as_null))


def is_decimal(text: Column) -> Column:
    """True when the text is a decimal number."""
    return text.rlike(DECIMAL_NUMBER)
