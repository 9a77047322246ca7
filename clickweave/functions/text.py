"""Text checks on message bodies and JSON leaves."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Characters stripped from both ends of a body: space, tab, CR, LF.
_EDGE_CHARS = " \t\r\n"
# A JSON number or numeric text: optional sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(col: Column) -> Column:
    """Strip spaces, tabs, CR and LF at both ends (``trim`` keeps newlines)."""
    return F.btrim(col, F.lit(_EDGE_CHARS))


def json_object_sql(text: str, kind: str = "MAP<STRING, STRING>") -> str:
    """SQL for a text parsed as exactly one JSON object, or NULL.

    Spaces and line breaks around the object are allowed. The parser alone would
    accept single quotes and ignore whatever follows the object; read as the
    only element of an array, such texts are refused.
    """
    body = f"btrim({text}, ' \\t\\r\\n')"
    parsed = f"from_json(concat('[', {body}, ']'), 'ARRAY<{kind}>', map('allowSingleQuotes', 'false'))"
    one = f"get(filter(array({parsed}), found -> size(found) = 1), 0)[0]"
    return f"CASE WHEN startswith({body}, '{{') AND endswith({body}, '}}') THEN {one} END"


# A number as the JSON parser rewrites it when it is large or small.
_EXPONENT = r"[0-9]E-?[0-9]"


def plain_number(text: Column) -> Column:
    """A leaf's text with a number like ``1.23456785E7`` written out: ``12345678.5``. Numbers of more than 20 digits
    before the point or 18 behind it keep their exponent."""
    exact = text.try_cast("decimal(38,18)")
    written = F.regexp_replace(exact.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    rewritten = text.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$") & (exact.cast("double") == text.try_cast("double"))
    return F.when(rewritten, written).otherwise(text)


def plain_numbers(value: Column, kind: DataType, source: Column) -> Column:
    """The same for every text in a nested value that was read from the JSON text ``source``."""
    def each(part: Column, of: DataType) -> Column:
        if isinstance(of, StructType):
            return F.when(part.isNotNull(), F.struct(*[each(part[f.name], f.dataType).alias(f.name) for f in of]))
        if isinstance(of, ArrayType):
            return F.transform(part, lambda x: each(x, of.elementType))
        return plain_number(part)
    # As the only element of a list the value has a name, so it is read once.
    return F.when(source.rlike(_EXPONENT), F.transform(F.array(value), lambda x: each(x, kind))[0]).otherwise(value)


def is_number_text(text: Column) -> Column:
    """True when a leaf's text is a number; NULL stays NULL (absent is allowed)."""
    return F.trim(text).rlike(NUMBER_PATTERN)


def number_value(text: Column) -> Column:
    """The double a numeric leaf holds; NULL when absent or not a number."""
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))
