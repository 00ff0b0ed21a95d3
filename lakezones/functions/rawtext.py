"""Parsing landed delay text lines with column expressions.

A landed file may carry a byte-order mark, ``\\r`` line ends, a ``,`` or ``;``
delimiter, repeated header lines, blank lines and broken lines.  Everything
here is a per-row expression, so parsing runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakezones.schema import FIELD_NAMES, FLIGHT_FIELDS

DELIMITERS = [",", ";"]
# A header is the 27 field names plus a trailing empty name.
HEADERS = {d: d.join(FIELD_NAMES) + d for d in DELIMITERS}
N_FIELDS = len(FIELD_NAMES) + 1

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _split_regex(delim: str) -> str:
    """The delimiter when outside double quotes (an even number of quotes follows it)."""
    d = "\\" + delim if delim in ".|;" else delim
    return d + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'


def clean_text(line: str | Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def header_delimiter(text: Column) -> Column:
    """',' or ';' when the text is a header line in that delimiter, else null."""
    out = None
    for d, h in HEADERS.items():
        out = F.when(text == h, F.lit(d)) if out is None else out.when(text == h, F.lit(d))
    return out


def unquote(field: Column) -> Column:
    """A field without enclosing double quotes, doubled quotes inside made single."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(field.rlike(r'^".*"$'), inner).otherwise(field)


def split_fields(text: Column, delim: Column) -> Column:
    """Fields of a line split on its file's delimiter, quotes honoured, trailing empties kept.

    Lines without a double quote (nearly all) take a plain split; only quoted
    lines pay for the quote-aware pattern, whose lookahead scans the rest of the
    line at every delimiter.
    """
    parts = None
    for d in DELIMITERS:
        plain = F.split(text, "\\" + d if d in ".|;" else d, -1)
        quoted = F.transform(F.split(text, _split_regex(d), -1), unquote)
        s = F.when(text.contains('"'), quoted).otherwise(plain)
        parts = F.when(delim == d, s) if parts is None else parts.when(delim == d, s)
    return parts


def value_ok(field: Column, kind: str) -> Column:
    """True when the field text is empty or parses as ``kind``."""
    empty = field == ""
    if kind == "date":
        ok = field.rlike(ISO_DATE_TEXT) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
    elif kind == "int":
        ok = field.rlike(INTEGER_TEXT) & field.try_cast("int").isNotNull()
    elif kind == "double":
        ok = field.rlike(DECIMAL_TEXT)
    else:
        ok = F.lit(True)
    return empty | ok


def typed_value(field: Column, kind: str) -> Column:
    """The field as ``kind``; empty text is null and strings stay as written."""
    v = F.when(field != "", field)
    if kind == "date":
        return F.to_date(v, "yyyy-MM-dd")
    if kind == "int":
        return v.cast("int")
    if kind == "double":
        return v.cast("double")
    return v


def well_formed(fields: Column) -> Column:
    """Exactly 28 fields, the last one empty (the trailing delimiter)."""
    return (F.size(fields) == N_FIELDS) & (F.get(fields, N_FIELDS - 1) == "")


def all_values_ok(fields: Column) -> Column:
    """Every typed field of a well-formed line parses (``get`` is null-safe past the end)."""
    ok = F.lit(True)
    for i, (_, kind) in enumerate(FLIGHT_FIELDS):
        if kind != "string":
            ok = ok & F.coalesce(value_ok(F.get(fields, i), kind), F.lit(False))
    return ok


def typed_columns(fields: Column) -> list[Column]:
    return [typed_value(F.get(fields, i), kind).alias(name)
            for i, (name, kind) in enumerate(FLIGHT_FIELDS)]


def batch_year(file_name: str | Column) -> Column:
    """The year folder of a landed file path such as ``airplane-delay/2018/x.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    y = F.regexp_extract(c, r"(^|/)([0-9]{4})/[^/]*$", 2)
    return F.when(y != "", y.cast("int"))
