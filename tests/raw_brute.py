"""A plain-Python reading of landed delay lines, to check the Spark parser against."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

from lakezones.schema import FIELD_NAMES, FLIGHT_FIELDS

HEADERS = {d: d.join(FIELD_NAMES) + d for d in ",;"}
DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def header_delim(text: str):
    for d, h in HEADERS.items():
        if text == h:
            return d
    return None


def parse_value(text: str, kind: str):
    """(ok, value)."""
    if text == "":
        return True, None
    if kind == "date":
        if not ISO.fullmatch(text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if kind == "int":
        if not INTEGER.fullmatch(text) or not -2**31 <= int(text) < 2**31:
            return False, None
        return True, int(text)
    if kind == "double":
        return (True, float(text)) if DECIMAL.fullmatch(text) else (False, None)
    return True, text


def parse(rows):
    """rows: (file_name, line_no, line).  Returns (good {key: tuple}, bad {key: reason})."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    good, bad = {}, {}
    for f, lines in files.items():
        lines.sort()
        delim = ","
        for n, line in lines:
            d = header_delim(clean(line))
            if d:
                delim = d
                break
        for n, line in lines:
            text = clean(line)
            if text == "" or header_delim(text):
                continue
            fields = next(csv.reader([text], delimiter=delim, quotechar='"'))
            if len(fields) != 28 or fields[27] != "":
                bad[(f, n)] = "fields"
                continue
            values, ok = [], True
            for (name, kind), field in zip(FLIGHT_FIELDS, fields):
                fine, v = parse_value(field, kind)
                ok = ok and fine
                values.append(v)
            if ok:
                good[(f, n)] = tuple(values)
            else:
                bad[(f, n)] = "value"
    return good, bad


def narrowest(values: list[str]) -> str:
    if not values:
        return "string"
    if all(INTEGER.fullmatch(v) and -2**31 <= int(v) < 2**31 for v in values):
        return "int"
    if all(INTEGER.fullmatch(v) and -2**63 <= int(v) < 2**63 for v in values):
        return "bigint"
    if all(DECIMAL.fullmatch(v) for v in values):
        return "double"
    if all(parse_value(v, "date") == (True, dt.date.fromisoformat(v)) if ISO.fullmatch(v) else
           False for v in values):
        return "date"
    return "string"


def drift(rows):
    """{(year, column): (type, drifted)} over files whose first non-blank line is the comma header."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    values = defaultdict(list)
    years = set()
    for f, lines in files.items():
        lines.sort()
        texts = [(n, clean(line)) for n, line in lines]
        first = next((t for _, t in texts if t != ""), None)
        if first != HEADERS[","]:
            continue
        year = int(re.search(r"(^|/)([0-9]{4})/[^/]*$", f).group(2))
        years.add(year)
        for _, t in texts:
            if t == "" or header_delim(t):
                continue
            fields = next(csv.reader([t], delimiter=",", quotechar='"'))
            if len(fields) != 28:
                continue
            for name, v in zip(FIELD_NAMES, fields):
                if v != "":
                    values[(year, name)].append(v)
    types = {(y, c): narrowest(values.get((y, c), [])) for y in years for c in FIELD_NAMES}
    out = {}
    for (y, c), t in types.items():
        kinds = {types[(y2, c)] for y2 in years}
        out[(y, c)] = (t, len(kinds) > 1)
    return out
