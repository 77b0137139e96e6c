"""Plain-Python statement of the inbox rules (names, CSV parsing, once-only loads).

Used by the tests to check the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import re

DATE = re.compile(r"-([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(\.[^-]*)?$")
PREFIXES = [
    ("spotify-regional-", "spotify_export"),
    ("spotify-top50-", "spotify_top50"),
    ("deezer-top100-", "deezer_top100"),
    ("youtube-charts-top-songs-", "youtube_chart"),
    ("youtube-top100-", "youtube_chart"),
]
TYPES = {
    "spotify_export": ["int", "str", "str", "str", "str", "int", "int", "int", "bigint"],
    "spotify_top50": ["int", "str", "str", "str", "str"],
    "deezer_top100": ["int", "str", "str", "str", "str", "str", "int", "bool"],
    "youtube_chart": ["int", "int", "str", "str", "int", "bigint", "str", "str"],
}


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def file_date(name: str):
    m = DATE.search(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def layout(name: str):
    for prefix, lay in PREFIXES:
        if name.startswith(prefix):
            return lay
    return None


def market(name: str):
    for prefix, _ in PREFIXES:
        if name.startswith(prefix):
            return name[len(prefix) :].split("-", 1)[0]
    return None


def route(name: str):
    if "spotify" in name:
        return "spotify"
    if "youtube" in name:
        return "youtube"
    return None


def records(content: bytes) -> list[list[tuple[str, bool]]]:
    """CSV records as lists of (text, was_quoted); blank lines dropped; header kept."""
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    rows, row, buf = [], [], []
    quoted = in_quotes = False
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(c)
            i += 1
            continue
        if c == '"' and not buf:
            in_quotes = quoted = True
        elif c == ",":
            row.append(("".join(buf), quoted))
            buf, quoted = [], False
        elif c in "\r\n":
            row.append(("".join(buf), quoted))
            rows.append(row)
            row, buf, quoted = [], [], False
            if c == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 1
        else:
            buf.append(c)
        i += 1
    if buf or quoted or row:
        row.append(("".join(buf), quoted))
        rows.append(row)
    return [r for r in rows if r != [("", False)]]


def typed(value: tuple[str, bool] | None, kind: str):
    if value is None:
        return None
    text, was_quoted = value
    if text == "" and not was_quoted:
        return None
    if kind == "str":
        return text
    if kind == "bool":
        return {"true": True, "false": False}.get(text.lower())
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    number = int(text)
    limit = 2**31 if kind == "int" else 2**63
    return number if -limit <= number < limit else None


def parse(content: bytes, lay: str) -> list[tuple]:
    """Typed data records of one file read with ``lay``."""
    kinds = TYPES[lay]
    out = []
    for rec in records(content)[1:]:
        fields = list(rec[: len(kinds)]) + [None] * max(0, len(kinds) - len(rec))
        out.append(tuple(typed(f, k) for f, k in zip(fields, kinds)))
    return out
