"""The landing-file readers against a plain Python reading of every landing line: a
character-by-character split outside double quotes, binding by position or by each
file's header, and the typed conversions, over the whole small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from lakeops.plans import landing, people
from lakeops.sources import people as people_src

INT = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(base, d))]


def split(text, sep):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == sep and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def convert(value, type_name):
    if value is None or type_name == "string":
        return value
    v = value.strip(" ")
    if type_name == "int":
        return int(v) if INT.fullmatch(v) and -2**31 <= int(v) < 2**31 else None
    if type_name == "double":
        return float(v) if DECIMAL.fullmatch(v) else None
    if type_name == "date":
        try:
            return dt.date.fromisoformat(v) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) else None
        except ValueError:
            return None
    raise ValueError(type_name)


def schema(text):
    return [tuple(part.split()) for part in text.split(",")]


def files(folder, sub):
    """``{file_name: [(line_no, text), ...]}`` of one landing folder, decoded."""
    frame = pd.read_parquet(os.path.join(folder, "landing_lines.parquet"))
    frame = frame[frame.file_name.str.startswith(f"landing/{sub}/")]
    charset = "latin-1" if sub == "orders" else "utf-8"
    out = defaultdict(list)
    for name, no, line in zip(frame.file_name, frame.line_no, frame.line):
        out[name].append((int(no), bytes(line).decode(charset, errors="replace")))
    return {k: sorted(v) for k, v in out.items()}


def by_position(folder, sub, decl, sep=","):
    cols = schema(decl)
    rows = []
    for lines in files(folder, sub).values():
        for no, text in lines[1:]:
            f = split(text, sep)
            rows.append(tuple(convert(f[i] if i < len(f) else None, t) for i, (_, t) in enumerate(cols)))
    return rows


def by_name(folder, sub, decl, sep=","):
    cols = schema(decl)
    rows = []
    for name, lines in files(folder, sub).items():
        header = [h.strip() if h is not None else None for h in split(lines[0][1], sep)]
        for no, text in lines[1:]:
            f = split(text, sep)
            row = []
            for col, t in cols:
                i = header.index(col) if col in header else None
                row.append(convert(f[i] if i is not None and i < len(f) else None, t))
            rows.append((name, *row))
    return rows


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12))


def _same_rows(got, expected):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(params=_folders())
def folder(request):
    return request.param


@pytest.fixture
def lines(spark, folder):
    return spark.read.parquet(os.path.join(folder, "landing_lines.parquet"))


def test_orders_by_position_and_by_name(lines, folder):
    got = [tuple(r) for r in landing.orders_positional(lines).collect()]
    _same_rows(got, by_position(folder, "orders", landing.ORDERS_POSITIONAL_SCHEMA))
    expected = [r[1:] for r in by_name(folder, "orders", landing.RETAIL_SCHEMAS["orders"])]
    _same_rows([tuple(r) for r in landing.orders_by_name(lines).collect()], expected)


def test_order_quantity_profile(lines, folder):
    groups = defaultdict(list)
    for order_id, _, _, quantity, _ in by_position(folder, "order_details", landing.ORDER_DETAILS_POSITIONAL_SCHEMA):
        if order_id is not None:
            groups[order_id].append(quantity)
    expected = []
    for order_id, qs in groups.items():
        known = [q for q in qs if q is not None]
        if len(qs) > 5 and known and min(known) > 12:
            expected.append((order_id, len(qs), min(known), math.fsum(known), max(known)))
    got = [tuple(r) for r in landing.order_quantity_profile(landing.order_details_positional(lines)).collect()]
    _same_rows(got, expected)


def test_categories_people_and_preview(lines, folder):
    cats = [r + (None,) for r in by_position(folder, "categories",
                                             "category_id string, category_name string, description string")]
    _same_rows([tuple(r) for r in landing.categories_declared(lines).collect()], cats)
    text = by_position(folder, "people", people_src.PEOPLE_TEXT_SCHEMA, sep="|")
    _same_rows([tuple(r) for r in people_src.people_text(lines).collect()], text)
    first = sorted(text, key=lambda r: tuple((x is not None, x.encode() if x else b"") for x in r))[:5]
    got = [tuple(r) for r in people.people_first_rows(people_src.people_text(lines)).collect()]
    assert sorted(got) == [(i + 1, r[0], r[1]) for i, r in enumerate(first)]


def test_load_report_and_manifest(lines, folder):
    expected = []
    for name, decl in landing.RETAIL_SCHEMAS.items():
        per_file = files(folder, name)
        rows = by_name(folder, name, decl)
        expected.append((name, len(per_file), len(rows), sum(1 for r in rows if r[1] is None)))
    got = sorted(tuple(r) for r in landing.landing_load(lines).collect())
    assert got == sorted(expected)
    frame = pd.read_parquet(os.path.join(folder, "landing_lines.parquet"))
    manifest = frame.groupby("file_name").agg(lines=("line_no", "size"), bytes=("line", lambda s: sum(map(len, s))),
                                              max_line_no=("line_no", "max"))
    expected_manifest = sorted((k, int(r.lines), int(r.bytes), int(r.max_line_no)) for k, r in manifest.iterrows())
    assert sorted(tuple(r) for r in landing.landing_file_manifest(lines).collect()) == expected_manifest
