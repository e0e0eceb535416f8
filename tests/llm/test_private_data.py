"""Spans of personal data against a character-level search with Python's own patterns."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from lakeops.llm import private_data

from ..conftest import data_root

# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", " ", "Write to ann.lee@mail.example.org, or a@b.c_x@y.zz now.", "@a.b x@y x@.y a@b.", "1.2.3.4.5.6.7.8 300.1.1.1",
    "é 10.0.0.255 and 0010.1.1.1 1.1.1.0256", "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 5",
    "4111 1111 1111 1111 22", "1 2 3 4 5 6", "call +1 (202) 555-0143. or +44 20 7946 0958- +1 2 +123456789012345678",
    "\U0001F600 +1 202 555 0143 \U0001F600 x@y.org", "IBAN DE89 3704 0044 0532 0130 00 GB82WEST12345698765432 DE89370400440532013001",
    "SSN 123-45-6789", "part 123-45-6789", "a.b." * 30000 + "@x.y", "7 " * 60000, "+1" + "." * 50000, "x@a" + ".b" * 40000,
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(x: str) -> str:
        return re.sub(r"[^0-9]", "", x)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(kinds)
             if kind != "email" or len(text) < 100000
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def compare(spark, folder: str, texts: dict[int, str | None]) -> None:
    rows = private_data.document_private_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        if len(text) >= 100000 and "@" in text:
            continue  # the plain pattern takes quadratic time on such a run
        spans = plain_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (row.doc_id, row.spans, listed)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(k == kind for k, _, _ in spans) for kind in ("email", "ip", "card", "phone"))


def test_made_up_texts(spark, tmp_path):
    texts = dict(enumerate(TEXTS))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    compare(spark, str(tmp_path), texts)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    compare(spark, folder, {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()})


def test_validated_kinds_and_context(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS[12:15])), "id long, text string")
    found = {r.id: [(s.kind, s.hit) for s in r.private] for r in private_data.find_private_data(documents).collect()}
    assert found == {0: [("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432")],
                     1: [("national_id", "123-45-6789")], 2: []}


def test_mask_keeps_other_columns(spark):
    rows = [(1, "to a@b.org or +1 202 555 0143!", "x"), (2, None, "y"), (3, "nothing here", None), (3, "nothing here", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string")
    masked = private_data.mask_private_data(spark, documents, "")
    assert masked.columns == documents.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, "to <EMAIL> or <PHONE>!", "x"), *rows[1:]], key=str)
    assert private_data.mask_private_data(spark, documents.limit(0), "").count() == 0


def test_very_many_spans_in_one_text(spark):
    import time

    documents = spark.createDataFrame([(1, "mail a@b.org, né " * 100_000)], "doc_id long, text string")
    start = time.monotonic()
    row = private_data.find_private_data(documents).select(F.size("private").alias("n"), F.element_at("private", -1).start.alias("last")).first()
    assert (row.n, row.last) == (100_000, 17 * 99_999 + 5)
    masked = private_data.mask_private_data(spark, documents, "").first().text
    assert masked == "mail <EMAIL>, né " * 100_000
    assert time.monotonic() - start < 60


def test_context_decides_for_weak_kinds(spark):
    # All invented for the test.
    texts = {"national_id": ("SSN 123-45-6789", "part 123-45-6789"), "local_phone": ("Tel 0171 555 0199", "order 0171 555 0199"),
             "birth_date": ("born 3.4.1987", "built 3.4.1987")}
    for kind, (with_words, without) in texts.items():
        rows = private_data.find_private_data(spark.createDataFrame([(with_words,), (without,)], "text string")).collect()
        assert [[s.kind for s in r.private] for r in rows] == [[kind], []]
        assert abs(rows[0].private[0].score - 0.7) < 1e-9
