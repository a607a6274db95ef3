"""Personal data: spans against a plain-Python reading of the patterns, checksums, masking, odd texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from reelscore.llm.personal_data import (document_personal_data, find_personal_data, mask_personal_data, mod97_valid,
                                         running_sum)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if confirmed(kind, m[0])]


# Made-up addresses and numbers; the card number is the public test number of card schemes.
TEXTS = [
    None, "", "plain words", "mail a.b@c.example.com_d@e.example.org, x@y", "🦉 é ann@mail.example.com 10.0.0.1",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.4 999999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (202) 555-0143, +49.30.1234567 +12 +1234567890123456",
    "a@b.c@d.e.f@g", "1 " * 30_000, "9" * 3_000, "x" * 3_000, "a." * 2_000 + "@",
    "10.0.0.1 " * 3_000 + "end@mail.example.com", "(+1 202 555 0143 4111111111111111)", "+" * 50_000,
]


def test_spans_equal_a_plain_reading(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("personal_data", F.lit(1))
    for row in find_personal_data(docs).collect():
        found = [f"{s.kind}:{s.start}:{s.end}" for s in row.personal_data if s.kind != "iban"]
        assert found == expected(row.text), row.text[:80]


def test_long_runs_stay_cheap(spark):
    docs = spark.createDataFrame([("x" * 2_000_000,), ("a." * 500_000 + "@",), ("9" * 1_000_000,)], "text string")
    assert [r.personal_data for r in find_personal_data(docs).collect()] == [[], [], []]


def test_bank_accounts_and_context(spark):
    # Example account numbers from the public registry's documentation.
    texts = [(1, "bank account DE89 3704 0044 0532 0130 00."), (2, "code GB82WEST12345698765432"), (3, "GB83WEST12345698765432")]
    rows = find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    accounts = [[s for s in row.personal_data if s.kind == "iban"] for row in rows]
    assert [len(a) for a in accounts] == [1, 1, 0] and accounts[0][0].score > accounts[1][0].score
    assert spark.range(1).select(mod97_valid(F.lit("GB82 WEST 1234 5698 7654 32"))).first()[0]


@pytest.mark.parametrize("after", [" Please pay", " BIC COBADEFFXXX", " 12 May", " A", ", thanks", ""])
def test_bank_accounts_before_capitals_and_digits(spark, after):
    # The registry's example number again.
    docs = spark.createDataFrame([(n + after,) for n in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00")], "text string")
    assert [r.text for r in mask_personal_data(docs).collect()] == ["[IBAN]" + after] * 2


def test_masking_leaves_nothing_and_touches_nothing_else(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert not expected(masked[i])
        if not expected(text):
            assert masked[i] == text
    assert masked[6] == "card [CARD] and 4111-1111-1111-1112"


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_running_sum(spark, n):
    values = [i % 7 for i in range(n)]
    row = spark.createDataFrame([(values,)], "v array<int>").select(running_sum(F.col("v"))).first()
    assert row[0] == [sum(values[:i + 1]) for i in range(n)]


def test_registered_job_equals_a_plain_reading(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    rows = document_personal_data(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    for row in rows:
        spans = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
