"""Personal data against the plain patterns, and disguised data back at its source. All data here is made up."""

import hashlib
import random
import re

import pytest

from labwise.llm import personal_data as pd_

CARD = "4111 1111 1111 1111"  # a well-known test number, not a real card
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    """The plain finds, by the patterns as they are."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_plain_finds_equal_the_patterns():
    draw = random.Random(11)
    parts = ["a@b.c", "@", ".", "-", " ", "+", "1", "25", "255.1.0.9", "x_y%", CARD, "+1 (555) 010-2030", "(", "é", "\n", "d@e", "00"]
    hits = 0
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        expected = by_pattern(text)
        assert [f[:3] for f in pd_.personal_data(text) if not f[3]] == expected, text
        hits += len(expected)
    assert hits > 3000


@pytest.mark.parametrize("kind, written", [
    ("email", "jo.doe (at) mail (dot) example (dot) com"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo_doe [AT] example.com"),
    ("email", "jo @ example.com"),
    ("email", "j\u043e\u200bdoe\uff20ex\u0430mple.com"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "\uff11\uff19\uff12.168.0.1"),
    ("card", "4111 1111\u20111111\u200b1111"),
    ("card", "four one one one 1111 1111 1111"),
    ("phone", "plus one five five five zero one zero two zero three zero"),
    ("phone", "+1\u00a0555\u2013010 20 30"),
])
def test_disguised_data_leads_back_to_its_source(kind, written):
    before = "Pr\u00e9face \u043f\u043e\u200b\u0442: one two; "
    text = before + written + ", or not."
    assert (kind, len(before), len(before) + len(written), True) in pd_.personal_data(text)


def test_ordinary_prose_has_no_personal_data():
    for text in ("Look at the dot product of one two three vectors.", "We met at noon. See section 1.2.3 at example.", "un deux trois",
                 "Привет, one - two @ home", "Version 300.1.1.1 costs 1234 5678 9012 3456"):
        assert pd_.personal_data(text) == []


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1" + " " * 2_000_000, "a@" * 1_000_000, "one " * 300_000, " dot" * 300_000):
        pd_.personal_data(text)


def test_documents(spark, tmp_path):
    rows = [(3, f"{CARD} then jo@example.com and 10.0.0.1 jo (at) example.org"), (1, None), (2, ""), (3, "+1 555 010 2030"), (None, "no data")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans, r.base_sha256) for r in pd_.personal_data_of_documents(spark, str(tmp_path)).collect())
    digest = hashlib.sha256(b"email:25:39,ip:44:52,card:0:19").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert found == [
        (0, 0, 0, 0, "", nothing), (0, 0, 0, 0, "", nothing), (0, 0, 0, 0, "", nothing),
        (0, 0, 0, 1, "phone:0:15", hashlib.sha256(b"phone:0:15").hexdigest()),
        (1, 1, 1, 0, "email:25:39,email:53:72,ip:44:52,card:0:19", digest),
    ]
    assert pd_.find_personal_data(docs.filter("false")).count() == 0
