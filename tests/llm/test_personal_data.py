"""Personal data against plain regular expressions, and disguises. All names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm import personal_data
from tessera.llm.frames import SCHEMAS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    """Every leftmost match that passes its kind's check."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            passed = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if passed[kind]:
                found.append((kind, *match.span()))
    return found


def test_plain_spans_are_those_of_the_patterns():
    dice = random.Random(3)
    pieces = ["a", "b.c", "@", ".", "-", "%", "+", "1", "25", "256", "4111 1111 1111 1111", "4111-1111-1111-1111", "(", ")", " ", "_", "é", "+1 (017) 555-7713"]
    texts = ["".join(dice.choices(pieces, k=dice.randrange(25))) for _ in range(4000)]
    for text in texts:
        assert personal_data.find_plain(text) == by_patterns(text), text


def test_disguised_data_is_found_where_it_stands():
    cases = {
        "mail joe (at) example [dot] com now": "joe (at) example [dot] com",
        "é joe.b at example dot co dot uk": "joe.b at example dot co dot uk",
        "call plus one four eight seven five five five one two three four!": "plus one four eight seven five five five one two three four",
        "via one nine two dot one six eight dot one dot one.": "one nine two dot one six eight dot one dot one",
        "jоe@exаmple.com": "jоe@exаmple.com",
        "no. ４１１１ 1111 1111 1111": "４１１１ 1111 1111 1111",
        "jo​e@ex​ample.com": "jo​e@ex​ample.com",
    }
    for text, wanted in cases.items():
        found = personal_data.find_personal_data(text)
        assert [(text[start:end], disguised) for _, start, end, disguised in found] == [(wanted, True)], text
    for clean in ("look at example.com dot", "one two three four sheep", "meet at the dot", "deux ou trois", "10² ½"):
        assert personal_data.find_personal_data(clean) == []


def test_long_runs_are_read_once():
    runs = ["a" * 10**6, "1" * 10**6, "a@" * 10**5, "one " * 10**5, "." * 10**6, "+1" * 10**5, "a.b" * 10**5, " at" * 10**5, " " * 10**5 + "dot"]
    for text in runs:
        personal_data.find_personal_data(text)


def test_summary_of_odd_rows(spark):
    texts = ["x@y.zz, 1.2.3.4 and j (at) k.zz", None, "", "x@y.zz, 1.2.3.4 and j (at) k.zz"]
    docs = spark.createDataFrame([(i % 3, text, None, None, None) for i, text in enumerate(texts)], SCHEMAS["documents"])
    docs = docs.selectExpr("*", "1 AS plain", "2 AS spans", "3 AS personal_data")
    found = personal_data.summarise_personal_data(personal_data.mark_personal_data(docs)).collect()
    digest, none = (hashlib.sha256(spans).hexdigest() for spans in (b"email:0:6,ip:8:15", b""))
    full = (0, 1, 1, 0, 0, digest, "email:0:6,email:20:31,ip:8:15")
    assert sorted(map(tuple, found)) == [full, full, (1, 0, 0, 0, 0, none, ""), (2, 0, 0, 0, 0, none, "")]
    assert personal_data.mark_personal_data(docs.limit(0)).count() == 0
