"""Personal data spans against Python's patterns, and values found by context."""

from __future__ import annotations

import random
import re

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm.personal_data import KINDS, personal_data

# All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for i, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p or 0) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((i, m.start(), m.end()))
    return out


def test_base_spans_equal_python(documents):
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "255.300.1.1", "007.1.2.3.4.5", "4111 1111-1111 1111", "4111111111111111", "+1 (988) 555-2485", "+12", "é\U0001F600", " ", "\n", "_", ".", "5", "word", "-", "a@b.c_d@e.f"]
    texts = [*ODD_TEXTS, "a" * 50_000 + "@", "1" * 50_000, "a@b.cc " * 500, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400))]
    rows = personal_data(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.base] == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]


def test_contexts_reveal_unseen_identifiers(documents):
    texts = [f"{prose(i, 20)} please call me on +1 (555) 010-{1000 + i} after {prose(i + 99, 3)}" for i in range(12)]
    unseen = f"{prose(77, 20)} please call me on 555-010-7788 after lunch"
    other = f"{prose(78, 20)} order number was 555-010-7799 {prose(79, 4)}"
    got = {r.doc_id: r for r in personal_data(documents([*texts, unseen, other, unseen])).collect()}
    start = unseen.index("555-")
    assert [tuple(s) for s in got[12].added] == [tuple(s) for s in got[14].added] == [(3, start, start + 12)]
    assert not any(got[i].added for i in [*range(12), 13])


def test_contexts_reveal_numbers_in_groups(documents):
    texts = [f"{prose(i, 20)} please call me on +1 (555) 010-{1000 + i} after {prose(i + 99, 3)}" for i in range(12)]
    texts += [f"{prose(i, 20)} charge my card 4111 1111 1111 1111{i:03} now" for i in range(1000) if luhn(f"4111111111111111{i:03}")][:12]
    unseen = ["(555) 010-7788", "555 010 7788", "06 12 34 56 78", "555 - 010 - 7788", "555-010-7788"]
    hidden = [f"room 12 please call me on {x} after lunch, 3 times" for x in unseen] + ["charge my card 4111 1111 1111 1112 now"]
    got = {r.doc_id: r for r in personal_data(documents([*texts, *hidden])).collect()}
    for i, (text, value) in enumerate(zip(hidden, [*unseen, "4111 1111 1111 1112"]), len(texts)):
        start = text.index(value)
        assert [tuple(s) for s in got[i].added] == [(2 if i == len(texts) + 5 else 3, start, start + len(value))], text


def test_context_reaches_past_other_numbers(documents):
    texts = [f"{prose(i, 20)} call room 12 +1 (555) 010-{1000 + i} after {prose(i + 99, 3)}" for i in range(12)]
    unseen = "call room 12 555-010-7788 24 hours a day"
    got = {r.doc_id: r for r in personal_data(documents([*texts, unseen])).collect()}
    assert [tuple(s) for s in got[12].added] == [(3, 13, 25)]


def test_empty_table(documents):
    assert personal_data(documents(["a"]).where("doc_id < 0")).count() == 0
