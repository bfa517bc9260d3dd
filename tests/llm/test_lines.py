"""Duplicate lines against comparing every pair of lines."""

from __future__ import annotations

import random
from itertools import combinations

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm.lines import duplicate_lines, edit_distances, without_duplicate_lines


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits if text else 0):
        text = text or "q"
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "z", "é", text[at] * 2]) + text[at + 1 :]
    return text


def test_banded_distance_equals_the_full_table():
    rng = random.Random(1)
    for limit in (1, 2, 3, 5):
        pairs = []
        for _ in range(400):
            a = "".join(rng.choices("abc", k=rng.randint(limit, 30)))
            b = edited(a, rng.randint(0, limit + 2), rng)
            if len(b) >= limit and abs(len(a) - len(b)) <= limit:
                pairs.append((a, b))
        for (a, b), got in zip(pairs, edit_distances(pairs, limit).tolist()):
            want = plain_distance(a, b)
            assert got == want if want <= limit else got > limit, (a, b, limit)


def test_classes_equal_those_of_all_pairs(spark, documents):
    rng = random.Random(2)
    texts = [*ODD_TEXTS]
    bases = [prose(s, 9) for s in range(12)] + [prose(s, 9)[:n] for s, n in enumerate((10, 11, 14, 19, 24, 31, 38, 39, 40, 41), 50)] + ["tiny", "tinny", "-"]
    for _ in range(40):
        texts.append("\n".join(edited(b, rng.choice([0, 0, 1, 2, 3]), rng) if len(b) > 9 else b for b in rng.sample(bases, 9)))
    lines = {(i, n): x for i, t in enumerate(texts) if t is not None for n, x in enumerate(t.split("\n"))}
    distinct = sorted({x for x in lines.values() if x})
    near = combinations([x for x in distinct if 10 <= len(x) < 1000], 2)
    links = [(a, b) for a, b in near if abs(len(a) - len(b)) <= 2 and plain_distance(a, b) <= (2 if min(len(a), len(b)) >= 40 else 1)]
    group = {x: min(k for k, v in lines.items() if v == x) for x in distinct}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    rows = duplicate_lines(documents(texts)).collect()
    assert sum(len(a) < 40 for a, _ in links) > 20 and len(rows) == len(lines)
    for r in rows:
        text = lines[r.doc_id, r.line_no]
        assert (r.class_doc_id, r.class_line_no) == group.get(text, (r.doc_id, r.line_no))
        assert r.links == sum(text in pair for pair in links)
    kept = {r.doc_id: r for r in without_duplicate_lines(documents(texts)).collect()}
    for i, t in enumerate(texts):
        want = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if group.get(x, (i, n)) == (i, n))
        assert kept[i].text == want and kept[i].ids == "clash"


def test_short_lines_are_matched(documents):
    got = without_duplicate_lines(documents(["Menu\n\nThe anhely eran.\nWas", "Menu\n\nThe, anhely eran.\nDas"])).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["Menu\n\nThe anhely eran.\nWas", "\nDas"]


def test_empty_table(documents):
    assert without_duplicate_lines(documents(["a"]).where("doc_id < 0")).count() == 0
