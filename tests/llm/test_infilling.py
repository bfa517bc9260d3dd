"""Fill-in-the-middle examples against a plain cut of the list of lines."""

from __future__ import annotations

import hashlib
import re

import pytest
from made_up_texts import ODD_TEXTS, prose

from linkforge.llm.infilling import LineSkipList, checked_markers, fill_in_middle, with_text


def plain_cut(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_same_as_cutting_the_list_of_lines(spark, documents):
    texts = [prose(i, 1 + i * 7 % 90).replace(" a", "\n").replace("b", "\U0001F600") for i in range(150)]
    texts += [*ODD_TEXTS, "line\n" * 5000, "\n", "a\n<P>\nb", "<S", "P>\n<", "S>\nM>"]
    examples = fill_in_middle(documents(texts))
    got = {r.doc_id: tuple(r)[1:] for r in examples.collect()}
    assert got == {i: plain_cut(i, t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in with_text(examples).collect()} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("lines", [0, 1, 4, 5, 16, 17, 333])
def test_every_rank_is_found(lines):
    text = "".join("x" * (i * 7 % 5) + "\n" for i in range(lines))
    found = LineSkipList(text)
    assert found.lines == lines
    assert [found.chars_before(i) for i in range(lines + 1)] == [len("".join(text.splitlines(True)[:i])) for i in range(lines + 1)]


def test_no_text_is_changed_at_zero_percent(documents):
    assert {r.form for r in fill_in_middle(documents(["a\nb"] * 50), percent=0).collect()} == {"plain"}
    assert fill_in_middle(documents(["a"]).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("markers", [("", "b", "c"), ("ab", "ba", "c"), ("aa", "b", "c"), ("abc", "b", "d"), ("a", "a", "b")])
def test_ambiguous_markers_are_refused(markers):
    with pytest.raises(ValueError):
        checked_markers(markers)
