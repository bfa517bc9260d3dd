"""Fill-in-the-middle examples: texts cut at two lines and put in another order.

The lines of a text are kept in an indexable skip list. Each link of its express
lanes knows how many lines and how many code points it passes, so the place of
any line is found by going down the lanes and adding up widths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
LANE_STEP = 4


class LineSkipList:
    """The lines of a text; a lane stops at every fourth line of the lane below it."""

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1
        lane = [(1, w) for w in widths if w]
        self.lines = len(lane)
        self.lanes = [lane]
        while len(lane) > LANE_STEP:
            groups = (lane[i : i + LANE_STEP] for i in range(0, len(lane), LANE_STEP))
            lane = [(sum(units for units, _ in g), sum(chars for _, chars in g)) for g in groups]
            self.lanes.append(lane)

    def chars_before(self, line: int) -> int:
        """Code points before a line; the number of lines stands for the end."""
        passed = chars = at = 0
        for lane in reversed(self.lanes):
            at *= LANE_STEP
            while at < len(lane) and passed + lane[at][0] <= line:
                passed += lane[at][0]
                chars += lane[at][1]
                at += 1
        return chars


def checked_markers(markers: tuple[str, str, str]) -> tuple[str, str, str]:
    """Refuse markers that could be seen where one of them meets other text."""
    overlap = any(a[-n:] == b[:n] for a in markers for b in markers for n in range(1, min(len(a), len(b))))
    if not all(markers) or overlap or any(a in b for a, b in permutations(markers, 2)):
        raise ValueError("markers must not be empty, overlap or hold one another")
    return markers


def rearranged(doc_id: int, text: str, seed: int, percent: int, suffix_first: int, markers: tuple[str, str, str]) -> dict:
    """One row of :func:`fill_in_middle`; all choices follow from seed and id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, changed, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    lines = LineSkipList(text)
    row = {"doc_id": doc_id, "n": lines.lines, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or changed % 100 >= percent or any(m in text for m in markers):
        return row
    start, end = (lines.chars_before(n) for n in sorted((one % (lines.lines + 1), two % (lines.lines + 1))))
    prefix, suffix = markers[0] + text[:start], markers[1] + text[end:]
    form = "spm" if order % 100 < suffix_first else "psm"
    output = (suffix + prefix if form == "spm" else prefix + suffix) + markers[2] + text[start:end]
    return row | {"form": form, "prefix_chars": start, "middle_chars": end - start, "output": output}


def put_back(output: str, form: str, markers: tuple[str, str, str] = MARKERS) -> str:
    """The text from which an output of a given form was made."""
    if form == "plain":
        return output
    first, second = (markers[1], markers[0]) if form == "spm" else markers[:2]
    head, middle = output[len(first) :].split(markers[2])
    one, two = head.split(second)
    return two + middle + one if form == "spm" else one + middle + two


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each of ``docs(doc_id, text)``.

    ``n`` lines, each with its line feed, are cut into prefix, middle and suffix,
    and the middle is moved to the end. ``markers`` stand before prefix, suffix
    and middle. Of every hundred texts about ``percent`` are changed, and of these
    about ``suffix_first`` have the form ``spm`` (suffix, prefix, middle), the others
    ``psm``. Texts that are not changed, null, empty or hold a marker have the form
    ``plain`` and no cuts; the output of a null text is empty. Repeated ids make
    equal choices. Rows with a null ``doc_id`` are refused.
    """
    checked_markers(markers)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                ids, texts = (c.to_pylist() for c in b.slice(at, 500).columns)
                yield pa.RecordBatch.from_pylist([rearranged(i, t or "", seed, percent, suffix_first, markers) for i, t in zip(ids, texts)], ROW)

    checked = F.coalesce("doc_id", F.raise_error(F.lit("doc_id must not be null")).cast("long")).alias("doc_id")
    return docs.select(checked, "text").mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def with_text(examples: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``examples(form, output, …)`` with the original ``text`` in place of ``output``."""
    restore = F.udf(lambda output, form: put_back(output, form, markers), "string", useArrow=True)
    return examples.withColumn("text", restore("output", "form")).drop("output")


ROW = pa.schema([
    ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
    ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
])
