"""Personal data in texts: fixed patterns, then identifiers known by context.

E-mail and IP addresses, card and phone numbers that match their patterns are
seeds. The words around seeds form lexical patterns; patterns and the
identifier-like values they surround are scored in turn, and values that only
reliable patterns surround are added to the seeds' kind. Everything is done
with Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Matches of each kind. Look-behinds keep a search from starting within a run
#: of characters that has failed from its start.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A word of digits that may be part of a number: up to 8 digits, not an IP address.
GROUP = r"(?!(?:[().-]{0,4}+[0-9]){9}|[0-9]++(?:\.[0-9]++){3})[(]*+[0-9][().0-9-]*+(?=[^\s\p{L}0-9@]*+(?:\s|\z))"
#: What may be an identifier: groups of digits with single spaces between them,
#: together no longer than the longest card number, or else a word with a digit
#: or an at sign.
CANDIDATE = rf"(?<!\S)(?:(?!\+?(?:[ ().-]{{0,4}}+[0-9]){{20}})\+?{GROUP}(?: (?:- )?{GROUP})++|\S*[0-9@]\S*)"
#: Forms that a value found by context must have.
FORMS = {
    "email": r"\A[^@\s]+@[^@\s]+\z",
    "ip": r"\A[0-9A-Fa-f]+([.:][0-9A-Fa-f]*){3,7}\z",
    "card": r"\A([^0-9]*[0-9]){12,19}[^0-9]*\z",
    "phone": r"\A[+(]?[0-9]([^0-9A-Za-z]*[0-9]){6,14}\z",
}
BLOCK = 512
MENTION = "struct<start: int, end: int, value: string, before: string, after: string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a match counts as one of its kind."""
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"),
        "card": F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value)),
        "phone": F.length(digits(value)).between(8, 15),
    }[kind]


def mentions(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their place and the text around them.

    Places are counted in code points, from the lengths of the matches and of
    the gaps between them. The text around a match may hold other matches. They
    are gathered in blocks, as adding to an array copies it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    later = F.slice(found, 2, F.size(found))
    after = F.zip_with(F.slice(gaps, 2, F.size(found)), later, lambda gap, value: F.left(F.concat(F.left(gap, F.lit(40)), F.when((F.length(gap) < 40) & value.isNotNull(), F.left(value, F.lit(40))).otherwise("")), F.lit(40)))
    parts = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"), after.alias("after"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.right(F.concat(done["last"], F.right(x["gap"], F.lit(60))), F.lit(60))
        mention = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"), x["after"].alias("after"))
        last = F.right(F.concat(before, F.right(x["value"], F.lit(60))), F.lit(60))
        return F.struct(end.alias("at"), last.alias("last"), F.concat(done["out"], F.array(mention)).alias("out"))

    def add_block(done: Column, part: Column) -> Column:
        start = F.struct(done["at"].alias("at"), done["last"].alias("last"), F.array().cast(f"array<{MENTION}>").alias("out"))
        block = F.aggregate(part, start, add)
        return F.aggregate(F.array(block), done, lambda done, b: F.struct(b["at"].alias("at"), b["last"].alias("last"), F.concat(done["out"], F.array(b["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(f"array<array<{MENTION}>>").alias("out"))
    numbers = F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int"))
    # A lambda's argument is computed once, an expression within a lambda for each element.
    blocks = F.flatten(F.transform(F.array(parts), lambda all: F.transform(numbers, lambda i: F.slice(all, i * BLOCK + 1, F.lit(BLOCK)))))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["out"]))


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, the valid mentions of each kind, and ``other`` candidates."""
    none = F.array().cast(f"array<{MENTION}>")
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({"at_sign": F.contains("text", F.lit("@")), "digit": F.col("text").rlike("[0-9]")})

    def matches(kind: str) -> Column:
        found = F.filter(mentions(F.col("text"), PATTERNS[kind]), lambda m: valid(kind, m["value"]))
        return F.when(F.col("at_sign" if kind == "email" else "digit"), found).otherwise(none)

    columns = {kind: matches(kind) for kind in KINDS}
    likely = lambda m: (F.length(digits(m["value"])) >= 6) | F.contains(m["value"], F.lit("@"))
    columns["other"] = F.when(F.col("at_sign") | F.col("digit"), F.filter(mentions(F.col("text"), CANDIDATE), likely)).otherwise(none)
    return marked.select("doc_id", *[c.alias(name) for name, c in columns.items()])


def trimmed(mention: Column) -> Column:
    """A candidate without the punctuation around it."""
    lead = F.length(F.regexp_extract(mention["value"], r"\A[^\p{L}0-9+(]*", 0))
    value = F.regexp_replace(mention["value"], r"\A[^\p{L}0-9+(]+|[^\p{L}0-9]+\z", "")
    start = mention["start"] + lead
    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), mention["before"].alias("before"), mention["after"].alias("after"))


def contexts(mention: Column) -> Column:
    """Two lexical patterns: the two words before, and one word on each side."""
    clean = lambda words: F.regexp_replace(F.lower(words), "[0-9]+", "0")
    before, after = clean(mention["before"]), clean(mention["after"])
    two = F.regexp_extract(before, r"(\S+\s+\S+)\s*\z", 1)
    one, following = F.regexp_extract(before, r"(\S+)\s*\z", 1), F.regexp_extract(after, r"\A\s*(\S+)", 1)
    both = F.when((one != "") & (following != ""), F.concat(one, F.lit(" * "), following))
    return F.array_compact(F.array(F.when(two != "", two), both))


def contextual(found: DataFrame, rounds: int, least_seeds: int, confidence: float) -> DataFrame:
    """``doc_id, spans`` of candidates that reliable patterns surround.

    A pattern's confidence in a kind is the mean of its different values'
    scores, a value's score the highest confidence among its patterns; seeds
    keep score 1 for their kind and 0 for others. Only patterns with at least
    ``least_seeds`` different seeds of the kind count. Each (pattern, value) pair
    is one edge however often it occurs, so copies of a text add no weight.
    """
    seeds = [found.select(F.explode(kind).alias("m"), F.lit(i).alias("kind")) for i, kind in enumerate(KINDS)]
    covered = F.concat(*KINDS)
    apart = lambda m: ~F.exists(covered, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    others = found.select("doc_id", F.explode(F.filter(F.transform("other", trimmed), apart)).alias("m"))
    edges = reduce(DataFrame.union, seeds).union(others.select("m", F.lit(-1)))
    edges = edges.select(F.explode(contexts(F.col("m"))).alias("pattern"), F.col("m.value").alias("value"), "kind")
    edges = stored(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "context_edges")
    scores = [F.when(F.col("kind") == i, 1.0).otherwise(0.0).alias(k) for i, k in enumerate(KINDS)]
    values = edges.groupBy("value").agg(F.max("kind").alias("kind")).select("value", "kind", *scores)
    for _ in range(rounds):
        totals = [F.avg(k).alias(k) for k in KINDS] + [F.count_if(F.col("v.kind") == i).alias(f"{k}_seeds") for i, k in enumerate(KINDS)]
        rated = edges.drop("kind").join(values.alias("v"), "value").groupBy("pattern").agg(*totals)
        sure = [F.when(F.col(f"{k}_seeds") >= least_seeds, F.col(k)).otherwise(0.0).alias(k) for k in KINDS]
        rated = rated.select("pattern", *sure).where(F.greatest(*KINDS) > 0)
        best = edges.groupBy("value").agg(F.max("kind").alias("kind")).join(
            edges.drop("kind").join(rated, "pattern").groupBy("value").agg(*[F.max(k).alias(k) for k in KINDS]), "value", "left"
        )
        values = stored(best.select("value", "kind", *[F.when(F.col("kind") == i, 1.0).when(F.col("kind") >= 0, 0.0).otherwise(F.coalesce(k, F.lit(0.0))).alias(k) for i, k in enumerate(KINDS)]), "context_scores")
    suits = [F.when((F.col(k) >= confidence) & (F.col(k) == F.greatest(*KINDS)) & F.col("value").rlike(FORMS[k]), i) for i, k in enumerate(KINDS)]
    accepted = values.where("kind < 0").select("value", F.coalesce(*suits).alias("kind")).where("kind is not null")
    spans = others.select("doc_id", "m.*").join(accepted, "value")
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("spans"))


def places(mentions: str, kind: int) -> Column:
    """The spans of a column of mentions, marked with their kind."""
    return F.transform(mentions, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def count_of(spans: str, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 5, confidence: float = 0.5) -> DataFrame:
    """``doc_id, base, added`` with the spans of each document.

    Spans are structs of ``kind`` (its number in :data:`KINDS`), ``start`` and
    ``end`` in code points, sorted by kind and start. ``base`` holds the valid
    matches of the fixed patterns, ``added`` what context has found besides. A
    null or empty text has none. ``doc_id`` must be unique and not null.
    """
    found = stored(scanned(docs), "personal_data")
    base = F.concat(*[places(k, i) for i, k in enumerate(KINDS)])
    more = contextual(found, rounds, least_seeds, confidence)
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return found.join(more, "doc_id", "left").select("doc_id", base.alias("base"), F.array_sort(F.coalesce("spans", none)).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
