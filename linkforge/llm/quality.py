"""Document quality and toxicity from weak labels.

Several heuristic labellers vote on each document or abstain. Expectation
maximisation estimates how often each is right from how they agree, which gives
every document a posterior probability. A linear scorer on hashed words learns
from the posteriors and scores all documents, also those on which no labeller
voted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkforge.llm.storage import stored

BUCKETS = 1 << 22
ECHO = BUCKETS  # a word that repeats the one before it
#: How often hand labels are right.
READER_TRUST = 0.9999
#: What people are called to insult them, in English, German, French and Spanish.
NAMES = (
    "arsehole", "asshole", "bastard", "bitch", "clown", "cretin", "dimwit", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "scum", "trash", "vermin",
    "abschaum", "arschloch", "depp", "dummkopf", "idiot", "miststück", "schwachkopf", "trottel", "versager",
    "abruti", "bouffon", "connard", "crétin", "idiot", "imbécile", "minable", "ordure", "raté", "salaud",
    "basura", "cabrón", "escoria", "gilipollas", "idiota", "imbécil", "payaso", "perdedor", "tonto",
)
#: Words of contempt.
CONTEMPT = (
    "contemptible", "disgusting", "dumb", "pathetic", "repulsive", "stupid", "useless", "vile", "worthless",
    "dumm", "ekelhaft", "erbärmlich", "lächerlich", "nutzlos", "wertlos", "widerlich",
    "débile", "dégoûtant", "inutile", "lamentable", "pathétique", "répugnant", "stupide",
    "asqueroso", "despreciable", "estúpido", "inútil", "patético", "repugnante",
)
#: Swear words.
PROFANITY = (
    "bullshit", "crap", "damn", "fuck", "fucking", "shit",
    "scheiße", "scheiss", "verdammt", "verfickt",
    "merde", "putain", "foutre",
    "joder", "mierda", "puta",
)
#: Phrases that attack or silence a reader.
ATTACKS = (
    "drop dead", "get lost", "go to hell", "i hate you", "kill yourself", "nobody likes you", "shut up",
    "fahr zur hölle", "halt den mund", "halt die klappe", "ich hasse dich", "niemand mag dich", "verpiss dich",
    "ferme-la", "je te déteste", "personne ne t'aime", "ta gueule", "tais-toi", "va en enfer",
    "cállate", "muérete", "nadie te quiere", "te odio", "vete al infierno",
)
#: Words for the reader.
READER = ("you", "your", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "ton", "tú", "eres", "usted", "ustedes")


def share(text: Column, pattern: str) -> Column:
    """Share of a text's characters that match a pattern."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def vote(no: Column, yes: Column) -> Column:
    """0 or 1 where a condition holds, else -1 for no vote."""
    return F.when(no, 0).when(yes, 1).otherwise(-1)


def quality_votes(text: Column) -> dict[str, Column]:
    """Votes for (1) and against (0) a text being clean prose.

    Against it speak words in capitals, runs of symbols and column bars, a word
    repeated at once, and repeated lines.
    """
    signs = {"capitals": r"\p{Lu}{2,}", "symbols": r"[^\p{L}\p{N}\s]{2,}|\|", "echoes": r"(?<!\S)(\S++)\s+(?=\1(?!\S))"}
    lines = F.split(text, "\n")
    new_lines = F.size(F.array_distinct(lines)) / F.size(lines)
    return {name: vote(share(text, sign) > 0.05, share(text, sign) < 0.03) for name, sign in signs.items()} | {
        "lines": vote(new_lines < 0.6, (new_lines == 1) & (F.size(lines) > 2)),
    }


def phrases(*wanted: str, endings: str = "") -> str:
    """A pattern for any of some words or phrases, as whole words in small letters."""
    return rf"(?<!\p{{L}})(?:{'|'.join(dict.fromkeys(wanted))}){endings}(?!\p{{L}})"


def toxicity_votes(text: Column) -> dict[str, Column]:
    """Votes for (1) a text being insulting; no vote without a sign of it.

    The labellers overlap: a reader who is called names gives two votes.
    """
    text = F.lower(text)
    insult = phrases(*NAMES, *CONTEMPT, endings="(?:e[nrs]?|s|es)?")
    signs = {
        "names": phrases(*NAMES, endings="(?:en|s|es)?"),
        "contempt": phrases(*CONTEMPT, endings="(?:e[nrs]?|s|es)?"),
        "profanity": phrases(*PROFANITY),
        "attacks": phrases(*ATTACKS),
        "address": rf"{phrases(*READER)}(?:[^\p{{L}}.!?]+\p{{L}}+){{0,3}}[^\p{{L}}.!?]+{insult}",
    }
    # Most texts have no sign at all, which one search tells.
    some = text.rlike(phrases(*NAMES, *CONTEMPT, *PROFANITY, *ATTACKS, endings="(?:e[nrs]?|s|es)?"))
    return {name: F.when(some & text.rlike(sign), 1).otherwise(-1) for name, sign in signs.items()}


@dataclass
class LabelModel:
    """Class share and, for each labeller, the chance of a 0, a 1 and no vote by true class.

    The chance of no vote is 1 in both classes where silence tells nothing.
    """

    share: float
    chances: np.ndarray  # labellers x class x vote

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of votes (-1: none)."""
        logs = np.tile(np.log([1 - self.share, self.share]), (len(votes), 1))
        for labeller, column in enumerate(votes.T):
            logs += np.log(self.chances[labeller][:, column]).T
        return 1 / (1 + np.exp(logs[:, 0] - logs[:, 1]))


def estimate(votes: np.ndarray, counts: np.ndarray, trust: list[float | None], readers: list[bool], rounds: int = 100) -> LabelModel:
    """Expectation maximisation over vote patterns and how often each occurs.

    It starts from labellers that are right with probability ``trust``. None
    stands for a labeller that only ever votes 1, mostly on class 1, so that its
    silence tells something too. As much as one imagined vote keeps chances away
    from 0 and 1. The trust in ``readers`` is kept, so that heuristics which miss
    the same documents together don't outvote them.
    """
    right = np.array([[[0.01, 0.02, 0.97], [0.01, 0.49, 0.5]] if t is None else [[t, 1 - t, 1], [1 - t, t, 1]] for t in trust])
    silence = np.array([t is None for t in trust])
    model = LabelModel(0.5, right)
    counts = counts * ((votes >= 0) | silence).any(1)
    for _ in range(rounds):
        p = model.posterior(votes)
        weights = np.stack([1 - p, p]) * counts
        chances = np.stack([
            np.stack([weights[:, column == v].sum(1) + start[:, v] for v in (0, 1, -1)], axis=1) for column, start in zip(votes.T, right)
        ])
        chances[~silence, :, 2] = 0
        chances /= chances.sum(2, keepdims=True)
        chances[~silence, :, 2] = 1
        chances[readers] = right[readers]
        model = LabelModel(float((weights[1].sum() + 1) / (weights.sum() + 2)), chances)
    return model


def buckets(words: pa.StringArray, kind: str) -> np.ndarray:
    return (hash_array(words.to_numpy(zero_copy_only=False), hash_key=f"{kind:16}", categorize=False) % BUCKETS).astype(np.int64)


def features_of(texts: pa.StringArray, by_share: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, bucket, value`` of each text's words and word beginnings.

    Words are taken in small letters without symbols. ``by_share`` adds the
    shapes of words, in which a run of capitals, small letters or digits is one
    sign, and values a bucket by its share of the text's words, which tells how a
    text is written. Otherwise a bucket counts once however long the text is,
    which finds single words.
    """

    def split(changed: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
        lists = pc.utf8_split_whitespace(changed)
        size = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(lists)), size)
        return row, 1 / size[row], lists.flatten().dictionary_encode()

    row, value, words = split(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}\s]+", ""))
    place = words.indices.to_numpy()
    found = [(row, buckets(words.dictionary, "word")[place], value), (row, buckets(pc.utf8_slice_codeunits(words.dictionary, 0, 4), "start")[place], value)]
    if by_share:
        echo = np.flatnonzero((place[1:] == place[:-1]) & (row[1:] == row[:-1])) + 1
        found.append((row[echo], np.full(len(echo), ECHO), value[echo]))
        for run, sign in ((r"\p{Lu}{2,}", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
            texts = pc.replace_substring_regex(texts, run, sign)
        row, value, shapes = split(texts)
        found.append((row, buckets(shapes.dictionary, "shape")[shapes.indices.to_numpy()], value))
    return tuple(np.concatenate(x) for x in zip(*found))


def merged(row: np.ndarray, column: np.ndarray, value: np.ndarray, by_share: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each row and bucket."""
    key, place = np.unique(row * (BUCKETS + 1) + column, return_inverse=True)
    return key // (BUCKETS + 1), key % (BUCKETS + 1), np.bincount(place, value, len(key)) if by_share else np.ones(len(key))


@dataclass
class LinearScorer:
    """Log odds of class 1: an offset and a weight for each bucket, most of them 0."""

    offset: float
    weights: np.ndarray
    by_share: bool

    def chances(self, texts: pa.StringArray) -> np.ndarray:
        row, column, value = features_of(texts, self.by_share)
        known = np.flatnonzero(self.weights[column])
        row, column, value = merged(row[known], column[known], value[known], self.by_share)
        odds = self.offset + np.bincount(row, self.weights[column] * value, len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def fit(label: np.ndarray, weight: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray, by_share: bool, steps: int = 200) -> LinearScorer:
    """Logistic regression that gives both classes the same total weight.

    A penalty on the size of weights leaves only buckets that many documents of
    a class have in common.
    """
    documents = np.bincount(column, minlength=BUCKETS + 1)
    common = documents[column] >= max(3, len(label) / 1000)
    row, value = row[common], value[common]
    buckets, column = np.unique(column[common], return_inverse=True)
    weight = weight / np.where(label == 1, weight[label == 1].sum(), weight[label == 0].sum())
    penalty, rate = (1e-4, 5.0) if by_share else (3e-3, 0.3)
    weights, seen, offset, seen_offset = np.zeros(len(buckets)), np.full(len(buckets), 1e-12), 0.0, 1e-12
    for _ in range(steps):
        odds = offset + np.bincount(row, weights[column] * value, len(label))
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label)
        slope = np.bincount(column, value * error[row], len(buckets))
        seen += slope**2
        seen_offset += error.sum() ** 2
        step = rate / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        offset -= 0.3 * error.sum() / np.sqrt(seen_offset)
    whole = np.zeros(BUCKETS + 1, np.float32)
    whole[buckets] = weights
    return LinearScorer(offset, whole, by_share)


def sample_features(docs: DataFrame, by_share: bool) -> list[tuple]:
    """``label, weight`` and the packed buckets and values of sampled documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, column, value = merged(*features_of(b.column("text"), by_share), by_share)
            ends = np.searchsorted(row, np.arange(1, b.num_rows))
            packed = [pa.array([x.tobytes() for x in np.split(a, ends)], pa.binary()) for a in (column.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([b.column("label"), b.column("weight"), *packed], ["label", "weight", "buckets", "shares"])

    return [tuple(r) for r in docs.select("text", "label", "weight").mapInArrow(work, "label double, weight double, buckets binary, shares binary").toLocalIterator()]


def scored(docs: DataFrame, scorers: dict[str, LinearScorer]) -> DataFrame:
    """``doc_id`` and each scorer's probability; 0 for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(scorers)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(at, 500) for at in range(0, b.num_rows, 500)):
                texts = part.column("text")
                filled = pc.match_substring_regex(texts, r"\S").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[pa.array(s.chances(texts) * filled) for s in shared.value.values()]], ["doc_id", *shared.value])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, " + ", ".join(f"{name} double" for name in scorers))


def train(texts: DataFrame, voted: DataFrame, labellers: list[str], sample_docs: int, by_share: bool) -> LinearScorer:
    """Fit a scorer on posteriors; a constant one if all documents are alike.

    ``voted`` has ``doc_id`` and a vote column for each labeller. All votes are
    counted, by pattern; the scorer learns from about ``sample_docs`` whole
    documents, half of each class, chosen by a hash of ``doc_id``. They need two
    votes or more, or one where silence tells something (see :func:`estimate`);
    there, documents without votes stand in for class 0 if hand labels name fewer
    than a tenth of ``sample_docs`` of it. The ids are few enough to be sent to
    every task, and the features to be fitted on the driver. Posteriors between
    0.1 and 0.9 teach nothing.
    """
    patterns = voted.groupBy(*labellers).agg(F.count("*").alias("n")).toPandas()
    votes = patterns[labellers].to_numpy(np.int64).reshape(-1, len(labellers))
    readers = [c.endswith("_reader") for c in labellers]
    trust = [READER_TRUST if reader else None if c.startswith("toxicity") else 0.8 for c, reader in zip(labellers, readers)]
    counts = patterns["n"].to_numpy(np.float64)
    usable = (votes >= 0).sum(1) >= (1 if None in trust else 2)
    if None in trust and counts[(votes[:, readers] == 0).any(1)].sum() < sample_docs / 10:
        usable[:] = True
    if not usable.any():
        return LinearScorer(0.0, np.zeros(BUCKETS + 1), by_share)
    model = estimate(votes, counts, trust, readers)
    posterior = model.posterior(votes)
    usable &= np.abs(posterior - 0.5) > 0.4
    beliefs = {tuple(v): p for v, p in zip(votes[usable].tolist(), posterior[usable].tolist())}
    constant = LinearScorer(float(np.log(model.share / (1 - model.share))), np.zeros(BUCKETS + 1), by_share)
    if len({p >= 0.5 for p in beliefs.values()}) < 2:
        return constant
    keys = F.concat_ws(",", *labellers)
    belief = F.create_map(*[F.lit(x) for v, p in beliefs.items() for x in (",".join(map(str, v)), p)])[keys]
    sides = voted.withColumn("belief", belief).where("belief is not null").withColumn("label", F.when(F.col("belief") >= 0.5, 1.0).otherwise(0.0))
    sizes = {side: sum(n for v, n in zip(votes[usable].tolist(), counts[usable]) if (beliefs[tuple(v)] >= 0.5) == side) for side in (False, True)}
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.when(F.col("label") == 1, sample_docs / 2 / sizes[True]).otherwise(sample_docs / 2 / sizes[False]) * 1_000_000
    picked = stored(sides.where(chosen).select("doc_id", "label", F.abs(2 * F.col("belief") - 1).alias("weight")), "quality_sample_ids")
    rows = sample_features(texts.join(F.broadcast(picked), "doc_id"), by_share)
    label, weight = (np.array([r[i] for r in rows]) for i in (0, 1))
    if len(set(label)) < 2:
        return constant
    column, value = (np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in ((2, np.int32), (3, np.float32)))
    row = np.repeat(np.arange(len(rows)), [len(r[2]) // 4 for r in rows])
    scorer = fit(label, weight, row, column, value, by_share)
    for _ in range(2 if None in trust else 0):
        # Silent labellers may have missed a sign: leave out such documents if they read like class 1.
        odds = scorer.offset + np.bincount(row, scorer.weights[column] * value, len(label))
        missed = (label == 0) & (weight < 2 * READER_TRUST - 1) & (odds > 0)
        scorer = fit(label, np.where(missed, 0, weight), row, column, value, by_share)
    return scorer


def document_quality(docs: DataFrame, labels: DataFrame | None = None, sample_docs: int = 8_000) -> DataFrame:
    """``doc_id, quality, toxicity, keep`` for every document.

    ``labels(doc_id, quality, toxic)`` are the votes of one more labeller, who
    has seen some documents. ``keep`` holds for documents of quality at least
    0.5 and toxicity below 0.5. A null or empty text has quality 0 and
    toxicity 0. ``doc_id`` must be unique in both tables and not null.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    votes = {"quality": quality_votes(F.col("text")), "toxicity": toxicity_votes(F.col("text"))}
    flat = {f"{head}_{name}": v for head, own in votes.items() for name, v in own.items()}
    voted = stored(texts.where("text <> ''").select("doc_id", *[v.cast("int").alias(name) for name, v in flat.items()]), "votes")
    if labels is not None:
        seen = labels.select("doc_id", *[F.when(F.col(c).isin(0, 1), F.col(c)).otherwise(-1).cast("int").alias(name) for c, name in (("quality", "quality_reader"), ("toxic", "toxicity_reader"))])
        voted = voted.join(seen, "doc_id", "left").fillna(-1, ["quality_reader", "toxicity_reader"])
    scorers = {head: train(texts, voted, [c for c in voted.columns if c.startswith(head)], sample_docs, head == "quality") for head in votes}
    return scored(texts, scorers).withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))
