"""Near-duplicate groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm.simhash import chain_masks, fingerprint_links, near_duplicates, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_three_bits_shares_a_key():
    rng = random.Random(1)
    masks = chain_masks(3)
    for bits in [*combinations(range(0, 64, 3), 3), *(rng.sample(range(64), 3) for _ in range(5000))]:
        assert any(not sum(1 << b for b in bits) & m for m in masks)


def test_groups_equal_those_of_all_pairs(spark, documents):
    texts = [*ODD_TEXTS]
    for seed in range(12):
        words = prose(seed, 150).split()
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1]), " ".join(["new", *words[1:]])]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(documents(texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_links_are_found_once(spark):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    values = {base} | {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))) for _ in range(60)}
    rows = spark.createDataFrame(list(enumerate(sorted(values))), "node long, fingerprint long")
    want = {(a, b) for (a, x), (b, y) in combinations(enumerate(sorted(values)), 2) if (x ^ y).bit_count() <= 3}
    got = [tuple(r) for r in fingerprint_links(rows, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(documents):
    assert near_duplicates(documents(["a"]).where("doc_id < 0")).count() == 0


def test_long_text_is_hashed_whole():
    text = prose(3, 70_000)
    assert text_fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)
