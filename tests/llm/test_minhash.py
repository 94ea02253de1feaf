import random

import numpy as np
from pyspark.sql import functions as F

from custlytics.llm import minhash
from custlytics.llm.minhash import (
    BANDS,
    WordHashes,
    band_keys,
    differing_shingles,
    near_duplicates,
    shingle_set,
    with_sets,
)
from tests.llm.helpers import LOWER, WORDS, no_documents, odd_documents


def shingles(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Place of the first text that each text reaches over links; compares all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(shingles(t)), r) for i, (t, r) in enumerate(zip(texts, plain_groups(texts)))}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_of_copies(spark):
    rng = random.Random(7)
    texts = []
    for size in (12, 40, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        # Copies of the base, and copies of copies that are too far from it.
        for _ in range(12):
            near = edited(rng, base, rng.randrange(1 + size // 60 * 2 + 1))
            far = edited(rng, near, size // 50 + 1)
            texts += [" ".join(w) for w in (near, far, edited(rng, far, size // 100), far[: size * 9 // 10])]
    rng.shuffle(texts)
    check(spark, [*texts, "one two", "one  TWO", "one two three", "", None])


def test_links_beside_the_hub(spark):
    # Two versions of one text, each with near copies, and a pair apart from both.
    base = [f"w{i}" for i in range(200)]
    second = base[:60] + [f"v{i}" for i in range(12)] + base[72:]
    third = base[:100] + [f"u{i}" for i in range(25)] + base[125:]
    rng = random.Random(3)
    texts = [" ".join(edited(rng, version, 1)) for version, n in ((base, 25), (second, 9), (third, 2)) for _ in range(n)]
    assert len(set(plain_groups(texts))) > 1
    check(spark, texts)


def test_only_sets_that_meet_again_are_read_again(spark, monkeypatch):
    # Near copies of one text, some too far from it, beside many pairs that link at once.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(edited(rng, base, n)) for n in (1, 6) for _ in range(40)]
    for i in range(60):
        pair = [f"p{i}x{j}" for j in range(100)]
        texts += [" ".join(pair), " ".join(edited(rng, pair, 1))]
    read = []

    def counted(pairs, sets):
        read.append(sets.count())
        return with_sets(pairs, sets)

    monkeypatch.setattr(minhash, "with_sets", counted)
    check(spark, texts)
    assert read[0] == len(texts) and len(read) > 1 and max(read[1:]) <= 80


def test_rows_grow_with_a_group_of_near_copies(spark, monkeypatch):
    # Copies of one text with words replaced, many of them too far from it.
    laid_out = []

    def counted(stars, min_percent):
        differing = F.size(F.array_except("hub_shingles", "shingles")) + F.size(F.array_except("shingles", "hub_shingles"))
        laid_out.append(stars.agg(F.sum(differing)).first()[0])
        return differing_shingles(stars, min_percent)

    monkeypatch.setattr(minhash, "differing_shingles", counted)
    monkeypatch.setattr(minhash, "FEW", 4)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)] + [" ".join(edited(rng, base, rng.randrange(1, 7))) for _ in range(300)]
    check(spark, texts)
    own = sum(len(shingles(t) ^ shingles(texts[0])) for t in texts)
    assert laid_out[0] == own and max(laid_out) <= 2 * own


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    roots = plain_groups([t for _, t in rows])
    want = []
    for (doc_id, text), root in zip(rows, roots):
        ids = [i for (i, _), r in zip(rows, roots) if r == root and i is not None]
        want.append((doc_id, len(shingles(text)), min(ids, default=None) if shingles(text) else doc_id))
    got = near_duplicates(docs)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert near_duplicates(no_documents(spark)).count() == 0


def test_similar_sets_share_a_band():
    rng = np.random.default_rng(2)
    for size in (7, 20, 100, 2000):
        for _ in range(200):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            other = np.sort(np.append(one[rng.permutation(size)[: size - size // 12]], rng.integers(0, 1 << 63, size // 14, dtype=np.uint64)))
            assert set(band_keys(one)) & set(band_keys(other))
    assert len(band_keys(shingle_set(b"one two", 5, WordHashes()))) == BANDS
