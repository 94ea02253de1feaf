import hashlib
import random

import pytest

from custlytics.llm.repetition import find_repetitions, repetition_report, text_runs
from tests.llm.helpers import WORDS, no_documents, odd_documents


def plain_runs(words, min_words=6, min_repeats=4):
    """Every stretch that has a period and can't be made longer, shortest period first."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("repeats", [2, 4])
def test_all_runs_of_random_words(repeats):
    rng = random.Random(repeats)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(3)):  # runs with an odd end, one in the other
            part = words[: rng.randrange(1, 9)]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (part * 7)[: rng.randrange(60)]
        assert text_runs(words, 6, repeats) == plain_runs(words, 6, repeats)


def test_report_matches_plain_form(spark):
    # Texts made up for the test.
    texts = ["a b " * 9 + "c", "x " * 5, "x " * 6, "Buy now!\n" * 4 + "k " * 8, "é ü ü é " * 5, "a a b " * 4 + "a a c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for got in repetition_report(rows).collect():
        words = WORDS.findall(texts[got.doc_id])
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert got.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in dropped))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = find_repetitions(docs).collect()
    texts = [(r.doc_id, WORDS.findall(r.text or "")) for r in docs.collect()]
    assert sorted((repr(r.doc_id), r.n_words, r.collapsed) for r in found) == sorted(
        (repr(i), len(words), " ".join(words)) for i, words in texts
    )
    assert not any(r.runs for r in found)
    assert find_repetitions(no_documents(spark)).count() == 0


def test_very_long_run():
    words = [b"w%d" % (i % 1000) for i in range(60_000)]
    assert text_runs([b"no"] + words + [b"end"] + [b"la"] * 50_000, 6, 4) == [(1, 60_000, 1000), (60_002, 50_000, 1)]
