import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from custlytics.llm.quality import CLASSES, common_words, js_distance, judge_quality
from tests.conftest import data_root
from tests.llm.helpers import PROSE, WORDS, no_documents, odd_documents


def base_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    more = spark.createDataFrame(
        [(20, "a b c d e f\na b c d e f\n\n a b c d e", "en"), (21, "x x x x x x #1 |", "en")],
        "doc_id long, text string, lang string",
    )
    docs = odd_documents(spark).select("doc_id", "text", "lang").unionByName(more)
    got = [
        (repr(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in judge_quality(docs).collect()
    ]
    assert sorted(got) == sorted((repr(r.doc_id), *base_counts(r.text)) for r in docs.collect())


def test_text_unlike_its_language_goes(spark):
    clean = [(i, f"{PROSE} In year {i} it was mended by {i + 3} men, and this was the talk of the town.", "en") for i in range(40)]
    junk = (99, " ".join(f"#{w}$%&" for w in clean[0][1].split()), "en")
    docs = spark.createDataFrame([*clean, junk], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_quality(docs).where("not kept").collect()} == {99}
    assert judge_quality(no_documents(spark)).count() == 0


@pytest.mark.parametrize("p, q, want", [([1, 1], [5, 5], 0.0), ([3, 0], [0, 2], 1.0), ([0, 0], [1, 1], None)])
def test_distance(spark, p, q, want):
    numbers = lambda n: F.array(*map(F.lit, n))
    assert spark.range(1).select(js_distance(numbers(p), numbers(q))).first()[0] == want


def plain_distance(one, other):
    if not sum(one) or not sum(other):
        return None
    p, q = ([x / sum(n) for x in n] for n in (one, other))
    part = lambda x, y: x * math.log2(2 * x / (x + y)) if x else 0
    return math.sqrt(max(0, sum(part(x, y) + part(y, x) for x, y in zip(p, q)) / 2))


def test_verdicts_equal_a_plain_computation(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    texts = {r.doc_id: (r.text or "", r.lang) for r in docs.collect()}
    of_lang = defaultdict(Counter)
    for text, lang in texts.values():
        of_lang[lang].update(WORDS.findall(text))
    common = {
        lang: [word for word, _ in sorted(n.items(), key=lambda x: (-x[1], x[0].encode()))[:20]]
        for lang, n in of_lang.items()
        if lang is not None and sum(n.values()) >= 1000
    }
    assert common_words(docs) == common

    def histograms(text, lang):
        classes = [len(re.findall(c, text)) for c in CLASSES]
        words = Counter(WORDS.findall(text))
        listed = [words[word] for word in common.get(lang, [])]
        return [*classes, len(text) - sum(classes)], [*listed, sum(words.values()) - sum(listed)]

    own = {i: histograms(*row) for i, row in texts.items()}
    sums = {}
    for i, (_, lang) in texts.items():
        so_far = sums.get(lang, ([0] * len(own[i][0]), [0] * len(own[i][1])))
        sums[lang] = tuple([a + b for a, b in zip(x, y)] for x, y in zip(so_far, own[i]))
    for row in judge_quality(docs).collect():
        text, lang = texts[row.doc_id]
        of_classes, of_words = map(plain_distance, own[row.doc_id], sums[lang])
        n_words, *_, repeated = base_counts(text)
        failed = n_words < 10 or 100 * repeated > 20 * n_words
        unlike = (len(text) >= 200 and of_classes > 0.3) or (n_words >= 100 and lang in common and of_words > 0.3)
        assert (row.base_failed, row.kept) == (failed, not failed and not unlike)
        if of_classes is not None:
            assert abs(row.class_distance - of_classes) < 1e-6
        if lang in common and n_words:
            assert abs(row.word_distance - of_words) < 1e-6
