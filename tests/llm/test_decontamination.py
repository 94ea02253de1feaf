import re

import pytest

from custlytics.llm.decontamination import benchmark_overlap, contamination, without_benchmark
from tests.llm.helpers import LONG, LOWER, PROSE, no_documents, odd_documents, rows

ITEMS = [
    (1, PROSE),
    (2, PROSE.upper()),
    (3, "old mill"),
    (4, " ".join(LONG.split()[5000:5040])),
    (5, None),
    (6, "..."),
    (7, "ÉTÉ"),
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items):
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for start in range(max(1, len(w) - 12) if w else 0):
            window = w[start : start + 13]
            for at in range(len(found) - len(window) + 1):
                if found[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block", [200_000, 7])
def test_equals_brute_force(spark, block):
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    want = {(r.doc_id, *brute_force(r.text, ITEMS)[1:2], tuple(brute_force(r.text, ITEMS)[2])) for r in docs.collect()}
    got = {(r.doc_id, r.n_hit, tuple(r.items)) for r in benchmark_overlap(docs, items, block=block).collect()}
    assert got == {w for w in want if w[1]}


def test_passage_of_many_items_in_many_documents(spark):
    items = spark.range(300).selectExpr("id as item_id", f"'{PROSE}' as text")
    docs = spark.range(400).selectExpr("id as doc_id", f"concat('{PROSE} ', if(id % 2 = 0, 'old mill', string(id))) as text")
    found = benchmark_overlap(docs, items.union(spark.createDataFrame([(300, "old mill")], items.schema))).collect()
    assert len(found) == 400
    assert all(set(r["items"]) == set(map(str, range(301))) for r in found)


def test_items_without_id_give_hits_alone(spark):
    items = spark.createDataFrame([(None, PROSE)], "item_id long, text string")
    found = benchmark_overlap(odd_documents(spark), items).where("doc_id = 1").first()
    assert (found.n_hit, found["items"]) == (len(words(PROSE)), None)


def test_verdicts_and_filter(spark):
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    judged = contamination(docs, items).collect()
    want = sorted((repr(r.doc_id), *brute_force(r.text, ITEMS)[:2]) for r in docs.collect())
    assert sorted((repr(r.doc_id), r.n_words, r.n_hit) for r in judged) == want
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in judged)
    left = without_benchmark(docs, items)
    assert left.columns == docs.columns
    assert left.count() == sum(not r.contaminated for r in judged)


def test_empty_tables(spark):
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contamination(no_documents(spark), items).count() == 0
    assert rows(without_benchmark(docs, items.limit(0))) == rows(docs)
