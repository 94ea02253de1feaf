import numpy as np
import xxhash

from custlytics.llm.components import connected_components
from custlytics.llm.simhash import near_duplicates, near_links, near_pairs, one_of_each_group, tile_links
from tests.llm.helpers import LOWER, WORDS, no_documents, odd_documents


def simhash(text):
    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Smallest index that each value reaches over links."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    texts = docs.select("doc_id", "text").collect()
    assert sorted((repr(r.doc_id), r.fingerprint & (1 << 64) - 1) for r in found) == sorted(
        (repr(r.doc_id), simhash(r.text)) for r in texts
    )
    roots = groups([simhash(r.text) for r in texts], 3)
    ids = {root: min((t.doc_id for t, r in zip(texts, roots) if r == root and t.doc_id is not None), default=None) for root in roots}
    assert sorted((repr(r.doc_id), repr(r.component_id)) for r in found) == sorted(
        (repr(t.doc_id), repr(ids[r])) for t, r in zip(texts, roots)
    )
    left = one_of_each_group(docs)
    assert left.columns == docs.columns
    root_of = {(t.doc_id, t.text): root for t, root in zip(texts, roots)}
    kept = [(root_of[r.doc_id, r.text], r.doc_id) for r in left.collect()]
    assert sorted(kept, key=repr) == sorted(ids.items(), key=repr)
    assert near_duplicates(no_documents(spark)).count() == 0


def test_one_stays_of_near_texts_with_one_id(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    docs = [(i, t) for i in (None, 5) for t in (text, text + " more", text, "short")]
    for some in (docs, docs[:4], docs[4:]):
        left = one_of_each_group(spark.createDataFrame(some, "doc_id long, text string")).collect()
        assert sorted(r.text[:5] for r in left) == ["short", "word0"]
        assert {r.doc_id for r in left} == {some[-1][0]}


def test_tiles_find_all_groups(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40)
    values = {int(s) for s in seeds}
    for s in seeds:  # chains of near copies, each a bit or two from the last
        for _ in range(rng.integers(0, 12)):
            s = int(s) ^ (1 << int(rng.integers(0, 62))) ^ (1 << int(rng.integers(0, 62)))
            values.add(s)
    values = sorted(values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(near_links(prints, 3, tile_rows=20)).collect()}
    got = [found.get(v, v) for v in values]
    want = groups(values, 3)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_a_group_reports_no_more_links_than_members():
    same = np.arange(8, dtype=np.uint64)
    a, b = tile_links(same, same, 3)
    assert len(a) == 15 and set(b.tolist()) == {0}


def test_components_of_long_chains(spark):
    n = 300
    edges = spark.range(n).selectExpr("id * 7919 % 1009 as a", "(id + 1) * 7919 % 1009 as b")
    found = connected_components(edges).collect()
    assert len(found) == n + 1 and len({r.root for r in found}) == 1


def test_near_pairs_misses_none():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 300), dtype=np.uint64))
    other = np.concatenate([one ^ flips, one ^ (flips & np.uint64(0xFFFFFFFF)), one[:5]])
    found = {(a, b) for rows, columns in near_pairs(one, other, 3) for a, b in zip(rows.tolist(), columns.tolist())}
    differing = np.bitwise_count(one[:, None] ^ other[None, :])
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(differing <= 3)))) and len(found) > 5
    assert list(near_pairs(one[:0], other, 3)) == []
