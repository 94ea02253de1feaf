from collections import defaultdict

from pyspark.sql import functions as F

from custlytics.llm.mixing import KEY_BITS, mix_sources, mixed_documents, sampling_key
from tests.llm.helpers import WORDS, no_documents, odd_documents, rows


def filled(sizes, weights, budget, most):
    """Targets by repeated resharing: cap what is over, share the rest again."""
    targets, open_sources, left = {}, dict(weights), budget
    while open_sources:
        total = sum(open_sources.values())
        over = [s for s, w in open_sources.items() if left * w / total > most * sizes[s]]
        for s in over or list(open_sources):
            targets[s] = most * sizes[s] if over else left * open_sources[s] / total
        if not over:
            break
        for s in over:
            left -= targets[s]
            del open_sources[s]
    return targets


def test_sources_come_near_their_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), (F.col("id") * 7 % 50).cast("int")).alias("text"),
        F.concat(F.lit("s"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 11).cast("string")).alias("source"),
    )
    mix = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    want = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-6 * want[source]
        assert abs(taken[source] - targets[source]) <= 50
    assert rows(mix_sources(docs.repartition(5))) == sorted(map(tuple, mix), key=repr)


def test_keys_are_spread_for_all_weights(spark):
    for weight in (0.1, 0.4, 1.0):
        keys = spark.range(200_000).select(sampling_key(F.col("id"), F.lit(weight), 17).alias("key"))
        assert keys.distinct().count() > 199_990
        # Ranges of 1/65,536 with 3 keys on average.
        largest = keys.groupBy(F.shiftright("key", KEY_BITS - 16)).count().agg(F.max("count")).first()[0]
        assert largest < 60


def test_odd_rows(spark):
    docs = odd_documents(spark)
    mix = mix_sources(docs).collect()
    assert len(mix) == docs.count()
    assert sorted(r.size for r in mix) == sorted(len(WORDS.findall(r.text or "")) for r in docs.collect())
    kept = mixed_documents(docs)
    assert set(kept.columns) == set(docs.columns)
    assert kept.count() == sum(r.copies > 0 for r in mix)
    assert mix_sources(no_documents(spark)).count() == 0
    assert mixed_documents(no_documents(spark)).count() == 0
