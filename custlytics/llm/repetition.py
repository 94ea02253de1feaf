"""Periodic runs in texts: words that are said over and over.

A run is a stretch of words that repeats with some smallest period and can't be
made longer at either end.  Runs of many repeats are a mark of broken crawls and
of looping generators; a text is mended by keeping each run's first period.

Runs are found with a suffix automaton.  Its suffix links form a tree in which
the path from a prefix of the text up to the root holds all word sequences that
end there.  Appending a word makes that path the preferred one, as the access
operation of a link-cut tree does, and colours it with the new end.  A segment
of the path that had one colour is a sequence seen last at that earlier end:
where the two ends are no further apart than the segment's sequence is long,
they are the two halves of a square, and the sequence and the distance together
are the whole run up to here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4

#: Distance to the last occurrence of a word that has none.
NEVER = 1 << 60

Run = tuple[int, int, int]


def suffix_automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's length and link, and the
    state of each prefix."""
    length, link, steps = [0], [-1], [{}]
    prefixes: list[int] = []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            after = steps[at][word]
            if length[after] > length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[after])
                steps.append(steps[after].copy())
                link[after] = split
                while at >= 0 and steps[at].get(word) == after:
                    steps[at][word] = split
                    at = link[at]
                after = split
            link[state] = after
        prefixes.append(state)
        last = state
    return length, link, prefixes


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """Split the tree of links into heavy paths; returns each state's top state.

    Going up from any state, the path changes only a logarithmic number of times.
    """
    downward = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy, top = [1] * len(length), [-1] * len(length), list(range(len(length)))
    for state in reversed(downward[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in downward:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def runs_of(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs (start, length, period) of ``words`` with at least ``min_words``
    words and ``min_repeats`` periods, in order."""
    length, link, prefixes = suffix_automaton(words)
    top = heavy_paths(length, link)
    # Each heavy path's colours from the bottom up: length of the segment's
    # deepest state, and the end it was last seen at.  An access always covers
    # a path from its top, so its segments form a stack.
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            path = top[state]
            segments, reach, covered = colours.setdefault(path, []), length[state], 0
            crossed = []
            while segments and segments[-1][0] <= reach:
                crossed.append(segments.pop())
                covered = crossed[-1][0]
            if segments and covered < reach:
                crossed.append((reach, segments[-1][1]))
            segments.append((reach, end))
            for longest, seen in crossed:
                period = end - seen
                if longest + period < max(min_words, min_repeats * period):
                    continue
                # A run that goes on is reported at its last word.
                if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                    found[end, period] = max(longest, found.get((end, period), 0))
            state = link[path]
    return sorted((end - longest - period + 1, longest + period, period) for (end, period), longest in found.items())


def repetitive_spans(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold all runs of ``words``.

    After its first period, every word of a run with period q was seen q words
    before or later.  So for periods of more than half of ``widest`` and up to
    it, only streaks of words last seen within ``widest`` words matter, and only
    if they have the length of such a run without its first period.  The rest
    of the text can't hold a run and needs no automaton.
    """
    last: dict[bytes, int] = {}
    gaps = np.empty(len(words), dtype=np.int64)
    for at, word in enumerate(words):
        gaps[at] = at - last.get(word, -NEVER)
        last[word] = at
    spans, widest = [], 1
    near = np.zeros(len(words) + 2, dtype=bool)
    while min_repeats * (least := widest // 2 + 1) <= len(words):
        near[1:-1] = gaps <= widest
        edges = np.flatnonzero(near[1:] != near[:-1])
        starts, ends = edges[::2], edges[1::2]
        fits = ends - starts >= max((min_repeats - 1) * least, min_words - widest)
        if fits.any():
            spans += zip(np.maximum(starts[fits] - widest, 0).tolist(), ends[fits].tolist())
        widest *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def text_runs(words: list[bytes], min_words: int, min_repeats: int) -> list[Run]:
    """The runs of a whole text, by start and period."""
    return [
        (offset + start, length, period)
        for offset, end in repetitive_spans(words, min_words, min_repeats)
        for start, length, period in runs_of(words[offset:end], min_words, min_repeats)
    ]


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """``words`` joined by blanks, less what runs hold after their first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[at] for at in np.flatnonzero(kept).tolist())


def find_repetitions(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the periodic runs of each document.

    Reads doc_id and text; other columns may have any name.  Returns doc_id,
    n_words, runs (structs of start, length and period in words, ordered by
    start and period) and collapsed (the text's words, one blank between them,
    with only the first period of each run), one row per row of ``docs``.  A run
    has at least ``min_words`` words and ``min_repeats`` periods (2 or more).

    Null and empty texts have no words, no runs and an empty collapsed text.
    Repeated rows and null ids are treated like any others; an empty table gives
    no rows.  Texts are never cut: a very long one takes memory in proportion to
    its longest repetitive stretch, about half a kilobyte a word.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                runs = text_runs(words, min_words, min_repeats)
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(without_repeats(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(run)), pa.array(texts, pa.binary())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; the first of those that tie, null without runs."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, none, lambda best, run: F.when(best.isNull() | more(best, run), run).otherwise(best))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the
    collapsed text, for each document."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.col("best")
    return (
        find_repetitions(docs)
        .withColumn("best", strongest_run(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            best["start"].alias("start"),
            best["length"].alias("length"),
            best["period"].alias("period"),
            F.call_function("div", best["length"] * 1000, best["period"]).alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
