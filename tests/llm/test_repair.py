import hashlib
import itertools
import random
import re

import pytest

from custlytics.llm.repair import Repair, repair_report, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Try every list of edits with up to three insertions anywhere; turns are (initial, fault)."""
    best = None
    for letters in itertools.product("DKR", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for e, (_, f) in zip(letters, turns)):
            continue
        for n in range(min(4, len(turns) + 3)):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate((*letters, "")))
                cost = sum(COSTS[e] for e in audit)
                cost += sum(f == "truncated" and e != "D" for e, (_, f) in zip(letters, turns))
                if best is not None and (cost, audit) >= best:
                    continue
                initials = [i for i, _ in turns]
                options, left = [], iter(initials)
                for edit in audit:
                    initial = next(left) if edit != "I" else None
                    options.append({"D": [""], "K": [initial]}.get(edit, ["u", "a"]))
                if any(SOUND.fullmatch("".join(o)) for o in itertools.product(*options)):
                    best = (cost, audit)
    return best


def audit_of(turns):
    repair = Repair()
    edits = [e for initial, fault in turns for e in repair.take((initial,), initial, fault)]
    edits += repair.finish()
    return "".join(e.letter for e in edits), "".join(e.role if e.letter != "D" else "" for e in edits)


@pytest.mark.parametrize("size", range(1, 6))
def test_edits_are_the_cheapest_and_first(size):
    rng = random.Random(size)
    for _ in range(60 if size < 5 else 25):
        faults = [None, None, None, "truncated", "blank", "duplicate"]
        turns = [(rng.choice("uuaas "), rng.choice(faults)) for _ in range(size)]
        audit, roles = audit_of(turns)
        assert audit == cheapest(turns)[1], turns
        assert SOUND.fullmatch(roles)


def test_only_the_undecided_end_is_held():
    repair = Repair()
    pending = most = 0
    for i in range(3000):
        pending += 1 - len(list(repair.take((i,), "ua"[i % 2], None)))
        most = max(most, pending)
    assert most < 10


def test_odd_rows(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi?"),
        (1, 2, "assistant", "Hello"),
        (2, 5, "user", "Same."),
        (2, 5, "user", "Same."),
        (2, 9, "assistant", " \n"),
        (3, None, None, None),
        (None, 1, "user", "No id."),
        (None, None, "assistant", "x" * 3_000_000 + "."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as fault", "'x' as edit")
    ids = turns.select("conv_id").union(spark.range(4, 5).toDF("conv_id"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (0, 0, 0, 1, 0, 1, "KKK", digest("system:Be kind.\nuser:Hi?\nassistant:Hello"))
    assert found[2] == (3, 1, 1, 0, 1, 8, "KDDI", digest("user:Same.\nassistant:"))
    assert found[3] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert found[4] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert found[None][5:7] == (4, "IKKI")
    kinds = repair_turns(turns).where("conv_id = 2").select("edit", "role", "text").collect()
    assert [tuple(k) for k in kinds] == [("K", "user", "Same."), ("D", None, None), ("D", None, None), ("I", "assistant", "")]
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
