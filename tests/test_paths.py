"""Page credit against a hand-solved chain and simulated removal, frequent routes
against a plain search over every visit."""

import os
from itertools import groupby

import pytest

from custlytics.plans.clickstream import chance_of_purchase, frequent_routes, page_credit, path_steps
from custlytics.sources.tables import read_table
from custlytics.sources.warehouse import shared_root
from tests.conftest import data_root

EVENTS = "visit_id string, sequence_number int, page_id int, event_type int"
PAGES = [(1, "Home"), (2, "Tea"), (3, "Checkout")]


def shop(spark, *visits):
    """Visits made up for the test: page numbers, with p for a purchase."""
    rows = [
        (f"v{v}", i, 3 if step == "p" else int(step), 3 if step == "p" else 1)
        for v, steps in enumerate(visits)
        for i, step in enumerate(steps)
    ]
    return spark.createDataFrame(rows * 2, EVENTS), spark.createDataFrame(PAGES, "page_id int, page_name string")


def test_credit_of_a_solved_chain(spark):
    # From start: half to 1, half to 2.  From 1: all to 2.  From 2: half buy, half leave.
    events, pages = shop(spark, "112p3", "12", "2p", "29")
    found = {r.page_id: tuple(r)[1:] for r in page_credit(events, pages).collect()}
    assert found == {1: ("Home", 2, 1.0), 2: ("Tea", 2, 0.0)}
    none = page_credit(*shop(spark, "12", "9"))
    assert {r.page_id: r.purchases_without for r in none.collect()} == {1: 0.0, 2: 0.0}


def test_chance_with_loops():
    steps = {"start": {"1": 1}, "1": {"2": 3, "exit": 1}, "2": {"1": 1, "purchase": 1}}
    # x = 3/4 (1/2 + x/2)
    assert chance_of_purchase(steps) == pytest.approx(0.6)
    assert chance_of_purchase(steps, "2") == 0


def views(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    events, pages = read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "page_hierarchy")
    known = {r.page_id for r in pages.collect()}
    rows = sorted({(r.visit_id, r.sequence_number, r.page_id, r.event_type) for r in events.collect()}, key=lambda r: r[:2])
    return events, pages, known, {v: list(group) for v, group in groupby(rows, key=lambda r: r[0])}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_steps_and_routes_match_plain_search(spark, dataset):
    events, pages, known, visits = views(spark, dataset)
    steps = {}
    for rows in visits.values():
        bought = next((i for i, r in enumerate(rows) if r[3] == 3), None)
        path = [key for key, _ in groupby(str(r[2]) for r in rows[:bought] if r[2] in known)]
        path = ["start", *path, "exit" if bought is None else "purchase"]
        for pair in zip(path, path[1:]):
            steps[pair] = steps.get(pair, 0) + 1
    assert {(r.from_step, r.to_step): r.steps for r in path_steps(events, pages).collect()} == steps

    seen = [[r[2] for r in rows if r[3] == 1 and r[2] in known] for rows in visits.values()]

    def takes(path, route):
        left = iter(path)
        return all(page in left for page in route)

    routes, level = {}, [()]
    while level:
        grown = {(*route, page): sum(takes(path, (*route, page)) for path in seen) for route in level for page in known}
        level = [route for route, n in grown.items() if 20 * n >= len(visits)]
        routes |= {">".join(map(str, route)): (len(route), grown[route]) for route in level if len(route) > 1}
    found = frequent_routes(events, pages).collect()
    assert {r.route: (r.pages, r.visits) for r in found} == routes and routes
    assert all(abs(r.pct - 100 * r.visits / len(visits)) <= 0.005001 for r in found)


def test_routes_store_nothing(spark):
    stored = os.path.join(shared_root(spark).removeprefix("file:"), "custlytics")
    before = set(os.listdir(stored)) if os.path.isdir(stored) else set()
    found = frequent_routes(*shop(spark, "1212", "112", "2p", "29", ""), min_percent=40).collect()
    assert {tuple(r) for r in found} == {("1>2", 2, 2, 50.0), ("1>1", 2, 2, 50.0), ("1>1>2", 3, 2, 50.0)}
    assert (set(os.listdir(stored)) if os.path.isdir(stored) else set()) == before
