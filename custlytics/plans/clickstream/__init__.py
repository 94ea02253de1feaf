"""Clickstream reports over site users and web events.

Inputs: ``users`` (user_id, cookie_id, start_date; one row per user and
cookie), ``web_events`` (visit_id, cookie_id, page_id, event_type,
sequence_number, event_time; exact redelivered copies share visit_id and
sequence_number) and the ``page_hierarchy`` and ``event_identifier``
dimensions.  Reports count rows as stored unless they say they count each
event once.

At scale: the events table is the largest input and every report reads it
once, pruned to the columns it needs.  Per-visit work is aggregation that
combines map-side; the funnels carry a visit's purchase flag to its
products through a window over a few aggregated rows per visit; only the
visit summary joins two tables that grow with the data (visits to cookie
owners), in a form that lets one cookie's very many visits be split.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.functions.codes import (
    AD_CLICK,
    AD_IMPRESSION,
    CART_ADD,
    CHECKOUT_PAGE_NAME,
    PAGE_VIEW,
    PURCHASE_EVENT,
    PURCHASE_EVENT_NAME,
)
from custlytics.functions.numeric import round_percent, truncated_ratio
from custlytics.operators.averages import per_entity_average
from custlytics.operators.funnel import funnel
from custlytics.operators.ranking import top_k
from custlytics.operators.shares import with_share
from custlytics.operators.tasks import tasks_for
from custlytics.sources.tables import read_table

VISIT_COUNTS = ("events", "page_views", "cart_adds", "ad_impressions", "ad_clicks")


def product_pages(pages: DataFrame) -> DataFrame:
    """Pages that show one product, with the product's id, name and category."""
    return (
        pages.where(F.col("product_id").isNotNull()).select(
            "page_id",
            "product_id",
            F.col("page_name").alias("product_name"),
            "product_category",
        )
    )


# ---------------------------------------------------------------- users and visits


def user_count(users: DataFrame) -> DataFrame:
    """Distinct site users."""
    return users.agg(F.count_distinct("user_id").alias("users"))


def cookies_per_user(users: DataFrame) -> DataFrame:
    """Mean number of non-null cookie rows per user, to a whole number."""
    return per_entity_average(users, "user_id", {"cookies": F.count("cookie_id")})


def visits_by_month(events: DataFrame) -> DataFrame:
    """Distinct visits per month of year; a visit spanning two months counts in both."""
    return (
        events.groupBy(F.month("event_time").alias("month_number"))
        .agg(F.count_distinct("visit_id").alias("visits"))
        .orderBy(F.asc_nulls_last("month_number"))
    )


def visits_by_month_approx(events: DataFrame, parts: int = 32, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct visits per month of year, from HyperLogLog sketches.

    Visits are dealt into ``parts`` by a hash, so the estimates of a month's
    parts add up, and no month's sketches all meet in one task.  A sketch takes
    4 KB; the sum over 32 has a relative standard error of about 0.3%.  Months
    are exact: they are grouping keys.
    """
    sketch = F.hll_sketch_agg("visit_id", lg_config_k)
    return (
        events.groupBy(
            F.month("event_time").alias("month_number"),
            F.pmod(F.xxhash64("visit_id"), F.lit(parts)).alias("part"),
        )
        .agg(F.hll_sketch_estimate(sketch).alias("visits"))
        .groupBy("month_number")
        .agg(F.sum("visits").cast("double").alias("visits_estimate"))
        .orderBy(F.asc_nulls_last("month_number"))
    )


def events_by_type(events: DataFrame) -> DataFrame:
    """Event rows per event type; a null type forms a row counting 0."""
    return events.groupBy("event_type").agg(F.count("event_type").alias("events"))


def purchase_rate(events: DataFrame, event_names: DataFrame) -> DataFrame:
    """Visits with an event named Purchase as a truncated whole percentage of all visits."""
    purchase_types = (
        event_names.where(F.col("event_name") == PURCHASE_EVENT_NAME)
        .select("event_type")
        .distinct()
        .withColumn("is_purchase", F.lit(True))
    )
    per_visit = (
        events.join(purchase_types, "event_type", "left")
        .groupBy("visit_id")
        .agg(F.bool_or(F.coalesce(F.col("is_purchase"), F.lit(False))).alias("purchased"))
    )
    return per_visit.agg(
        truncated_ratio(F.count_if("purchased") * 100, F.count("visit_id")).alias("purchase_pct")
    )


def checkout_abandonment(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Visits that view the checkout page without any purchase event."""
    checkout_pages = (
        pages.where(F.col("page_name") == CHECKOUT_PAGE_NAME)
        .select("page_id")
        .distinct()
        .withColumn("is_checkout", F.lit(True))
    )
    t = F.col("event_type")
    per_visit = (
        events.join(checkout_pages, "page_id", "left")
        .groupBy("visit_id")
        .agg(
            F.bool_or((t == PAGE_VIEW) & F.coalesce(F.col("is_checkout"), F.lit(False))).alias("checkout"),
            F.bool_or(F.coalesce(t == PURCHASE_EVENT, F.lit(False))).alias("purchased"),
        )
    )
    counts = per_visit.agg(
        F.count_if("checkout").alias("checkout_visits"),
        F.count_if(F.col("checkout") & ~F.col("purchased")).alias("abandoned"),
        F.count("visit_id").alias("visits"),
    )
    return counts.select(
        "checkout_visits",
        "abandoned",
        round_percent(F.col("abandoned"), F.col("checkout_visits"), 2).alias("pct_of_checkout"),
        round_percent(F.col("abandoned"), F.col("visits"), 2).alias("pct_of_all"),
    )


def visit_parts(events: DataFrame, *by: str) -> DataFrame:
    """Counts and time span per visit and cookie, and per the columns ``by``, each
    event once.  The rows of a visit merge with :func:`merge_visit_parts`.

    Events are shuffled once, by visit and thousands of its events, so that
    even a very long visit is spread over many tasks: there copies fold on the
    event key and events on (visit, cookie).  Copies of an event are exact, so the
    cookie can ride along in the event key.
    """
    t, tasks = F.col("event_type"), tasks_for(events)
    stretch = F.floor(F.col("sequence_number") / 1000).alias("stretch")
    distinct_events = (
        events.select("*", stretch)
        .repartition(tasks, "visit_id", "stretch")
        .groupBy("visit_id", "stretch", "sequence_number", "cookie_id", *by)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max("event_type").alias("event_type"),
        )
    )
    return distinct_events.groupBy("visit_id", "stretch", "cookie_id", *by).agg(
        F.min("first_time").alias("visit_start"),
        F.max("last_time").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == PAGE_VIEW).alias("page_views"),
        F.count_if(t == CART_ADD).alias("cart_adds"),
        F.count_if(t == AD_IMPRESSION).alias("ad_impressions"),
        F.count_if(t == AD_CLICK).alias("ad_clicks"),
        F.bool_or(F.coalesce(t == PURCHASE_EVENT, F.lit(False))).alias("purchase"),
    )


def merge_visit_parts(parts: DataFrame) -> DataFrame:
    """One row per visit of :func:`visit_parts`, with its smallest cookie.

    Only a few rows per visit get here; the choice of a cookie needs a sort-based
    aggregate.
    """
    return parts.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *[F.sum(c).cast("long").alias(c) for c in VISIT_COUNTS],
        F.bool_or("purchase").alias("purchase"),
    )


def with_visit_owner(visits: DataFrame, users: DataFrame) -> DataFrame:
    """``visits`` with the user_id that has their cookie, null if none has."""
    cookie_owner = users.where(F.col("cookie_id").isNotNull()).groupBy("cookie_id").agg(
        F.min("user_id").alias("user_id")
    )
    # A crawler's one cookie may have a tenth of all visits.  Adaptive execution splits
    # such a cookie over tasks if both sides are shuffled for the join alone: with a
    # second key, the owners' own grouping doesn't serve for it.  Visits without a
    # cookie match nothing, so theirs spreads them.  Owners grow with the users: by the
    # size of their compressed files they may seem small enough to broadcast, and aren't.
    spread = visits.withColumn("spread", F.xxhash64(F.coalesce("cookie_id", "visit_id")))
    owners = cookie_owner.withColumn("spread", F.xxhash64("cookie_id")).hint("merge")
    return spread.join(owners, ["cookie_id", "spread"], "left").select(
        "visit_id",
        "cookie_id",
        "user_id",
        "visit_start",
        "visit_end",
        *VISIT_COUNTS,
        "purchase",
    )


def visit_summary(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per visit with its user, time span and event counts, each event once."""
    return with_visit_owner(merge_visit_parts(visit_parts(events)), users)


def campaign_funnel(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Visits that began during each campaign, with their cart adds and purchases.

    Visits are counted per first day before they meet the campaigns, so a visit
    is never repeated for campaigns that overlap.
    """
    t = F.col("event_type")
    distinct_events = events.groupBy("visit_id", "sequence_number").agg(
        F.min("event_time").alias("event_time"), F.max("event_type").alias("event_type")
    )
    visits = distinct_events.groupBy("visit_id").agg(
        F.to_date(F.min("event_time")).alias("day"),
        F.count_if(t == CART_ADD).alias("cart_adds"),
        F.max(F.when(t == PURCHASE_EVENT, 1).otherwise(0)).alias("purchased"),
    )
    days = visits.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("cart_adds").alias("cart_adds"),
        F.sum("purchased").alias("purchases"),
    )
    window = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    campaign = ["campaign_id", "campaign_name", "start_date", "end_date"]
    return (
        campaigns.select(*campaign, F.explode_outer(window).alias("day"))
        .join(days, "day", "left")
        .groupBy(*campaign)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visits", "cart_adds", "purchases")])
    )


# ---------------------------------------------------------------- pages and products


def _pages_events(events: DataFrame, pages: DataFrame) -> DataFrame:
    return events.join(pages.select("page_id", "page_name", "product_category"), "page_id")


def top_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pages with most events of any type; ties to the smaller page id."""
    counts = _pages_events(events, pages).groupBy("page_id", "page_name").agg(
        F.count(F.lit(1)).alias("events")
    )
    return top_k(counts, "events", k, ["page_id"])


def top_viewed_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pages with most page views; ties to the smaller page id."""
    views = _pages_events(events.where(F.col("event_type") == PAGE_VIEW), pages)
    counts = views.groupBy("page_id", "page_name").agg(F.count(F.lit(1)).alias("views"))
    return top_k(counts, "views", k, ["page_id"])


def category_activity(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Page views and cart adds per product category."""
    t = F.col("event_type")
    rows = _pages_events(events, pages).where(F.col("product_category").isNotNull())
    return rows.groupBy("product_category").agg(
        F.count_if(t == PAGE_VIEW).alias("views"), F.count_if(t == CART_ADD).alias("cart_adds")
    )


def product_funnel(events: DataFrame, pages: DataFrame, any_add: bool = False) -> DataFrame:
    """Per product: views, cart adds, abandoned and purchased adds."""
    out = funnel(events, product_pages(pages), ["product_id", "product_name", "product_category"], any_add)
    return out.select("product_name", "product_category", "views", "cart_adds", "abandoned", "purchases")


def category_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The product funnel totalled by product category."""
    return funnel(events, product_pages(pages), ["product_category"])


def product_conversion(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product: cart adds per hundred views, and the percentage of visits
    with the product in the cart that bought it (2 places each)."""
    f = funnel(events, product_pages(pages), ["product_id", "product_name", "product_category"], any_add=True)
    carts = F.col("abandoned") + F.col("purchases")
    return f.select(
        "product_name",
        "product_category",
        "views",
        "cart_adds",
        carts.alias("cart_visits"),
        "purchases",
        round_percent(F.col("cart_adds"), F.col("views"), 2).alias("view_to_cart_pct"),
        round_percent(F.col("purchases"), carts, 2).alias("cart_to_purchase_pct"),
    )


def products_bought_together(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Pairs of products bought in one visit, and how much more often than by chance.

    Visits with the same basket are counted together before any pairs are made,
    so pairs grow with the number of different baskets, not with the visits.
    """
    products = product_pages(pages).select(F.col("page_id").alias("product_page"))
    bought = F.when(F.col("event_type") == CART_ADD, F.col("product_page"))
    baskets = (
        events.where(F.col("event_type").isin(CART_ADD, PURCHASE_EVENT))
        .join(products, F.col("page_id") == F.col("product_page"), "left")
        .groupBy("visit_id")
        .agg(
            F.sort_array(F.collect_set(bought)).alias("basket"),
            F.bool_or(F.col("event_type") == PURCHASE_EVENT).alias("purchased"),
        )
        .where("purchased")
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    # A product paired with itself gives the visits that buy it.
    later = F.filter("basket", lambda page: page >= F.col("a"))
    counts = (
        baskets.select("basket", "visits", F.explode("basket").alias("a"))
        .select("visits", "a", F.explode(later).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("visits").alias("visits"))
    )
    of_product = counts.where("a = b").join(pages, F.col("a") == F.col("page_id"))
    side = lambda s: of_product.select(
        F.col("page_id").alias(f"page_id_{s}"), F.col("page_name").alias(f"product_{s}"), F.col("visits").alias(f"n_{s}")
    )
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return (
        counts.where("a < b")
        .join(side("a"), F.col("a") == F.col("page_id_a"))
        .join(side("b"), F.col("b") == F.col("page_id_b"))
        .withColumn("all_visits", baskets.agg(F.sum("visits")).scalar())
        .select(
            "page_id_a",
            "page_id_b",
            "product_a",
            "product_b",
            "visits",
            (F.col("visits").cast("double") * F.col("all_visits") / by_chance).alias("lift"),
        )
    )


def page_flow(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Steps from each page to the next one in a visit, entries and exits included.

    A visit is first walked in stretches of a thousand sequence numbers, so a
    very long one is spread over many tasks; only the ends of the stretches
    then meet per visit.
    """
    names, tasks = pages.select("page_id", "page_name"), tasks_for(events)
    stretch = F.floor(F.col("sequence_number") / 1000).alias("stretch")
    seen = (
        events.join(names, "page_id", "left_semi")
        .select("visit_id", stretch, "sequence_number", "page_id")
        .repartition(tasks, "visit_id", "stretch")
        .distinct()
    )
    in_stretch = Window.partitionBy("visit_id", "stretch").orderBy("sequence_number")
    walked = seen.select(
        "visit_id",
        "sequence_number",
        "page_id",
        F.lag("page_id").over(in_stretch).alias("before"),
        F.lead("page_id").over(in_stretch).alias("after"),
    )
    inside = walked.where("before != page_id").select(
        F.col("before").alias("from_page_id"), F.col("page_id").alias("to_page_id")
    )
    in_visit = Window.partitionBy("visit_id").orderBy("sequence_number")
    ends = walked.where("before is null or after is null").repartition(tasks, "visit_id").select(
        "page_id",
        F.col("before").isNull().alias("starts"),
        F.lag("page_id").over(in_visit).alias("earlier"),
        F.lead("page_id").over(in_visit).isNull().alias("leaves"),
    )
    step = lambda a, b: F.struct(a.alias("from_page_id"), b.alias("to_page_id"))
    page, none = F.col("page_id"), F.lit(None).cast("int")
    between = ends.select(
        F.inline(
            F.array_compact(
                F.array(
                    F.when(F.col("starts") & ~F.col("earlier").eqNullSafe(page), step(F.col("earlier"), page)),
                    F.when(F.col("leaves"), step(page, none)),
                )
            )
        )
    )
    count = lambda steps: steps.groupBy("from_page_id", "to_page_id").agg(F.count(F.lit(1)).alias("steps"))
    steps = (
        count(inside)
        .unionByName(count(between))
        .groupBy("from_page_id", "to_page_id")
        .agg(F.sum("steps").alias("steps"))
    )
    return (
        with_share(steps, "steps", within=["from_page_id"], scale=2)
        .join(names.toDF("from_page_id", "from_page"), "from_page_id", "left")
        .join(names.toDF("to_page_id", "to_page"), "to_page_id", "left")
        .select("from_page_id", "to_page_id", "from_page", "to_page", "steps", "pct")
    )


# ---------------------------------------------------------------- paths


START, PURCHASED, LEFT = "start", "purchase", "exit"


def path_steps(events: DataFrame, pages: DataFrame) -> DataFrame:
    """How often visitors go from each page (or the start) to the next page, to a
    purchase or to the exit: from_step, to_step, steps.

    A visit's path ends before its first purchase; unknown pages and views of the
    same page again are left out of it.
    """
    visit = Window.partitionBy("visit_id")
    bought_at = F.min(F.when(F.col("event_type") == PURCHASE_EVENT, F.col("sequence_number")))
    distinct_events = events.select("visit_id", "sequence_number", "page_id", "event_type").distinct()
    known = pages.select("page_id").distinct()
    views = (
        distinct_events.withColumn("bought_at", bought_at.over(visit))
        .where("bought_at is null or sequence_number < bought_at")
        .join(known, "page_id")
        .select("visit_id", F.col("sequence_number").cast("long").alias("place"), F.col("page_id").cast("string").alias("step"))
    )
    ends = distinct_events.groupBy("visit_id").agg(bought_at.isNotNull().alias("bought")).select(
        "visit_id", F.lit(2**62).alias("place"), F.when(F.col("bought"), PURCHASED).otherwise(LEFT).alias("step")
    )
    before = F.lag("step", 1, START).over(visit.orderBy("place"))
    steps = views.union(ends).select(before.alias("from_step"), F.col("step").alias("to_step"))
    return steps.where("from_step != to_step").groupBy("from_step", "to_step").agg(F.count(F.lit(1)).alias("steps"))


def chance_of_purchase(steps: dict[str, dict[str, int]], closed: str | None = None) -> float:
    """Chance that a random walk from the start ends in a purchase, if every walk
    that reaches ``closed`` leaves.

    States are taken out one by one, each time sending the walks through a state on
    to where they go from there, until only the start and the ends are left.
    """
    chances = {
        state: {to: n / sum(following.values()) for to, n in following.items()}
        for state, following in steps.items()
        if state != closed
    }
    for state in [s for s in chances if s != START]:
        onward = chances.pop(state)
        leaves = 1 - onward.pop(state, 0.0)
        for following in chances.values():
            through = following.pop(state, 0.0) / leaves
            for to, chance in onward.items():
                following[to] = following.get(to, 0.0) + through * chance
    onward = chances.get(START, {})
    return onward.get(PURCHASED, 0.0) / (1 - onward.get(START, 0.0))


def page_credit(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Purchases that would remain if every visitor reaching a page left the site.

    Visits fold to the number of steps between each two pages.  Only these counts
    reach the driver, at most the square of the number of pages in the site's map.
    """
    steps: dict[str, dict[str, int]] = {}
    for row in path_steps(events, pages).collect():
        steps.setdefault(row.from_step, {})[row.to_step] = row.steps
    purchases = sum(following.get(PURCHASED, 0) for following in steps.values())
    chance = chance_of_purchase(steps) if purchases else 1.0
    rows = [
        (int(page), purchases, purchases * chance_of_purchase(steps, page) / chance) for page in steps if page != START
    ]
    found = events.sparkSession.createDataFrame(rows, "page_id int, purchases long, purchases_without double")
    return pages.select("page_id", "page_name").join(found, "page_id")


def frequent_routes(events: DataFrame, pages: DataFrame, min_percent: int = 5) -> DataFrame:
    """All sequences of two or more pages that at least ``min_percent`` of visits
    view in that order, with any other views between.

    Each visit's views are one short sequence.  Routes grow by a page at a time from
    those that are frequent, and the visits that take them are only counted: with the
    smallest ``maxLocalProjDBSize``, no route's visits are brought together in a task.
    """
    known = pages.select(F.col("page_id").alias("known_page")).distinct()
    view = F.when(
        (F.col("event_type") == PAGE_VIEW) & F.col("known_page").isNotNull(), F.struct("sequence_number", "page_id")
    )
    in_order = F.array_sort(F.collect_set(view))
    sequences = (
        events.select("visit_id", "sequence_number", "page_id", "event_type")
        .repartition("visit_id")
        .join(known, F.col("page_id") == F.col("known_page"), "left")
        .groupBy("visit_id")
        .agg(F.transform(in_order, lambda seen: F.array(seen["page_id"])).alias("sequence"))
    )
    visits = events.select(F.count_distinct("visit_id").alias("n")).first().n
    # The share is a binary fraction, so it is set a little low and the counts decide.
    search = PrefixSpan(
        minSupport=0.999 * min_percent / 100, maxPatternLength=2**31 - 1, maxLocalProjDBSize=1
    )
    return (
        search.findFrequentSequentialPatterns(sequences)
        .where((F.size("sequence") > 1) & (F.col("freq") * 100 >= visits * min_percent))
        .select(
            F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("route"),
            F.size("sequence").alias("pages"),
            F.col("freq").alias("visits"),
            round_percent(F.col("freq"), F.lit(visits), 2).alias("pct"),
        )
    )


# ---------------------------------------------------------------- jobs


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hierarchy")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def web_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct site users."""
    return user_count(_users(spark, data_dir))


def web_cookies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of non-null cookie rows per user, to a whole number."""
    return cookies_per_user(_users(spark, data_dir))


def web_visits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per month of year; a visit spanning two months counts in both."""
    return visits_by_month(_events(spark, data_dir))


def web_visits_by_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visits per month of year, from HyperLogLog sketches."""
    return visits_by_month_approx(_events(spark, data_dir))


def web_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per event type; a null type forms a row counting 0."""
    return events_by_type(_events(spark, data_dir))


def web_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with an event named Purchase as a truncated whole percentage of all visits."""
    return purchase_rate(_events(spark, data_dir), read_table(spark, data_dir, "event_identifier"))


def web_checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that view the checkout page without any purchase event."""
    return checkout_abandonment(_events(spark, data_dir), _pages(spark, data_dir))


def web_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with its user, time span and event counts, each event once."""
    return visit_summary(_events(spark, data_dir), _users(spark, data_dir))


def web_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pages with most events of any type; ties go to the smaller page id."""
    return top_pages(_events(spark, data_dir), _pages(spark, data_dir))


def web_top_viewed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pages with most page views; ties go to the smaller page id."""
    return top_viewed_pages(_events(spark, data_dir), _pages(spark, data_dir))


def web_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and cart adds per product category."""
    return category_activity(_events(spark, data_dir), _pages(spark, data_dir))


def web_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, cart adds, abandoned and purchased adds."""
    return product_funnel(_events(spark, data_dir), _pages(spark, data_dir))


def web_product_funnel_any_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product funnel counting a visit's adds as bought or abandoned however many there are."""
    return product_funnel(_events(spark, data_dir), _pages(spark, data_dir), any_add=True)


def web_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product funnel totalled by product category."""
    return category_funnel(_events(spark, data_dir), _pages(spark, data_dir))


def web_product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: views, cart adds and purchases with view-to-cart and cart-to-purchase rates."""
    return product_conversion(_events(spark, data_dir), _pages(spark, data_dir))


def web_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, cart adds and purchases during each marketing campaign."""
    return campaign_funnel(read_table(spark, data_dir, "campaign_identifier"), _events(spark, data_dir))


def web_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one visit, and how much more often than by chance."""
    return products_bought_together(_events(spark, data_dir), _pages(spark, data_dir))


def web_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go next from every page, entries and exits included."""
    return page_flow(_events(spark, data_dir), _pages(spark, data_dir))


def web_page_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchases each page is worth."""
    return page_credit(_events(spark, data_dir), _pages(spark, data_dir))


def web_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that at least 5% of visits take through the site."""
    return frequent_routes(_events(spark, data_dir), _pages(spark, data_dir))
