"""Product funnel: views, cart adds, abandoned and purchased adds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.codes import CART_ADD, PAGE_VIEW, PURCHASE_EVENT


def visit_product_pairs(events: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Per (visit, product) with rows on the product's page: views ``v`` and adds ``a``.

    ``product_pages`` has page_id, product_id, product_name, product_category.
    """
    t = F.col("event_type")
    return (
        events.join(product_pages, "page_id")
        .groupBy("visit_id", "product_id", "product_name", "product_category")
        .agg(
            F.count_if(t == PAGE_VIEW).alias("v"),
            F.count_if(t == CART_ADD).alias("a"),
        )
    )


def funnel(
    events: DataFrame,
    product_pages: DataFrame,
    by: Sequence[str],
    any_add: bool = False,
) -> DataFrame:
    """Funnel totals per ``by`` (product or category columns).

    A (visit, product) pair whose adds pass the rule (exactly one add, or one
    or more with ``any_add``) counts as purchased when the visit has a
    purchase event anywhere, else as abandoned.  Event order is not used.

    The events are read once.  Rows on product pages and purchase rows (on
    any page, the latter under a null product) are aggregated per (visit,
    product) with map-side combining; the visit's purchase flag then reaches
    its product rows through a window over those few aggregated rows per
    visit, so neither a second scan nor a join is needed, and a visit with a
    huge number of events costs no more than any other.
    """
    t = F.col("event_type")
    rows = events.join(product_pages, "page_id", "left").where(
        F.col("product_id").isNotNull() | (t == PURCHASE_EVENT)
    )
    per_item = rows.groupBy("visit_id", "product_id", "product_name", "product_category").agg(
        F.count_if(t == PAGE_VIEW).alias("v"),
        F.count_if(t == CART_ADD).alias("a"),
        F.count_if(t == PURCHASE_EVENT).alias("p"),
    )
    visit_bought = F.sum("p").over(Window.partitionBy("visit_id")) > 0
    pairs = per_item.withColumn("purchased", visit_bought).where(F.col("product_id").isNotNull())
    counted = (F.col("a") >= 1) if any_add else (F.col("a") == 1)
    bought = F.col("purchased")
    return pairs.groupBy(*by).agg(
        F.sum("v").cast("long").alias("views"),
        F.sum("a").cast("long").alias("cart_adds"),
        F.count_if(counted & ~bought).alias("abandoned"),
        F.count_if(counted & bought).alias("purchases"),
    )
