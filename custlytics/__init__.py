"""custlytics: customer analytics on Apache Spark.

Four business domains share one set of DataFrame operators:

* subscriptions: plan changes of a video subscription service (churn, plan
  transitions, time to upgrade, plan mix over time);
* banking: node allocations and the account ledger of a bank (dwell time,
  monthly activity, closing balances);
* sales: a raw weekly retail sales feed (cleaning, gap detection, shares,
  before-and-after comparisons);
* clickstream: site users and web events of an online shop (visits,
  conversion, product funnels, streaming ingestion).

Every job is expressed with built-in Spark SQL expressions, so Catalyst plans
it and it runs unchanged on a laptop or a cluster.
"""

__version__ = "0.1.0"
