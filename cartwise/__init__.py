"""cartwise: purchase-propensity analytics for an online retailer, on Spark.

From customer, catalogue, purchase and product-view tables it cleans and
profiles the data, builds leakage-aware features per (customer, product) pair,
assigns grouped folds, rebalances rare labels, trains MLlib classifiers,
calibrates their scores and evaluates the rankings — all as DataFrame jobs.
"""

__version__ = "0.1.0"
