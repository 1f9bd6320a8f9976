"""segwise: customer segmentation on Spark.

Turns purchase rows into per-customer recency, frequency and monetary (RFM)
measures, scores them 1 to 5 by equal-count groups or by quantile edges, groups
customers with ordered business rules or k-means, attaches recommended actions,
and reports each group's size and share of revenue.

Every function takes and returns Spark DataFrames, so steps chain with
``DataFrame.transform`` and Catalyst plans the whole pipeline at once.
"""

__version__ = "0.1.0"
