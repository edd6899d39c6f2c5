"""ledgerline: banking data pipelines on Spark.

Change-data-capture messages from a core banking system become typed
staging tables, type-2 histories, dimensions and a transaction fact; monthly
datamart extracts become a credit-risk indicator rolled up through the branch
hierarchy and client and product profitability with allocated capital.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming, so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
