"""salescope: sales-ledger analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function. Tables of sales lines are
bound to analysis roles (date, customer, amount, product), cleaned into a ledger, and then
profiled for retention, cross-sell and projections, all as Spark jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
