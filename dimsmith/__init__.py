"""dimsmith: build and maintain a dimensional warehouse from staging tables on Spark.

Layout:

- ``sources``: declared staging schemas, the staging reader (parquet or JDBC)
  and warehouse sinks that never overwrite what a load reads.
- ``functions``: shared column expressions.
- ``operators``: generic operators (top rows per key, existence flags,
  bounded lookups, pivots, interval joins) and the load operators
  (append, upsert, type-2 history).
- ``plans``: the customer, product and sales pipelines and the nightly run.
- ``streaming``: the order-line change stream kept as a current table.
"""

__version__ = "0.1.0"
