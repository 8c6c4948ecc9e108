"""Order-to-cash reconciliation and profit analytics for a marketplace seller, on Spark.

Subpackages: ``sources`` (reading exports, workbooks and stores), ``functions``
(column expressions for SKU parsing, times and money rules), ``operators``
(DataFrame transformations: bills, checks, ledger, prices, detail, reports,
reconciliation, statements), ``plans`` (named queries and storing jobs) and
``streaming`` (incremental totals with Structured Streaming).
"""
