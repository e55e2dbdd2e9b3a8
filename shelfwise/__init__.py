"""shelfwise: retail analytics for an online grocery shop on Apache Spark.

The package turns the shop's tables (catalog, orders, order lines, cart
events, cart cookies, visits, segment exports) into market-basket rules,
customer segments, recommendations and catalog and order-history answers.
Every operator takes and returns DataFrames, so a whole table of users,
carts or orders is answered in one distributed job.

Layout:

- ``shelfwise.tables``: explicit schemas and table readers.
- ``shelfwise.functions``: column expressions (parsing, hashing, formats).
- ``shelfwise.operators``: DataFrame operators (mining, segments, carts...).
- ``shelfwise.sources``: readers and writers for files the shop exchanges.
- ``shelfwise.plans``: named jobs that read a folder of tables.
- ``shelfwise.streaming``: Structured Streaming versions of the cart folds.
"""

__version__ = "0.1.0"
