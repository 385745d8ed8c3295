"""shopspark: retail order analytics on Apache Spark.

The package derives, validates and maintains the figures an online shop keeps
about its catalogue, orders, carts, customers and reviews, and answers the
shop's reports and lookups, all as DataFrame plans that Catalyst optimises:

* ``sources``   - fixed-schema table loading and versioned, atomic publication
* ``functions`` - column expressions shared by every operator (sale price, keys)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - end-to-end jobs over a directory of shop tables
* ``streaming`` - Structured Streaming twins of the change-driven operators
"""

from shopspark.sources.tables import Shop, load_feed, load_shop, load_table

__all__ = ["Shop", "load_feed", "load_shop", "load_table"]
