"""stockwave: inventory and repost-cascade analytics on Apache Spark.

The package answers two families of questions over large event tables:

* Inventory: from a log of stock readings (levels, not movements) and a
  registry of stock positions, what is on hand now, at a past moment or at
  the end of every day, and how readings are spread per warehouse and product.
* Repost cascades: from a table of repost edges, how each message spreads
  outward from its author wave by wave, who spreads it most, and how users
  are connected.

It also covers the file work around both: typed and untyped CSV ingestion,
CSV-to-Avro conversion, loading a folder of Avro tables, sorted CSV reports,
quarantining malformed rows, incremental merges and streaming maintenance.

Every operator is a function from DataFrames to a DataFrame built on Spark's
own DataFrame API, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
