"""pricebook: market-data and portfolio analytics on Spark.

The package keeps a month-partitioned price history current from landed bar
batches, types a delivered trade ledger, and derives daily positions, gains,
cash-flow-adjusted portfolio returns and annualised risk-return profiles.

Layout:

- ``functions``  Column expressions shared by the operators (row ids, UTC dates,
                 ledger parsing, symbol clean-up).
- ``operators``  DataFrame -> DataFrame transformations; no I/O, no actions.
- ``sources``    Readers and writers: stored tables, landed CSV, the price table,
                 constituents pages and symbol-search responses.
- ``plans``      Jobs over a folder of stored tables, one function per report or
                 load, each taking ``(spark, tables_dir)``.
- ``streaming``  Structured Streaming jobs over landed bar batches.
"""

__version__ = "0.1.0"
