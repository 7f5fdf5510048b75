"""tablewright: relational analytics and table maintenance on Spark.

The library is a set of plain functions over DataFrames:

* ``tablewright.sources``   declared schemas, table loading and writing, bulk loads
* ``tablewright.functions`` Column -> Column helpers (collation folds, dates, money)
* ``tablewright.operators`` DataFrame -> DataFrame operators (checks, changes, ids,
  grouped and ranked reports, the account ledger)
* ``tablewright.plans``     ready-made jobs over the staff, bank and photo tables
* ``tablewright.streaming`` Structured Streaming jobs for the ledger and likes
"""

__version__ = "0.1.0"
