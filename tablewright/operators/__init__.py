"""DataFrame -> DataFrame operators: checks, changes, ids, grouping, the ledger."""
