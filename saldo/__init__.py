"""saldo: a Spark-native analytics engine for bank-transaction ledgers.

The library turns raw bank statement lines and CSV exports from many
accounts into one typed, categorised ledger and computes cash-flow reports,
calendar breakdowns, recurring payments, daily balance series, trends,
seasonal forecasts and category suggestions, all as DataFrame operators that
build one lazy plan for Catalyst to optimise.

Subpackages:

* ``functions``: column expressions (parsing dates and amounts, text keys).
* ``sources``: readers for tables, rule documents, overrides and raw exports.
* ``operators``: DataFrame -> DataFrame building blocks (ledger, categories,
  reports, daily series, recurring payments, forecasts, trends, classifier).
* ``plans``: end-to-end jobs that read tables from a folder and write results.
* ``streaming``: Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
