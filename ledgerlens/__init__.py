"""ledgerlens: ledger-export analytics on Spark DataFrames.

Reads the block, transaction and contract exports of a proof-of-work chain,
validates them and computes monthly, per-miner, per-contract and per-address
analyses. Every analysis is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans it and the work is spread over
the cluster; the job functions in :mod:`ledgerlens.jobs` bind those analyses
to table folders.
"""

__version__ = "0.1.0"
