"""tickerlens: daily equity market analytics on Spark DataFrames.

The library turns a company listing and daily price bars into yearly
statistics per stock, yearly industry reports and groups of companies that
share multi-year trends, and it keeps those results current from a streaming
vendor feed of new bars.  Every function takes and returns lazy DataFrames so
Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
