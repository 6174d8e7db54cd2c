"""loadstone: re-runnable file loads, trip-table keys and catalogue, API and
retrieval jobs, written as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions (row keys, number and time text, JSON and
  CSV-line parsing, exact rounding).
- ``sources``: readers that turn raw inputs (trip rows, CSV lines, catalogue
  pages, API logs, articles) into typed DataFrames.
- ``operators``: DataFrame-to-DataFrame building blocks (insert-only merge,
  ordered-load rules, aggregates, profiles, reports, retrieval).
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
