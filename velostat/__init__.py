"""velostat: sales analytics for a bicycle maker's order lines, built on Spark DataFrames.

The library loads the product catalog, the shop list, monthly order-line files and a CSV export,
turns them into one validated wide table of current order lines, and provides the reports built on
it: revenue by period and category, period-over-period change, customer rankings and mixes,
product-name features, the statistics behind histograms, density curves and box plots, data-quality
checks, incremental ingestion and streaming upkeep of the same results.

Subpackages:

- ``sources``: fixed-schema readers and ingestion jobs for the delivered tables.
- ``functions``: ``Column -> Column`` helpers (text, dates, number formats, safe arithmetic).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (joins, ordinals, quantiles, levels,
  distributions, order-line versioning).
- ``plans``: the end-to-end reports, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over arriving order-line files.
"""

__version__ = "0.1.0"
