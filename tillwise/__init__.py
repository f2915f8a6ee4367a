"""tillwise: customer-by-month retail data marts and text statistics on Spark.

The library is a set of lazy DataFrame -> DataFrame builders (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs (``plans``) and Structured Streaming jobs (``streaming``).
Every job takes its input tables or paths as arguments; nothing is pulled
through the Spark driver.
"""

__version__ = "0.1.0"
