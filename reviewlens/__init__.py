"""reviewlens: customer-review analytics on Spark.

Operators clean, deduplicate and score reviews, extract keywords, tag themes, summarise by
bank, rating and theme, and load warehouse tables. Every operator is a function from
DataFrames to a DataFrame that composes with ``DataFrame.transform``.
"""
