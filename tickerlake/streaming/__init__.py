"""Streaming jobs that update tables incrementally as files arrive.

The jobs accept arbitrarily late data, so none uses a watermark. Small per-key state is kept in Spark's state store.
The latest version of every bar would be as large as the price data itself, so it is kept in a month-partitioned table.
"""
