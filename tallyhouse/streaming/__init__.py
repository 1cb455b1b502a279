"""Structured Streaming jobs that update warehouse tables as files arrive.

Rows may arrive out of order or arbitrarily late and must not be dropped, so the streams set no
watermark. Deduplication uses ``row_no`` rather than arrival order, so the final tables do not
depend on micro-batch boundaries.
"""
