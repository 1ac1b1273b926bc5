"""Streaming jobs that update results incrementally as files arrive.

Rows may arrive out of order and arbitrarily late, so no job sets a watermark. Each job produces exactly the same
result as the batch analysis of the same rows, regardless of micro-batch boundaries or restarts.
"""
