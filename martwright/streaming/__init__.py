"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late and none may be dropped, so a watermark could never evict state. These jobs
therefore keep their state in the output table and merge each micro-batch into the affected partitions.
"""
