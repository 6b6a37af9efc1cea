"""Incremental versions of the jobs, built on Structured Streaming.

Each job takes a streaming DataFrame and a warehouse, and returns a ``DataStreamWriter`` for the
caller to set a trigger on and start. Unless a job says otherwise, it accepts arbitrarily late
data: state that grows with event volume is stored in partitioned tables. Each micro-batch looks
up its keys in the affected partitions and appends the changes.
"""
