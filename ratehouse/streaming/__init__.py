"""Structured Streaming jobs: topic-based replication and incremental table updates from the change log.

A correction may arrive months late and must still be applied, so these streams have no watermark. Their state is
the target table itself, and each micro-batch rewrites only the affected partitions. Every job produces the same
final rows regardless of batch boundaries, arrival order, replays or restarts.

Each job takes an optional trigger interval, `every`. Without it, the job processes the available data and returns.
With an interval such as "1 minute", it keeps running.
"""
