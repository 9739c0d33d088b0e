"""Structured Streaming versions of the loads, marts and monitors.

Updates can arrive arbitrarily late, so no watermark can be used to evict state. State is stored in
partitioned tables instead, where old weeks add no processing cost until they are updated.
Micro-batch processing is idempotent, which makes restarts safe.
"""
