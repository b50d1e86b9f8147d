"""Structured Streaming versions of the scan deduplication and the backlog.

Landing files are consumed as file streams.  Per-key state is kept by Spark's
streaming aggregation (in the state store, restored from the checkpoint on
restart); every micro-batch appends the keys it changed to a change log, and
readers take each key's newest change.  Because the aggregates are maxima and ORs, the result does not
depend on batch boundaries or arrival order, and a micro-batch re-executed
after a failure only appends identical entries.
"""
