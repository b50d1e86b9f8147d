"""parcelscope: parcel backlog analytics on Spark.

From waybills, tracking scans and a post-office directory, parcelscope works out
each parcel's current state, finds the parcels that reached their delivery office
but have not gone out with a courier, and reports that backlog in detail and by
branch, office and goods type.  It refreshes the backlog incrementally from daily
checkpoints, publishes versioned results with a ledger, applies optional
documented exclusion rules and audits data quality.  Everything is expressed as
Spark DataFrame operations.
"""

from parcelscope.policy import DEFAULT_POLICY, DOCUMENTED_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "DOCUMENTED_POLICY", "Policy"]
