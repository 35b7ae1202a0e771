"""Billing reconciliation jobs on Spark.

The package compares a warehouse system's fee records with a monthly-sharded
billing ledger and produces daily audit reports (fee mismatches, unsynced and
orphan orders, duplicate charges, balance roll-forward checks, an aged open
charge backlog) plus fee, return and inbound reports. Every job is a lazy
DataFrame plan; writers replace whole days or partitions so reruns are safe.
"""

__all__ = ["schemas"]
