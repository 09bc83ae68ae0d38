"""Warehouse data quality checks: constraints, feed and replication health, and alert history."""
