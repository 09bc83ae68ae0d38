"""Batch jobs that load the warehouse, from fetching documents to raising alerts."""
