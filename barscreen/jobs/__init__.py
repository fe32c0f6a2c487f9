"""Batch jobs that write to a store, a CSV folder or a report."""
