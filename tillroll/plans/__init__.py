"""Batch jobs that write data: loads, merges, published views, dashboard datasets and database exports."""
