"""Readers and writers: exports, CSV files, warehouse tables and SQL databases."""
