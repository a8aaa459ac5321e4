"""Readers and writers: raw source tables, stored tables, CSV ingestion."""
