"""Readers: raw-zone files and the paged sales API as a Spark data source."""
