"""Paged sales API: landing, Avro staging with quarantine, per-day reports."""
