"""Structured Streaming versions of the sales, payment, rental, dump and API jobs."""
