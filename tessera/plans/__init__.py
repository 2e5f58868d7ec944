"""The jobs: each subpackage has transforms and a ``jobs`` module of (spark, root) functions."""
