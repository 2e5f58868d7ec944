"""Column expressions that clean raw text and compute calendar values."""
