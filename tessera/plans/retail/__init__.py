"""Bronze, silver and gold retail layers and the reports built on them."""
