"""Jobs that store tables: the warehouse, the refresh pipeline and incremental loads."""
