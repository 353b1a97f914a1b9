"""Pull from and push to SQL databases. Rows are always transferred by executors over multiple connections."""
