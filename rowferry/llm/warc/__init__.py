"""A Spark data source for web archives (WARC, ISO 28500), and page archiving with payload deduplication."""
