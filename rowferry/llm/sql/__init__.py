"""DuckDB SQL equivalents of some of the text jobs, defined over views of the same tables."""
