"""DuckDB reference queries that reproduce the results of selected jobs using views of the same tables.

Each file is named after its job. The queries document the jobs and allow results to be verified on a second engine.
"""

from importlib.resources import files


def load_statements(package: str = __name__) -> dict[str, str]:
    """Return the contents of a package's SQL files, keyed by job name."""
    resources = sorted(files(package).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }
