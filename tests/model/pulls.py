"""Reference implementations of the pull jobs, serving logged requests one at a time."""

from tests.model.pushes import RowIndex


def pull_batch_counts(world):
    row_indexes = {table: RowIndex(rows) for table, rows in world.database().items()}
    for pull in world.pulls:
        stats = dict.fromkeys(["matching_rows", "returned_rows", "returned_columns"])
        if pull.verdict == "ok":
            rows = row_indexes[pull.table_name](pull.values)
            stats = dict(
                zip(
                    stats,
                    [len(rows), len(rows[: pull.limit]), ",".join(pull.selected)],
                    strict=True,
                )
            )
        yield {"pull_id": pull.pull_id, "verdict": pull.verdict} | stats


def expected_pull_rows(pulls, rows, always=()):
    find_rows = RowIndex(rows)
    for pull in pulls:
        for row in find_rows(pull.values)[: pull.limit]:
            yield {"pull_id": pull.pull_id} | {
                column: row[column] if column in (*pull.selected, *always) else None
                for column in row
            }


def pull_batch_rows(world):
    pulls = [
        pull
        for pull in world.pulls
        if pull.table_name == "rentals" and pull.verdict == "ok"
    ]
    return expected_pull_rows(
        pulls,
        sorted(world.rows("rentals"), key=lambda row: row["rental_id"]),
        always=["rental_id"],
    )


def stream_serve_pulls(world):
    pulls = [
        pull
        for pull in world.pulls
        if pull.table_name == "payments" and pull.verdict == "ok" and not pull.limit
    ]
    return expected_pull_rows(pulls, world.rows("payments"))
