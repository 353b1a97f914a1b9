import json
import uuid

import pytest
from rowferry.cli import main
from rowferry.plans.registry import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    assert main(args) == 0


def test_describe(sample, tmp_path):
    assert main(["describe", sample.folder, "--output", str(tmp_path)]) == 0
    tables, relations = (
        json.loads((tmp_path / f"{name}.json").read_text())
        for name in ("tables", "relations")
    )
    assert tables["version"] == relations["version"] == "v1"
    assert tables["tables"][0]["keys"] == ["film_id", "copy_no"]
    assert tables["tables"][0]["columns"][3] == {
        "name": "shelf",
        "type": 12,
        "typeName": "varchar",
        "size": 8,
    }
    expected_relation = {
        "parent": {"name": "copies", "keys": ["film_id", "copy_no"]},
        "child": {"name": "rentals", "keys": ["film_id", "copy_no"]},
    }
    assert {"name": "rentals_copy_fk"} | expected_relation in relations["relations"]


def test_rejects_output_folder_used_by_different_command(sample, tmp_path, capsys):
    for job, exit_code in (("merge_newest", 0), ("merge_newest", 0), ("table_diff", 1)):
        assert main(["run", job, sample.folder, "--output", str(tmp_path)]) == exit_code
    assert "another run" in capsys.readouterr().err


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
