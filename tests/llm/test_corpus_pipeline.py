from collections import Counter

import pytest

import corpus_pipeline
from rowferry import RequestError
from tests.llm.corpus import make_documents, generate_text
from tests.support import create_df, collect_records, get_sample_dir


@pytest.mark.parametrize("given", ["odd_docs", "no_docs"])
@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, request, given, name, stage
):
    docs = request.getfixturevalue(given)
    result = stage(spark, docs, get_sample_dir())
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    ids = {row["doc_id"] for row in collect_records(result)}
    assert ids <= {row["doc_id"] for row in collect_records(docs)} and bool(ids) == (
        given == "odd_docs"
    )


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, stop_once
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    german_syllables = ("sch", "ei", "ung", "ä", "keit", "zu", "ge", "pf")
    rows = [
        (doc_id, f"Shared footer line\n{generate_text(doc_id, 200)}", "en")
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 200, german_syllables), "de")
        for doc_id in range(40, 45)
    ]
    rows += [
        (90, "too short"),
        (91, generate_text(91, 200).replace(" ", "### ")),
        (92, f"{generate_text(7, 200)} anth"),
    ]
    make_documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    create_df(
        spark, [(doc_id, 1) for doc_id in range(45)], "doc_id long, quality int"
    ).write.parquet(f"{input_dir}/labels.parquet")

    with stop_once("mixing"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    encoded = collect_records(corpus_pipeline.run(spark, input_dir, output_dir))
    filtered, line_deduped, doc_deduped, mixed, _ = (
        collect_records(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )

    assert sorted(row["doc_id"] for row in filtered) == [*range(45), 92]
    assert [row["doc_id"] for row in line_deduped if "footer" in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in doc_deduped) == list(range(45))
    assert (
        10 <= sum(row["lang"] == "de" for row in mixed) <= 15
        and sum(row["lang"] == "en" for row in mixed) < 40
    )
    assert Counter(
        row["doc_id"] for row in encoded if row["decodes_exactly"]
    ) == Counter(row["doc_id"] for row in mixed)
    with pytest.raises(RequestError):
        corpus_pipeline.run(spark, get_sample_dir(), output_dir)
