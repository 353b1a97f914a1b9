import math
import re

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.jobs import predicted_languages
from rowferry.llm.language import LanguageModel, identify_language
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_records,
    get_sample_dir,
    collect_sorted_tuples,
)

OTHER_SYLLABLES = ("ko", "zu", "mi", "ña", "er", "st")


def reference_kernel(first, second):
    def extract_ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text} ").lower()
        return {
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        }

    return len(extract_ngrams(first) & extract_ngrams(second)) / math.sqrt(
        len(extract_ngrams(first)) * len(extract_ngrams(second))
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [(doc_id, generate_text(doc_id, 8), "en") for doc_id in range(6)]
    rows += [
        (doc_id, generate_text(doc_id, 8, OTHER_SYLLABLES), "xx") for doc_id in range(6)
    ]
    test_texts = ["Kozu, ÑA!", "thing 42 only", "er st", "q"]
    model = LanguageModel.fit(make_documents(spark, rows), longest_gram=3, ridge=0.1)
    kernel_matrix = np.array(
        [
            [reference_kernel(text, other) for _, other, _ in rows]
            for text in [row[1] for row in rows] + test_texts
        ]
    )
    targets = np.array([[lang == "en", lang == "xx"] for *_, lang in rows], float)
    scores = kernel_matrix[len(rows) :] @ np.linalg.solve(
        kernel_matrix[: len(rows)] + 0.1 * np.eye(len(rows)), targets
    )
    predictions = model.classify(pa.array(test_texts))
    assert predictions["score"] == pytest.approx(scores.max(1), abs=1e-5)
    assert list(predictions["lang_pred"]) == [
        ("en", "xx")[column] for column in scores.argmax(1)
    ]


def test_handles_edge_cases(odd_docs):
    predictions = identify_language(odd_docs, LanguageModel.fit(odd_docs))
    expected = [
        {
            "doc_id": doc_id,
            "lang_pred": (lang or "en") if any(map(str.isalpha, text or "")) else "und",
        }
        for doc_id, text, lang in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_records(predictions.drop("score")), expected)
    assert predictions.where(
        "NOT score BETWEEN 0 AND 1 OR (lang_pred = 'und') <> (score = 0)"
    ).isEmpty()


def test_model_fit_on_empty_input_predicts_undetermined(spark, no_docs):
    model = LanguageModel.fit(no_docs)
    assert identify_language(no_docs, model).count() == 0
    assert collect_sorted_tuples(
        identify_language(make_documents(spark, [(1, "words")]), model)
    ) == [(1, "und", 0.0)]


def test_fit_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        LanguageModel.fit(
            make_documents(
                spark, [(doc_id, "text", f"l{doc_id}") for doc_id in range(3)]
            ),
            landmarks=2,
        )


def test_held_out_accuracy(spark):
    sample_dir = get_sample_dir("sf0.01")
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in run_duckdb_query(sample_dir, "FROM documents")
    }
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in collect_records(predicted_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert (
        len(is_correct) > len(true_labels) / 5
        and sum(is_correct) / len(is_correct) > 0.98
    )
