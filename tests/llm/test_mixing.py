from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.domains import DomainClassifier
from rowferry.llm.jobs import TRAINING_MIX, domain_mixing_rates
from rowferry.llm.mixing import Mixture, resample_to_mixture, fit_sampling_rates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support import assert_same_rows, create_df, collect_records, get_sample_dir

SYLLABLES = {"code": ("de", "fn"), "law": ("qu", "ex"), "news": ("an", "er")}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(seed, 200, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    null_rows = [(None, "blank"), ("words", None)]
    return DomainClassifier.fit(
        create_df(spark, rows + null_rows, "text string, domain string"), sharpness=2
    )


@pytest.fixture(scope="module")
def blended(spark):
    """Build mixed-domain documents that are mostly news, with varying proportions of code and law."""
    shares = np.random.default_rng(0).dirichlet([0.2, 0.1, 0.7], 600)
    doc_specs = [
        zip(SYLLABLES.values(), (row * (20 + doc_id % 90)).astype(int), strict=True)
        for doc_id, row in enumerate(shares)
    ]
    return make_documents(
        spark,
        [
            (
                doc_id,
                " ".join(generate_text(doc_id, n, syllables) for syllables, n in spec),
            )
            for doc_id, spec in enumerate(doc_specs)
        ],
    )


def compute_shares(rows, weight_col):
    totals = Counter()
    total_tokens = sum(row["n_tokens"] for row in rows)
    for row in rows:
        totals.update(
            {
                domain: row[weight_col] * row["n_tokens"] * share / total_tokens
                for domain, share in row["posteriors"]
            }
        )
    return dict(totals)


def test_mixed_text_splits_posterior_between_domains(classifier):
    code, law = (
        generate_text(99, 100, SYLLABLES[domain]) for domain in ("code", "law")
    )
    posteriors, _ = classifier.posteriors(pa.array([code, f"{code} {law}", ""]))
    assert classifier.domains == ("code", "law", "news")
    assert posteriors == pytest.approx(
        np.array([[1, 0, 0], [0.5, 0.5, 0], [1 / 3] * 3]), abs=0.05
    )


def test_rates_and_copy_counts_match_target_mixture(blended, classifier):
    mixture = Mixture(
        {"code": 3, "law": 2, "news": 5, "unknown to the classifier": 7}, size=0.8
    )
    rows = collect_records(fit_sampling_rates(blended, classifier, mixture))
    assert compute_shares(rows, "rate") == pytest.approx(
        {"code": 0.24, "law": 0.16, "news": 0.4}, abs=1e-3
    )
    assert compute_shares(rows, "copies") == pytest.approx(
        compute_shares(rows, "rate"), abs=0.04
    )
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )
    copy_counts = Counter(
        row["doc_id"]
        for row in collect_records(
            resample_to_mixture(blended.repartition(3), classifier, mixture)
        )
    )
    assert copy_counts == Counter({row["doc_id"]: row["copies"] for row in rows})


def test_unreachable_target_is_capped_at_max_rate(spark, classifier):
    docs_df = make_documents(
        spark,
        [
            (1, generate_text(1, 10, SYLLABLES["law"])),
            (2, generate_text(2, 990, SYLLABLES["news"])),
        ],
    )
    rates_df = fit_sampling_rates(
        docs_df,
        classifier,
        Mixture({"law": 1, "news": 1}, max_rate=2),
        tokens="n_chars",
    )
    law, news = collect_records(rates_df.orderBy("doc_id"))
    assert law["rate"] == 2 and news["rate"] == pytest.approx(0.5, abs=0.03)
    assert law["n_tokens"] == len(generate_text(1, 10, SYLLABLES["law"]))


def test_handles_edge_case_rows(odd_docs, classifier):
    rates_df = fit_sampling_rates(
        odd_docs, classifier, Mixture({"news": 2, "law": 1}, max_passes=3)
    )
    expected = [
        {"doc_id": doc_id, "n_tokens": len(split_words(text))}
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_records(rates_df.select("doc_id", "n_tokens")), expected)
    assert rates_df.where(
        "n_tokens = 0 AND rate <> 0 OR NOT rate BETWEEN 0 AND 4"
    ).isEmpty()


def test_untrained_classifier_samples_rows_with_words_uniformly(spark, odd_docs):
    untrained = DomainClassifier.fit(create_df(spark, [], "text string, domain string"))
    rows_with_words = [
        row for row in collect_records(odd_docs) if split_words(row["text"])
    ]
    assert_same_rows(
        collect_records(
            resample_to_mixture(odd_docs, untrained, Mixture({"news": 1}, size=2))
        ),
        rows_with_words * 2,
    )
    assert {
        row.domain
        for row in fit_sampling_rates(odd_docs, untrained, Mixture({})).collect()
    } == {None}


def test_handles_empty_input(no_docs, classifier):
    assert fit_sampling_rates(no_docs, classifier, Mixture({"news": 1})).count() == 0


def test_job_rates_match_training_mix(spark):
    rows = collect_records(domain_mixing_rates(spark, get_sample_dir("sf0.01")))
    assert compute_shares(rows, "rate") == pytest.approx(
        TRAINING_MIX.weights, abs=0.005
    )
