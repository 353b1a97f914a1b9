"""Text-processing jobs that run on a folder containing the ``documents``, ``pages`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.domains import DomainClassifier
from rowferry.llm.jaccard.join import near_duplicate_groups
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.language import LanguageModel, identify_language
from rowferry.llm.lattice import PieceModel
from rowferry.llm.line_dedup import dedup_lines
from rowferry.llm.mixing import Mixture, fit_sampling_rates
from rowferry.llm.pieces import encode_nbest
from rowferry.llm.quality import evaluate_quality
from rowferry.llm.token_counts import (
    SpanTokenizer,
    attribute_tokens,
    sections_by_paragraph,
)
from rowferry.llm.warc.pages import archive_pages, build_page_index
from rowferry.sources.outputs import OutputFolder

LOW_QUALITY = "low_quality"
# Relative to a web crawl, downweight English, upweight the smaller languages and minimize detectable low-quality text.
TRAINING_MIX = Mixture({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def paragraph_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per paragraph, encoding each document once. A token counts toward the paragraph it overlaps most."""
    token_counts = attribute_tokens(
        sections_by_paragraph(read_table(spark, folder, "documents")),
        SpanTokenizer.load(),
        "majority",
    )
    sections = token_counts.select(
        "doc_id", "n_tokens", F.posexplode("sections").alias("section_no", "section")
    )
    return sections.select(
        "doc_id", "section_no", "section.*", F.col("n_tokens").alias("document_tokens")
    )


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode_nbest(
        read_table(spark, folder, "documents"), PieceModel.load(), n_best=4
    )


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, perplexity under a corpus-trained model and keep/drop decision."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and return the archive index."""
    pages = read_table(spark, folder, "pages")
    output_folder = OutputFolder.reserved(spark, output, "archived_pages", folder)
    return build_page_index(
        spark,
        output_folder.publish("archives", lambda path: archive_pages(pages, path)),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The quarter of documents flagged ``held_out`` is excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, LanguageModel.fit(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def domain_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, plus the sampling rate and copy count that yield ``TRAINING_MIX``."""
    docs = read_table(spark, folder, "documents")
    return fit_sampling_rates(
        docs,
        fit_domain_classifier(docs, read_table(spark, folder, "labels")),
        TRAINING_MIX,
    )


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a digest of its remaining text."""
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> DomainClassifier:
    """Fit a classifier with a low-quality class and one per language, on at most ``sample_rows`` labelled documents."""
    quality_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample = F.broadcast(
        quality_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    )
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain")
    )
    return DomainClassifier.fit(
        docs.select("doc_id", "lang", "text")
        .join(sample, "doc_id")
        .select(domain, "text")
    )
