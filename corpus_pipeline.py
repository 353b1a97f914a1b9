"""Build a domain-mixed, tokenized training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///data/crawl hdfs:///out/corpus

Each stage writes a Parquet table that the next stage reads, so rerunning with the same output folder resumes after the
last completed stage. Every stage except the last preserves its input columns, including extra columns of any name.
Empty input produces empty output. See the individual operators for how they handle nulls, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry import OutputFolder, build_session
from rowferry.llm.jaccard.join import deduplicate_by_similarity
from rowferry.llm.jaccard.segments import SimilarityConfig
from rowferry.llm.jobs import TRAINING_MIX, fit_domain_classifier, read_table
from rowferry.llm.lattice import PieceModel
from rowferry.llm.line_dedup import drop_duplicate_lines
from rowferry.llm.mixing import resample_to_mixture
from rowferry.llm.pieces import encode_nbest
from rowferry.llm.quality import filter_by_quality
from rowferry.sources.storage import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or outside the perplexity range for their language."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line in the first document that contains it.

    All rows are retained, even if their text becomes empty, and ``n_chars`` is recomputed.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles. Documents with no words are always kept."""
    return deduplicate_by_similarity(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target domain weights. Documents with no words are dropped."""
    return resample_to_mixture(
        docs,
        fit_domain_classifier(docs, read_table(spark, sf_dir, "labels")),
        TRAINING_MIX,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the four best segmentations of each document. Null text produces no pieces."""
    return encode_nbest(
        docs, PieceModel.load(), n_best=4, keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    output_folder = OutputFolder.reserved(spark, output, "corpus_pipeline", sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.has(name):
            with closing(ScratchFolder(spark)) as scratch, scratch.in_use():
                output_folder.table(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output_folder.path(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="gets one Parquet table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, arguments.output)
