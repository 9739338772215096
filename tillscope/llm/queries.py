"""Queries that run the corpus operators with production settings on a corpus data directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, inline, length, lower, lpad

from tillscope.llm.embedding_dedup import embedding_groups
from tillscope.llm.html_text import main_text
from tillscope.llm.labelled import is_held_out, training_labels
from tillscope.llm.mixing import Source, SourceMix
from tillscope.llm.packing import pack_documents
from tillscope.llm.quality import CompressionClassifier, fit_quality_classifier
from tillscope.llm.simhash import near_duplicate_groups
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from tillscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_classifier,
    classify_urls,
    label_urls_by_rules,
)
from tillscope.sources.dataset import read_table
from tillscope.support.workspace import Workspace

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def word_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in `folder` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the quality classifier on the labelled documents, excluding the 20% holdout set."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality")
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout set."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity_classifier(read_table(spark, data_dir, "documents"), labels)


def weights_in_turn(sources: list[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sorted sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token `ids`."""
    sequences = pack_documents(
        docs, word_tokenizer_file(), end_id=1, capacity=SEQUENCE_TOKENS
    )
    piece_ids_expr = "substring(ids, int(4 * offset + 1), int(4 * length))"
    return (
        sequences.select("sequence_id", "ids", inline("pieces"))
        .withColumn("ids", expr(piece_ids_expr))
        .withColumn("ids_crc32", crc32("ids"))
        .select(
            *"doc_id start length ids_crc32 doc_tokens sequence_id offset ids".split()
        )
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files and read back a summary per document."""
    output_dir = Workspace(spark, "range_coded_tokens").path("tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, word_tokenizer_file(), end_id=2)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; `held_out` flags those excluded from training."""
    score = quality_classifier(spark, data_dir).score("text")
    return _score_documents(
        read_table(spark, data_dir, "documents"), score, QUALITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return training_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in a corpus-sized mix, capped at three epochs."""
    return SourceMix(read_table(spark, data_dir, "documents"), weights_in_turn).taken()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; `held_out` flags those excluded from training."""
    score = toxicity_classifier(spark, data_dir).score("text")
    return _score_documents(
        read_table(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep one per connected component."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model trained on their labels."""
    pages = read_table(spark, data_dir, "pages")
    classifier = fit_url_classifier(label_urls_by_rules(pages, URL_RULES))
    classified_df = classify_urls(pages, URL_RULES, classifier)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _score_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
