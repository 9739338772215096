"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Each stage's output is written to shared storage and read
back, so losing an executor recomputes at most part of one stage. Empty input produces empty
output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm import queries
from tillscope.llm.mixing import SourceMix
from tillscope.llm.simhash import drop_near_duplicates
from tillscope.sources.dataset import read_table
from tillscope.support.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including those with null or empty text.

    The compression-based classifier is trained on the labelled documents in `sf_dir` and scores
    each row using only its full text.
    """
    score = queries.quality_classifier(spark, sf_dir).score("text")
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null or empty text is scored as having no features.

    The classifier is trained on the labelled documents in `sf_dir` and scores each row using only
    its full text.
    """
    score = queries.toxicity_classifier(spark, sf_dir).score("text")
    return docs.filter(score < queries.TOXICITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest `doc_id` (nulls last).

    Exact duplicates share a group. All null and empty texts also form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, treating null as its own source.

    A document yields one row, with its original `doc_id`, each time it is sampled. The last
    document sampled from a source may be truncated. Texts with no words are dropped, and duplicate
    rows count as separate documents.
    """
    return SourceMix(docs, queries.weights_in_turn).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the pieces with their positions and token ids.

    Null or empty text yields only the end-of-text token. Duplicate rows and rows with a null
    `doc_id` are packed like any other row.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final materialized output."""
    workspace = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs
