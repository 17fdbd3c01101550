"""Pipeline from raw documents to packed training sequences: two filters, deduplication, packing.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output, and texts are processed in full regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from starmart.llm import corpus
from starmart.llm.classifier import score_texts, train_classifier
from starmart.llm.near_copies import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import apply_quality_rules
from starmart.sources.scratch import ScratchSpace, materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. ``text`` and ``n_chars`` reflect the cleaned text. IDs are
    ignored, so rows with null or duplicate IDs are evaluated like any other row.
    """
    evaluated_df = apply_quality_rules(
        docs.select(struct("*").alias("document"), "text", "source")
    )
    cleaned_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("bigint"),
    }
    return evaluated_df.where("kept").select(
        *(
            cleaned_columns.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents.

    Scores depend only on the text, so rows with null or duplicate IDs are scored like any other
    row. If there are no labelled training examples, the input is returned unchanged.
    """
    classifier = train_classifier(docs, corpus.read_training_labels(spark, sf_dir))
    if not classifier.examples:
        return docs
    scored_df = score_texts(
        docs.select(struct("*").alias("document"), "text"), classifier
    )
    return scored_df.where(col("score") >= corpus.QUALITY_THRESHOLD).select(
        "document.*"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles and keep each cluster's lowest ID.

    Rows with duplicate IDs collapse into one. Rows with a null ID or no words are never matched.
    """
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and split its tokens into chunks of 2048-token sequences of related texts."""
    chunks_df = pack_documents(
        docs, corpus.load_document_encoder(), sequence_length=2048
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")
