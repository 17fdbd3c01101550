"""Corpus directory layout, and settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starmart.llm.tokens import DocumentEncoder, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.7

_NUM_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def load_document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    return DocumentEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% fold excluded from training. False for null ids."""
    fold = crc32(col("doc_id").cast("string")) % _NUM_FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    labels = read_table(spark, corpus_dir, "labels")
    return labels.where(~is_held_out()).select("doc_id", col("quality").alias("label"))
