"""Corpus pipeline: quality filtering, deduplication, decontamination, masking and tokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from strongroom.llm.batches import configure_arrow_batch_size
from strongroom.llm.byte_bpe import encode
from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.jaccard import drop_near_duplicates
from strongroom.llm.quality import QualityModel, drop_low_quality
from strongroom.llm.queries import read, load_training_vocabulary
from strongroom.llm.secret_scan import mask_secrets
from strongroom.runtime import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on ``docs`` and ``labels``.

    Rows are scored independently, regardless of ID, and null text is treated as empty. If there
    are no labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_low_quality(docs, QualityModel.fit(docs, read(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Documents with no words are never treated as near-duplicates. Rows with a null ID are dropped,
    and only one row is kept per ID.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table.

    Rows are checked independently, regardless of ID. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask likely live credentials and copied example keys, and update ``n_chars``.

    All rows are kept, regardless of ID. Rows with no findings are unchanged.
    """
    return mask_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. Null text has no tokens."""
    configure_arrow_batch_size(spark)
    return encode(docs, load_training_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_credentials),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (shared scratch space by default), which the
    next stage reads back. All stages process text of any length without truncation and return
    empty output for empty input. All but the last preserve every column, including extra ones.
    """
    output_dir = output_dir or create_scratch_folder(spark).path
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
