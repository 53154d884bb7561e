"""Corpus jobs with production settings, each run over the full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from strongroom.llm.archive_reader import read_index, read_records, resolve_revisits
from strongroom.llm.archive_writer import write_archives
from strongroom.llm.batches import configure_arrow_batch_size
from strongroom.llm.byte_bpe import ByteVocabulary, decode, encode, pack_token_ids
from strongroom.llm.decontamination import detect_contamination
from strongroom.llm.jaccard import JaccardJoin
from strongroom.llm.quality import QualityModel, score_quality
from strongroom.llm.secret_scan import DETECTORS, scan_secrets
from strongroom.llm.token_counts import count_tokens
from strongroom.llm.toxicity import ToxicityModel, score_toxicity
from strongroom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from strongroom.llm.warc import PAGE_ID_FIELD
from strongroom.runtime import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_training_vocabulary() -> ByteVocabulary:
    return ByteVocabulary.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 2,048-token context window."""
    return count_tokens(
        read(spark, sf_dir, "documents"), get_tokenizer_path("word_bpe_49k.json")
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with three-word-shingle Jaccard similarity >= 0.9."""
    configure_arrow_batch_size(spark)
    return JaccardJoin(
        read(spark, sf_dir, "documents"), width=3, threshold=0.9
    ).components()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels as a test set."""
    docs = read(spark, sf_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.fit(docs, read(spark, sf_dir, "labels").where(~is_holdout))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def byte_bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify a lossless round trip."""
    configure_arrow_batch_size(spark)
    vocabulary = load_training_vocabulary()
    token_ids = col("ids")
    return encode(read(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(pack_token_ids(token_ids), 256).alias("ids_sha256"),
        sha2(decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in each document and count those that appear to be live.

    Each source is treated as an owner, and each document as a repository. The per-kind counts and
    the digest cover only detectors marked ``certain``; ``spans`` lists every finding.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]
    return scan_secrets(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_by_kind(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
        size(F.filter("findings", lambda f: ~f["live"]))
        .cast("long")
        .alias("n_examples"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute content, metadata and blended quality scores for every document."""
    docs = read(spark, sf_dir, "documents")
    return score_quality(docs, QualityModel.fit(docs, read(spark, sf_dir, "labels")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL by its matching rule, falling back to its aliases' rules."""
    return filter_urls(read(spark, sf_dir, "pages"), URL_RULES)


def archived_pages(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` (a scratch directory by default) and read them back."""
    packages = write_archives(
        read(spark, sf_dir, "pages"), folder or create_scratch_folder(spark).path
    )
    page_id = col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    payload_cols = ["payload_bytes", "payload_digest"]
    records = read_records(read_index(packages))
    records = records.select(
        "record_id", "record_type", "refers_to", page_id, *payload_cols
    )
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with counts of matched items and words."""
    return detect_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
