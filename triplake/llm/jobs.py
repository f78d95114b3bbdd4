"""Corpus jobs over a data directory's ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lower,
    sha2,
    size,
    transform,
)

from triplake.llm import (
    decontamination,
    packing,
    passages,
    pseudonyms,
    quality,
    simhash,
    toxicity,
)
from triplake.llm.digest_index import DigestIndex
from triplake.llm.secret_scan import SECRET_RULES, scan_secrets
from triplake.llm.tokenizing import token_pieces
from triplake.sources.dataset import read_table
from triplake.storage.tables import create_temp_namespace

PSEUDONYM_SECRET_SETTING = "spark.triplake.pseudonymSecret"
_TRIAL_SECRET = "public, for trial runs only"

_log = logging.getLogger(__name__)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's overlapping words and matching benchmark items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 harmless, 1 toxic, 2 densely toxic."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_severity(docs, labels, "toxic", split_top_grade=2).score(docs)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return sequence_layout(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return passages.cut_repeated_passages(_read_documents(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret from the session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_SECRET_SETTING
        )
    return pseudonyms.pseudonymize(
        _read_documents(spark, data_dir), secret or _TRIAL_SECRET
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component.

    Documents within a Hamming distance of 3 are connected. Each component is identified by its
    smallest document id.
    """
    near_duplicates = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return near_duplicates.select(
        "doc_id", fingerprint, "component_id", "component_size", "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials in each document, treating its source as its owner."""
    findings = col("findings")
    base_kinds = [rule.name for rule in SECRET_RULES if rule.always]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(findings, lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(selected_findings: Column) -> Column:
        spans = transform(
            selected_findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "copied", "placeholder")
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality.

    Uses co-trained content and metadata classifiers.
    """
    pages = quality.page_views(_read_documents(spark, data_dir))
    return quality.co_train(pages, read_table(spark, data_dir, "labels")).score(pages)


def exact_duplicates(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Add the documents to the digest index in ``namespace`` and map each to its canonical copy."""
    dedup_results = digest_index(spark, namespace).add(_read_documents(spark, data_dir))
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def digest_index(spark: SparkSession, namespace: str | None = None) -> DigestIndex:
    """Return the digest index in ``namespace``, or a new empty index if no namespace is given."""
    return DigestIndex(
        spark, f"{namespace or create_temp_namespace(spark)}.text_digests"
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token id checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR`` and must contain ``byte_bpe_50k.json``.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = token_pieces(docs, vocab_path)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
