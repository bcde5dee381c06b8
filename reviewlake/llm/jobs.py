"""Corpus jobs. Each takes a SparkSession and a directory with the ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from reviewlake.functions import pushdown_barrier
from reviewlake.llm import bpe
from reviewlake.llm.fingerprints import digest
from reviewlake.llm.host_quality import judge_by_host
from reviewlake.llm.language_id import fit_language_identifier, identify_languages
from reviewlake.llm.language_model import score_with_ngrams
from reviewlake.llm.packing import pack_pieces, tokenize_into_pieces
from reviewlake.llm.quality_classifier import fit_quality_classifier, score_quality
from reviewlake.llm.simhash import near_duplicate_groups
from reviewlake.llm.training import assign_fold
from reviewlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    judge_urls,
    contains_any_word,
)
from reviewlake.sizing import estimated_bytes
from reviewlake.sources.filesystem import join

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Common words in spam URLs, one line per category: gambling, adult, drugs, loans and piracy.
SPAM_WORDS = """
    bet bets betting casino casinos jackpot poker slots
    escort escorts porn porno xxx
    cialis pills viagra
    payday
    keygen warez
""".split()

BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Spark creates at most one scan task per this many bytes.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it spans several splits but too few to use every core."""
    df = spark.read.parquet(join(data_dir, f"{name}.parquet"))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 1 < estimated_bytes(df) / _MIN_SPLIT_BYTES < num_cores
        else df
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quartile bucket digest for near-duplicate detection."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", digest("text").alias("fingerprint")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out of training for evaluation."""
    docs = _load_documents(spark, data_dir, folds=5, held_out=0)
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    Pages are unlabelled, so the templates are trained on the rule verdicts, or on ``SPAM_WORDS`` if no rule matches.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = judge_urls(
        pages, URL_RULES, is_bad=contains_any_word("url", SPAM_WORDS)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest document id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model of the corpus, with one seventh held out."""
    docs = _load_documents(spark, data_dir, folds=7, held_out=2)
    return score_with_ngrams(docs, ~col("held_out"), keep=["doc_id", "held_out"])


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and their decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        _resolve_tokenizer_path(tokenizer_dir, BYTE_VOCABULARY_FILE)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", pushdown_barrier(bpe.encode("text", vocabulary)).alias("ids")
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether the document and its source pass the quality rules.

    ``base_failed`` flags documents that fail the ``too_short`` or ``repeated_words`` rule.
    """
    verdicts_df = judge_by_host(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts_df.select(
        "doc_id",
        *signal_cols,
        base_failed,
        "kept",
        "failed_rules",
        "source",
        "host_rate",
        "host_kept",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its labelled neighbours. One third of the labels are held out."""
    docs = _load_documents(spark, data_dir, folds=3, held_out=1)
    classifier = fit_quality_classifier(
        docs.filter(~col("held_out")), read_table(spark, data_dir, "labels")
    )
    return score_quality(docs, classifier).select(
        "doc_id", "held_out", "score", "predicted"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a training sequence, heuristically minimizing the sequence count."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _load_documents(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    """Load documents with a ``held_out`` flag. It is null for null ids, so those rows are scored but not trained on."""
    return read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", folds) == held_out
    )


def _resolve_tokenizer_path(directory: str | None, filename: str) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


JOBS = (
    document_fingerprints,
    document_languages,
    url_verdicts,
    duplicate_groups,
    document_likelihoods,
    token_digests,
    rule_verdicts,
    quality_scores,
    packed_documents,
)
