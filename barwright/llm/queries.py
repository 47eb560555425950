"""Predefined corpus jobs. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import bpe, warc
from barwright.llm.decontamination import flag_contaminated
from barwright.llm.inputs import DEFAULT_TOKENIZER, read_table
from barwright.llm.language_id import train_language_identifier
from barwright.llm.language_model import train_language_model
from barwright.llm.licenses import scan_licenses
from barwright.llm.near_duplicates import near_duplicate_groups
from barwright.llm.substring_dedup import remove_repeated_passages
from barwright.llm.url_filter import UrlRule, filter_urls
from barwright.llm.vector_index import build_vector_index
from barwright.llm.vocabulary import Vocabulary
from barwright.session import new_work_folder, stage_as_parquet

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity under a trigram model.

    The model is trained on six of seven folds.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = train_language_model(docs.where("not held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_vector_index(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeats = (F.col("removed_words") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_words", "removed_spans", "text"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and the most restrictive kind among them."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "sentence_ids", "licenses", "license_kind")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a 0.85 similarity threshold and mark each group's lowest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, threshold=0.85).drop("text_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule.

    Unmatched URLs are classified by models trained on the URLs that match a rule.
    """
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both results."""
    vocabulary = Vocabulary(spark, tokenizer)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    path = work_dir or new_work_folder(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    digest_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    resolved = warc.resolve_revisits(
        stage_as_parquet(records.withColumns(digest_cols).drop("payload")), *digest_cols
    )
    return resolved.select("page_id", *digest_cols, "record_type", "refers_to")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = train_language_identifier(docs.where("not held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``.

    The assignment is stable as the corpus grows. Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
