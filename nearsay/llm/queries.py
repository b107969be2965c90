"""Named queries over a directory containing the ``documents``, ``pages`` and ``embeddings`` tables.

Each query takes ``(spark, data_dir)``. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm.bpe import encode_texts
from nearsay.llm.embeddings import near_duplicate_vectors
from nearsay.llm.encoder import tokenizer_path
from nearsay.llm.extraction import extract_main_text
from nearsay.llm.minhash import MinHashConfig, near_duplicate_groups
from nearsay.llm.mixing import MixConfig, plan_mix
from nearsay.llm.pii import BASE_RECOGNIZERS, find_personal_data
from nearsay.llm.quality import assess_quality
from nearsay.llm.tables import read_corpus_table
from nearsay.llm.token_counts import count_tokens
from nearsay.llm.token_shards import write_token_shards
from nearsay.llm.url_filter import UrlRule, fit_url_model, classify_urls, label_by_rules
from nearsay.scratch import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 1024

TRAINING_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_repeats=2)

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals, whether it is kept, and its probability of being good."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), tokenizer_path(WORD_TOKENIZER), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def wavelet_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and token ID checksum."""
    path = f"{create_scratch_dir(spark, 'tokens')}/shards"
    shards = write_token_shards(
        _read_texts(spark, data_dir), path, tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its duplicate group, and whether it is kept."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on the rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_rules(pages, URL_RULES))
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at shingle similarity >= 85%, and whether it is kept."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHashConfig(percent=85)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
