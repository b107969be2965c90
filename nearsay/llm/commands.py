"""Corpus preparation commands. Each reads a Parquet table and writes to a new ``output`` directory."""

import json

from nearsay.llm import (
    bpe,
    embeddings,
    extraction,
    minhash,
    mixing,
    pii,
    quality,
    token_counts,
    url_filter,
)
from nearsay.llm.token_shards import TokenShards, write_token_shards


def filter_urls(
    spark, pages: str, labelled: str, output: str, max_probability: float = 0.5
):
    """Classify page URLs with boosted trees trained on a table with url and blocked columns."""
    model = url_filter.fit_url_model(spark.read.parquet(labelled))
    url_filter.classify_urls(
        spark.read.parquet(pages), [], model, max_probability
    ).write.parquet(output)


def extract_text(spark, pages: str, output: str):
    """Extract the main text of every web page."""
    extraction.extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def filter_quality(spark, documents: str, output: str, min_probability: float = 0.5):
    """Filter documents by predicted quality."""
    quality.keep_good_documents(
        spark.read.parquet(documents), min_probability
    ).write.parquet(output)


def deduplicate(spark, documents: str, output: str, percent: int = 80):
    """Deduplicate documents with MinHash, keeping one per near-duplicate cluster."""
    minhash.drop_near_duplicates(
        spark.read.parquet(documents), minhash.MinHashConfig(percent)
    ).write.parquet(output)


def group_embeddings(spark, vectors: str, output: str, cosine: float = 0.95):
    """Cluster near-duplicate embeddings and mark one per cluster to keep."""
    embeddings.near_duplicate_vectors(
        spark.read.parquet(vectors), embeddings.CosineSearchConfig(cosine)
    ).write.parquet(output)


def redact(spark, documents: str, output: str, min_score: float = 0.5):
    """Replace PII with placeholders that indicate its type."""
    pii.redact_personal_data(spark.read.parquet(documents), min_score).write.parquet(
        output
    )


def mix(
    spark,
    documents: str,
    weights: str,
    output: str,
    scale: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
):
    """Mix sources according to weights given as a JSON object."""
    config = mixing.MixConfig(json.loads(weights), scale, max_repeats, seed=seed)
    mixing.mix_documents(spark.read.parquet(documents), config).write.parquet(output)


def count_tokens(spark, documents: str, tokenizer: str, output: str):
    """Replace each text with its token count."""
    token_counts.count_tokens(spark.read.parquet(documents), tokenizer).drop(
        "text"
    ).write.parquet(output)


def encode(spark, documents: str, tokenizer: str, output: str):
    """Replace each text with its token ids."""
    bpe.encode_texts(spark.read.parquet(documents), tokenizer).drop(
        "text"
    ).write.parquet(output)


def decode(spark, encoded: str, tokenizer: str, output: str):
    """Replace each list of token ids with its decoded text."""
    bpe.decode_ids(spark.read.parquet(encoded), tokenizer).drop("ids").write.parquet(
        output
    )


def write_shards(spark, documents: str, tokenizer: str, output: str, end_id: int = 0):
    """Write the token ids of all documents as searchable shards."""
    write_token_shards(spark.read.parquet(documents), output, tokenizer, end_id)


def find_token(spark, shards: str, token_id: int, output: str):
    """List every occurrence of a token id in the shards."""
    TokenShards(spark, shards).occurrences(token_id).write.parquet(output)
