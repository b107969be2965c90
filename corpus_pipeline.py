"""Build a tokenised training mix from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but
the last return the columns of ``documents``. Every stage reads untruncated texts, passes extra columns through
regardless of name, accepts nulls in any column, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.llm.bpe import encode_texts
from nearsay.llm.encoder import tokenizer_path
from nearsay.llm.minhash import drop_near_duplicates
from nearsay.llm.mixing import mix_documents
from nearsay.llm.pii import redact_personal_data
from nearsay.llm.quality import keep_good_documents
from nearsay.llm.queries import TRAINING_MIX, WORD_TOKENIZER
from nearsay.llm.tables import read_corpus_table
from nearsay.scratch import store
from nearsay.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality by rule voting.

    Null and empty texts count as too short. Duplicate rows get the same result.
    """
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    Keeps the smallest id, and one copy of duplicate rows. Texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept; null and PII-free texts are unchanged."""
    return _with_char_count(redact_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match each source's target weight, returning one row per sampled copy.

    A null source is treated like any other, duplicate rows are separate documents, and texts without words are dropped.
    """
    return _with_char_count(mix_documents(docs, TRAINING_MIX))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count and ``decoded`` text.

    All rows are kept, null or empty texts have no ids, and existing columns with the same names are overwritten.
    """
    encoded = encode_texts(docs, tokenizer_path(WORD_TOKENIZER), decoded=True)
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
