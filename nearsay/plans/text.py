"""Queries for each annotation layer of the review text pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.jobs.models import fit_entity_network
from nearsay.jobs.text import store_annotations
from nearsay.operators.ranking import cap_rows
from nearsay.operators.text import segments, sentiment
from nearsay.operators.text.annotate import (
    annotate,
    annotate_sentences,
    results_as_strings,
)
from nearsay.operators.text.entities import mention_table, with_mentions
from nearsay.operators.text.features import (
    NER_TAGGER,
    NER_TAGGER_WITHOUT_POS,
    MENTION_TAGGER,
    POS_TAGGER,
    Tagger,
)
from nearsay.operators.text.network import EntityNetwork
from nearsay.operators.text.reports import is_reportable
from nearsay.operators.text.segments import token_table
from nearsay.operators.text.spelling import correct_spelling
from nearsay.operators.text.tagging import with_tags
from nearsay.operators.text.vectors import embed_tokens, find_oov_words
from nearsay.plans.inputs import (
    rename_to_review_id,
    read_models,
    read_review_documents,
    tagged_sentences,
)
from nearsay.scratch import create_scratch_dir
from nearsay.sources.folders import Folder
from nearsay.sources.tables import read_table, repartition_by_size, table_path
from nearsay.training.taggers import labelled_documents

SAMPLE_DOCUMENT_COUNT = 50_000

# Target input size per partition: a few million tokens, which a task can sort without spilling.
_SORTED_FILE_BYTES = 4 << 20


def capped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50,000 reviews as documents for a trial run."""
    documents = segments.to_documents(
        read_table(spark, data_dir, "book_reviews"), "review_id"
    )
    return cap_rows(documents, SAMPLE_DOCUMENT_COUNT, "doc_id")


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into ordered sentences."""
    return rename_to_review_id(
        segments.sentence_table(
            segments.with_sentences(read_review_documents(spark, data_dir))
        )
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the sentences of each review."""
    return rename_to_review_id(token_table(_tokenize_reviews(spark, data_dir)))


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize tokens to letters only, dropping punctuation and numbers."""
    return rename_to_review_id(
        segments.normalize_tokens(token_table(_tokenize_reviews(spark, data_dir)))
    )


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tokens, correcting unknown words to the most frequent dictionary word at edit distance 1."""
    dictionary = read_table(spark, data_dir, "spelling_words")
    return rename_to_review_id(
        correct_spelling(token_table(_tokenize_reviews(spark, data_dir)), dictionary)
    )


def token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pretrained word vector for each token, ignoring case."""
    vectors = read_table(spark, data_dir, "word_vectors")
    reviews = read_table(spark, data_dir, "book_reviews")
    path = table_path(data_dir, "book_reviews")
    documents = segments.to_documents(
        repartition_by_size(reviews, path, "review_id", _SORTED_FILE_BYTES), "review_id"
    )
    return rename_to_review_id(
        embed_tokens(token_table(segments.with_tokens(documents)), vectors)
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of out-of-vocabulary words, which have no pretrained vector."""
    vectors = read_table(spark, data_dir, "word_vectors")
    return rename_to_review_id(
        find_oov_words(token_table(_tokenize_reviews(spark, data_dir)), vectors)
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as positive or negative and include the supporting evidence."""
    weights = read_table(spark, data_dir, "sentiment_weights")
    return rename_to_review_id(
        sentiment.document_sentiment(read_review_documents(spark, data_dir), weights)
    )


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sentence as positive or negative and include the supporting evidence."""
    weights = read_table(spark, data_dir, "sentiment_weights")
    return rename_to_review_id(
        sentiment.sentence_sentiment(read_review_documents(spark, data_dir), weights)
    )


def pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the part-of-speech (POS) tag of each token."""
    return _tag_review_tokens(spark, data_dir, POS_TAGGER)


def entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the NER tag of each token from its surface form, POS tag and word vector."""
    return _tag_review_tokens(spark, data_dir, NER_TAGGER)


def entity_tags_without_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the NER tag of each token from its surface form and word vector only."""
    return _tag_review_tokens(spark, data_dir, NER_TAGGER_WITHOUT_POS)


def neural_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the NER tag of each token with the ``entity_network`` neural model in ``data_dir``.

    If no saved model exists, train one on the labelled sentences first.
    """
    if Folder(spark, data_dir).count("entity_network"):
        network = EntityNetwork.load(spark, f"{data_dir}/entity_network")
    else:
        training_sentences = tagged_sentences(spark, data_dir)
        vectors = read_table(spark, data_dir, "word_vectors")
        network = fit_entity_network(
            training_sentences, vectors, create_scratch_dir(spark, "models")
        )
    return rename_to_review_id(network.tag(_tokenize_reviews(spark, data_dir)))


def entity_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity mentions from the gold NER tags of the labelled sentences."""
    documents = labelled_documents(tagged_sentences(spark, data_dir), ner="entity_tags")
    return (
        mention_table(with_mentions(documents))
        .drop("sent_idx")
        .withColumnRenamed("doc_id", "sentence_id")
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable entity mention with its span, type and review sentiment."""
    annotated = annotate(
        read_review_documents(spark, data_dir),
        read_models(spark, data_dir),
        [MENTION_TAGGER],
    )
    mentions = mention_table(
        annotated.withColumn("sentiment", F.get("sentiment_result", 0)),
        keep=("sentiment",),
    )
    return rename_to_review_id(mentions.filter(is_reportable(F.col("entity"))))


def annotated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment, entities and POS tags as arrays, storing them for reuse in reports."""
    documents = read_review_documents(spark, data_dir)
    models = read_models(spark, data_dir)
    annotated = store_annotations(
        documents, models, create_scratch_dir(spark, "annotations")
    )
    return rename_to_review_id(
        annotated.select(
            "doc_id", "n_sentences", "sentiment_result", "entities_result", "pos_result"
        )
    )


def annotated_review_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each review's sentence sentiments, NER tags and POS tags into delimited strings for export."""
    annotated = annotate_sentences(
        read_review_documents(spark, data_dir), read_models(spark, data_dir)
    )
    return rename_to_review_id(results_as_strings(annotated))


def _tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_tokens(read_review_documents(spark, data_dir))


def _tag_review_tokens(spark: SparkSession, data_dir: str, tagger: Tagger) -> DataFrame:
    vectors = read_table(spark, data_dir, "word_vectors") if tagger.sequence else None
    tagged = with_tags(
        _tokenize_reviews(spark, data_dir),
        [tagger],
        read_table(spark, data_dir, "tag_weights"),
        vectors,
    )
    return rename_to_review_id(token_table(tagged, tagger.layer))
