"""Model training and evaluation queries. Prediction queries hold out every fifth review or sentence."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.jobs import models as jobs
from nearsay.operators.text.features import (
    NER_TAGGER,
    NER_TAGGER_WITHOUT_POS,
    POS_TAGGER,
)
from nearsay.plans.inputs import (
    rename_to_review_id,
    read_review_documents,
    tagged_sentences,
)
from nearsay.scratch import create_scratch_dir
from nearsay.sources.tables import read_table
from nearsay.training.sentiment import examples_from_scores, examples_from_sentences
from nearsay.training.taggers import evaluate_taggers, evaluate_tags, labelled_documents


def sentiment_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sentiment word weights to review ratings and flag the words that pass feature selection."""
    return jobs.fit_sentiment_weights(
        _read_review_examples(spark, data_dir), create_scratch_dir(spark, "models")
    )


def spelling_dictionary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spelling dictionary from words that occur at least five times in the reviews."""
    return jobs.fit_spelling_dictionary(
        read_review_documents(spark, data_dir), create_scratch_dir(spark, "models")
    )


def entity_transitions_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate NER tag transition log probabilities from the labelled sentences."""
    return jobs.fit_entity_transitions(
        read_table(spark, data_dir, "tagged_sentences"),
        create_scratch_dir(spark, "models"),
    )


def entity_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for both NER taggers using word vectors. The result can replace the pretrained weights."""
    models = (
        read_table(spark, data_dir, name) for name in ("tag_weights", "word_vectors")
    )
    return jobs.fit_entity_weights(
        tagged_sentences(spark, data_dir), *models, create_scratch_dir(spark, "models")
    )


def review_sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on review ratings and return predictions for the held-out reviews."""
    return rename_to_review_id(
        jobs.train_sentiment(
            _read_review_examples(spark, data_dir), create_scratch_dir(spark, "models")
        )
    )


def sentence_sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on labelled sentences and return predictions for the held-out sentences.

    Sentences contain few words, so chi-squared feature selection is disabled to keep even weak features.
    """
    examples = examples_from_sentences(tagged_sentences(spark, data_dir))
    return _rename_to_sentence_id(
        jobs.train_sentiment(examples, create_scratch_dir(spark, "models"), min_chi2=0)
    )


def pos_tagger_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a POS tagger and return predictions for the held-out tokens."""
    return _rename_to_sentence_id(
        jobs.train_pos_tagger(
            tagged_sentences(spark, data_dir), create_scratch_dir(spark, "models")
        )
    )


def entity_tagger_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an NER tagger and return predictions for the held-out tokens."""
    return _rename_to_sentence_id(
        jobs.train_entity_tagger(
            tagged_sentences(spark, data_dir), create_scratch_dir(spark, "models")
        )
    )


def entity_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural NER tagger and evaluate it on the held-out mentions, per entity type."""
    inputs = tagged_sentences(spark, data_dir), read_table(
        spark, data_dir, "word_vectors"
    )
    return jobs.train_entity_network(*inputs, create_scratch_dir(spark, "models"))


def entity_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both pretrained NER taggers against the gold mentions, per entity type."""
    documents = labelled_documents(
        tagged_sentences(spark, data_dir), label="entity_tags"
    )
    models = (
        read_table(spark, data_dir, name) for name in ("tag_weights", "word_vectors")
    )
    return evaluate_taggers(documents, [NER_TAGGER, NER_TAGGER_WITHOUT_POS], *models)


def pos_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained POS tagger against the gold labels, per tag."""
    documents = labelled_documents(tagged_sentences(spark, data_dir), label="pos_tags")
    return evaluate_tags(
        documents, POS_TAGGER, read_table(spark, data_dir, "tag_weights")
    ).withColumnRenamed("tag", "pos")


def _read_review_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples_from_scores(read_review_documents(spark, data_dir, "score"))


def _rename_to_sentence_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "sentence_id")
