"""Jobs that build model tables.

A drop-in replacement for a pretrained model is written under the same table name, so the output
directory can be passed to the annotation jobs as their model directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.frames import union_by_name
from nearsay.operators.text.entities import with_mentions
from nearsay.operators.text.features import (
    NER_TAGGER,
    NER_TAGGER_WITHOUT_POS,
    POS_TAGGER,
    Tagger,
)
from nearsay.operators.text.network import EntityNetwork
from nearsay.operators.text.segments import token_table
from nearsay.operators.text.tagging import with_tags
from nearsay.operators.text.vectors import DIMENSIONS
from nearsay.scratch import store
from nearsay.sources.sinks import write_result
from nearsay.sources.tables import table_path
from nearsay.sources.word_vectors import read_word_vectors
from nearsay.training import sentiment, taggers
from nearsay.training.dictionary import fit_dictionary
from nearsay.training.network import fit_network

HOLDOUT_INTERVAL = 5


def load_word_vectors(
    spark: SparkSession, text_files: str, output: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Load word vectors from text files into the ``word_vectors`` table, validating every line."""
    return write_result(
        read_word_vectors(spark, text_files, dimensions),
        table_path(output, "word_vectors"),
    )


def fit_spelling_dictionary(
    documents: DataFrame, output: str, min_freq: int = 5
) -> DataFrame:
    """Write the frequent words in the documents to the ``spelling_words`` table."""
    return write_result(
        fit_dictionary(documents, min_freq), table_path(output, "spelling_words")
    )


def fit_sentiment_weights(
    examples: DataFrame, output: str, min_chi2: float = sentiment.CHI2_CRITICAL_VALUE
) -> DataFrame:
    """Write the weights of words selected by chi-squared to ``sentiment_weights``, and return statistics for all words."""
    statistics = sentiment.word_statistics(examples, min_chi2)
    write_result(
        sentiment.selected_weights(statistics), table_path(output, "sentiment_weights")
    )
    return statistics


def fit_entity_transitions(tagged_sentences: DataFrame, output: str) -> DataFrame:
    """Estimate entity tag transition likelihoods and write them to the ``transitions`` table."""
    documents = taggers.labelled_documents(tagged_sentences, label="entity_tags")
    return write_result(
        taggers.fit_transitions(documents), table_path(output, "transitions")
    )


def fit_taggers(
    tagged_sentences: DataFrame, output: str, word_vectors: DataFrame | None = None
) -> DataFrame:
    """Fit all three taggers on every valid sentence and write them to the ``tag_weights`` table."""
    pos_docs = taggers.labelled_documents(tagged_sentences, label="pos_tags")
    ner_docs = taggers.labelled_documents(
        tagged_sentences, label="entity_tags", pos="pos_tags"
    )
    training_tasks = [
        (pos_docs, POS_TAGGER),
        (ner_docs, NER_TAGGER),
        (ner_docs, NER_TAGGER_WITHOUT_POS),
    ]
    weights = union_by_name(
        taggers.fit_tagger(*task, word_vectors) for task in training_tasks
    )
    return write_result(weights, table_path(output, "tag_weights"))


def fit_entity_weights(
    tagged_sentences: DataFrame,
    tag_weights: DataFrame,
    word_vectors: DataFrame,
    output: str,
) -> DataFrame:
    """Fit both entity taggers and write them to ``entity_weights``, holding out every fifth sentence for testing.

    Training uses the POS tags predicted by the ``pos`` model in ``tag_weights``, to match the inputs at
    inference time. Use ``replace_taggers`` to substitute the result for the pretrained taggers.
    """
    train_df, _ = _train_test_split(
        taggers.labelled_documents(tagged_sentences, label="entity_tags")
    )
    pos_tagged_df = store(with_tags(train_df, [POS_TAGGER], tag_weights))
    weights = union_by_name(
        taggers.fit_tagger(pos_tagged_df, tagger, word_vectors)
        for tagger in (NER_TAGGER, NER_TAGGER_WITHOUT_POS)
    )
    return write_result(weights, table_path(output, "entity_weights"))


def fit_entity_network(
    tagged_sentences: DataFrame, word_vectors: DataFrame, output: str
) -> EntityNetwork:
    """Train the entity network on every valid sentence, save it as ``entity_network``, and return the reloaded model."""
    documents = taggers.labelled_documents(tagged_sentences, label="entity_tags")
    fit_network(documents, word_vectors).save(f"{output}/entity_network")
    return EntityNetwork.load(documents.sparkSession, f"{output}/entity_network")


def train_sentiment(
    examples: DataFrame, output: str, min_chi2: float = sentiment.CHI2_CRITICAL_VALUE
) -> DataFrame:
    """Train a classifier, save it as ``sentiment_terms``, and return its ``predicted`` label per held-out example."""
    train_df, test_df = _train_test_split(examples)
    model = write_result(
        sentiment.fit_classifier(train_df, min_chi2),
        table_path(output, "sentiment_terms"),
    )
    return sentiment.classify(test_df, model)


def train_pos_tagger(tagged_sentences: DataFrame, output: str) -> DataFrame:
    """Train the ``pos`` model, and return its ``predicted`` tag for each held-out token."""
    return _train_tagger(
        taggers.labelled_documents(tagged_sentences, label="pos_tags"),
        POS_TAGGER,
        output,
    )


def train_entity_tagger(tagged_sentences: DataFrame, output: str) -> DataFrame:
    """Train the ``ner`` model using gold POS tags, and return its predicted tag for each held-out token."""
    documents = taggers.labelled_documents(
        tagged_sentences, label="entity_tags", pos="pos_tags"
    )
    return _train_tagger(documents, NER_TAGGER, output)


def train_entity_network(
    tagged_sentences: DataFrame, word_vectors: DataFrame, output: str
) -> DataFrame:
    """Train and save ``entity_network``, and return its metrics on held-out mentions for each entity type."""
    train_df, test_df = _train_test_split(
        taggers.labelled_documents(tagged_sentences, label="entity_tags")
    )
    network = fit_network(train_df, word_vectors)
    network.save(f"{output}/entity_network")
    return taggers.score_mentions(
        with_mentions(network.with_tags(test_df), "ner", "network"), ["network"]
    )


def _train_tagger(documents: DataFrame, tagger: Tagger, output: str) -> DataFrame:
    train_df, test_df = _train_test_split(documents)
    weights = write_result(
        taggers.fit_tagger(train_df, tagger), table_path(output, "tag_weights")
    )
    if weights.isEmpty() and test_df.isEmpty():
        predictions = test_df.withColumn(
            "predicted", F.lit(None).cast("array<array<string>>")
        )
    else:
        predictions = with_tags(test_df, [tagger._replace(layer="predicted")], weights)
    return token_table(predictions, "label", "predicted").drop("sent_idx")


def _train_test_split(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into training and test sets, holding out every fifth ``doc_id``."""
    is_held_out = F.col("doc_id") % HOLDOUT_INTERVAL == 0
    return documents.filter(~is_held_out), documents.filter(is_held_out)
