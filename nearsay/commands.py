"""CLI commands. Each public function is a subcommand, and its parameters are the options.

``output`` is always the output directory, and ``models`` a directory of model tables. A stream
stops after processing the available data, unless ``follow`` sets a trigger interval such as "1 minute".
"""

from pyspark.sql import DataFrame, SparkSession

from nearsay.functions.geometry import CONTACT_RADIUS
from nearsay.jobs import deliveries as delivery_jobs
from nearsay.jobs import models as model_jobs
from nearsay.jobs import people as people_jobs
from nearsay.jobs import reviews as review_jobs
from nearsay.jobs import text as text_jobs
from nearsay.jobs.deliveries import read_delivery
from nearsay.jobs.wide_join import join_all_columns
from nearsay.operators.reviews import HIGH_SCORE
from nearsay.operators.text import annotate as annotation
from nearsay.operators.text.features import MENTION_TAGGER, POS_TAGGER, Tagger
from nearsay.operators.text.network import EntityNetwork
from nearsay.operators.text.segments import to_documents, with_tokens
from nearsay.operators.text.tagging import replace_taggers
from nearsay.operators.text.vectors import DIMENSIONS
from nearsay.plans.catalog import named_queries
from nearsay.plans.inputs import read_models
from nearsay.sources import csv_files
from nearsay.sources.csv_files import BOOKS_LAYOUT, REVIEWS_LAYOUT
from nearsay.sources.people_files import read_lines
from nearsay.sources.sinks import preview, write_result
from nearsay.sources.tables import (
    has_table,
    read_file_stream,
    read_parquet,
    read_table,
    repartition_if_small,
    table_path,
)
from nearsay.streaming import proximity as proximity_streams
from nearsay.streaming import reviews as review_streams
from nearsay.streaming.live import LiveTable
from nearsay.training.sentiment import (
    CHI2_CRITICAL_VALUE,
    examples_from_scores,
    examples_from_sentences,
)


def pairs(
    spark,
    people: str,
    connected: str,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
):
    """List every person near a connected person, from the people and connected files."""
    people_jobs.list_pairs(
        read_lines(spark, people), read_lines(spark, connected), output, radius, strict
    )


def near(
    spark,
    people: str,
    connected: str,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
):
    """List distinct people near a connected person other than themselves, from the people and connected files."""
    people_jobs.list_near_connected(
        read_lines(spark, people), read_lines(spark, connected), output, radius, strict
    )


def handshake_counts(
    spark,
    handshake: str,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
):
    """Count the people near each connected person, from the flagged file."""
    people_jobs.count_handshakes(read_lines(spark, handshake), output, radius, strict)


def draw_people_files(spark, people: str, output: str, one_in: int = 10, seed: int = 0):
    """Flag a random sample of a people table as connected, and write the people, connected and handshake files."""
    people_jobs.generate_people_files(
        read_parquet(spark, people, "people"), output, one_in, seed
    )


def flag_connected(spark, people: str, connected: str, output: str):
    """Combine a people table and a table of connected people into one flagged table."""
    people_jobs.flag_connected(
        *(read_parquet(spark, path, "people") for path in (people, connected)), output
    )


def load_people(spark, people: str, connected: str, handshake: str, output: str):
    """Load the three people files into typed tables, and quarantine malformed lines."""
    people_jobs.load_people_files(
        *(read_lines(spark, path) for path in (people, connected, handshake)), output
    )


def check_people(spark, people: str, connected: str, handshake: str, output: str):
    """List the ids that are inconsistent across the three people files."""
    people_jobs.check_people_files(
        *(read_lines(spark, path) for path in (people, connected, handshake)), output
    )


def review_statistics(
    spark,
    reviews: str,
    books: str,
    output: str,
    min_score: float = HIGH_SCORE,
    strict: bool = False,
):
    """Summarise review and book CSV files by score, by user, and by user and category."""
    review_jobs.summarise_reviews(
        *_read_deliveries(spark, reviews, books, output, strict),
        output,
        min_score,
        strict,
    )


def load_reviews(
    spark, reviews: str, output: str, multiline: bool = False, strict: bool = False
):
    """Load review CSV files into a typed table, or into a table of string columns in multiline mode."""
    load = (
        delivery_jobs.load_multiline_reviews
        if multiline
        else delivery_jobs.load_reviews
    )
    load(
        read_delivery(spark, reviews, REVIEWS_LAYOUT, output, strict),
        output,
        strict=strict,
    )


def validate_csv(spark, reviews: str, books: str, output: str):
    """Validate the header and every line of each review and book CSV file."""
    delivery_jobs.validate_files(
        *_read_deliveries(spark, reviews, books, output), output
    )


def infer_types(spark, reviews: str, books: str, output: str):
    """Infer the column types of the review and book CSV files."""
    delivery_jobs.infer_column_types(
        *_read_deliveries(spark, reviews, books, output), output
    )


def join_csv(
    spark,
    reviews: str,
    books: str,
    output: str,
    min_score: float = HIGH_SCORE,
    strict: bool = False,
):
    """Join high-scoring reviews with their books, keeping every CSV column with its inferred type."""
    lines = (csv_files.read_numbered_lines(spark, path) for path in (reviews, books))
    join_all_columns(*lines, output, min_score, strict)


def convert_csv(
    spark, files: str, output: str, schema: str | None = None, multiline: bool = False
):
    """Convert CSV files with headers to Parquet using Spark's permissive reader, inferring the schema if omitted."""
    write_result(csv_files.read_table_csv(spark, files, schema, multiline), output)


def merge_books(spark, books: str, output: str, initial: str | None = None):
    """Upsert book CSV files by title into a stored table, optionally initialised from another table."""
    initial_books = read_parquet(spark, initial, "book_details") if initial else None
    delivery_jobs.merge_books(
        read_delivery(spark, books, BOOKS_LAYOUT, output), output, initial_books
    )


def export_reviews(spark, reviews: str, output: str, min_score: float = HIGH_SCORE):
    """Export the high-scoring reviews of a review table as CSV files."""
    review_jobs.export_reviews(
        read_parquet(spark, reviews, "book_reviews"), output, min_score
    )


def merge_user_stats(spark, reviews: str, output: str, delivery: str | None = None):
    """Merge a table of new reviews into the stored per-user statistics. The delivery name defaults to its path."""
    report = review_jobs.merge_user_stats(
        read_parquet(spark, reviews, "book_reviews"), output, delivery or reviews
    )
    preview({"user": report})


def review_text(
    spark,
    reviews: str,
    models: str,
    output: str,
    cap: int | None = None,
    multiline: bool = False,
):
    """Annotate review texts, and report the sentiment distribution and the top entities and POS tags."""
    text_jobs.report_on_texts(
        _read_documents(spark, reviews, output, multiline),
        _load_models(spark, models),
        output,
        cap,
    )


def cleaned_review_text(
    spark, reviews: str, models: str, output: str, multiline: bool = False
):
    """Spell-correct and normalise review texts, and report sentiment patterns, entity tags and POS tags."""
    documents = _read_documents(spark, reviews, output, multiline)
    dictionary = read_table(spark, models, "spelling_words")
    text_jobs.report_on_cleaned_texts(
        documents, _load_models(spark, models), dictionary, output
    )


def annotate(spark, reviews: str, models: str, output: str, multiline: bool = False):
    """Store the sentiment, sentences, tokens, tags and entity mentions of every review."""
    text_jobs.store_annotations(
        _read_documents(spark, reviews, output, multiline),
        _load_models(spark, models),
        output,
    )


def report_annotations(spark, annotated: str, output: str):
    """Write the full sentiment, entity and POS tag reports from the output of the annotate command."""
    text_jobs.report_on_annotations(spark.read.parquet(annotated), output)


def count_entities(
    spark, reviews: str, models: str, output: str, multiline: bool = False
):
    """Count the mentions of each named entity by review sentiment."""
    text_jobs.count_entities(
        _annotate_documents(spark, reviews, models, output, multiline, MENTION_TAGGER),
        output,
    )


def count_word_classes(
    spark, reviews: str, models: str, output: str, multiline: bool = False
):
    """Count tokens by POS tag in positive and in negative reviews."""
    text_jobs.count_word_classes(
        _annotate_documents(spark, reviews, models, output, multiline, POS_TAGGER),
        output,
    )


def count_entity_tags(
    spark, reviews: str, models: str, output: str, multiline: bool = False
):
    """Count tokens and reviews per entity tag."""
    tables = _read_tag_weights(spark, models), read_table(spark, models, "word_vectors")
    text_jobs.count_entity_tags(
        _read_documents(spark, reviews, output, multiline), *tables, output
    )


def load_vectors(spark, files: str, output: str, dimensions: int = DIMENSIONS):
    """Load word vectors from text files into a model table."""
    model_jobs.load_word_vectors(spark, files, output, dimensions)


def fit_models(
    spark, reviews: str, sentences: str, output: str, multiline: bool = False
):
    """Fit a spelling dictionary and sentiment weights on reviews, and the taggers on hand-labelled sentences.

    The entity taggers use any word vectors that load-vectors has written to the output directory.
    """
    documents = _read_documents(spark, reviews, output, multiline)
    model_jobs.fit_spelling_dictionary(documents, output)
    model_jobs.fit_sentiment_weights(examples_from_scores(documents), output)
    tagged_sentences = read_parquet(spark, sentences, "tagged_sentences")
    has_vectors = has_table(spark, output, "word_vectors")
    model_jobs.fit_taggers(
        tagged_sentences,
        output,
        read_table(spark, output, "word_vectors") if has_vectors else None,
    )
    model_jobs.fit_entity_transitions(tagged_sentences, output)


def fit_entity_weights(spark, sentences: str, models: str, output: str):
    """Retrain both entity taggers. When written to a model directory, they override the pretrained ones."""
    tables = (
        read_table(spark, models, name) for name in ("tag_weights", "word_vectors")
    )
    model_jobs.fit_entity_weights(
        read_parquet(spark, sentences, "tagged_sentences"), *tables, output
    )


def train_sentiment(
    spark,
    examples: str,
    output: str,
    sentences: bool = False,
    multiline: bool = False,
    min_chi2: float = CHI2_CRITICAL_VALUE,
):
    """Train a classifier on star-rated reviews or hand-labelled sentences, holding out every fifth for prediction."""
    if sentences:
        labelled = examples_from_sentences(
            read_parquet(spark, examples, "tagged_sentences")
        )
    else:
        labelled = examples_from_scores(
            _read_documents(spark, examples, output, multiline)
        )
    write_result(
        model_jobs.train_sentiment(labelled, output, min_chi2), f"{output}/held_out"
    )


def train_tagger(spark, sentences: str, output: str, entities: bool = False):
    """Train a POS or entity tagger on hand-labelled sentences, holding out every fifth for prediction."""
    train = model_jobs.train_entity_tagger if entities else model_jobs.train_pos_tagger
    write_result(
        train(read_parquet(spark, sentences, "tagged_sentences"), output),
        f"{output}/held_out",
    )


def fit_network(spark, sentences: str, models: str, output: str):
    """Train a neural entity tagger on hand-labelled sentences, using the word vectors in a model directory."""
    inputs = read_parquet(spark, sentences, "tagged_sentences"), read_table(
        spark, models, "word_vectors"
    )
    model_jobs.fit_entity_network(*inputs, output)


def tag_with_network(
    spark, reviews: str, network: str, output: str, multiline: bool = False
):
    """Predict an entity tag for every review token with a saved neural network."""
    documents = with_tokens(_read_documents(spark, reviews, output, multiline))
    write_result(EntityNetwork.load(spark, network).tag(documents), f"{output}/tokens")


def stream_alerts(
    spark, people: str, connected: str, output: str, follow: str | None = None
):
    """Emit one alert per incoming person who is near someone in a static table of connected people."""
    inputs = read_file_stream(spark, people, "people"), read_parquet(
        spark, connected, "connected_people"
    )
    _run_stream(proximity_streams.alert_near_connected(*inputs, output), follow)


def stream_neighbor_counts(
    spark, people: str, connected: str, output: str, follow: str | None = None
):
    """Update each connected person's neighbour count from the people and connected streams."""
    inputs = read_file_stream(spark, people, "people"), read_file_stream(
        spark, connected, "connected_people"
    )
    _run_stream(proximity_streams.track_neighbor_counts(*inputs, output), follow)


def stream_score_stats(spark, reviews: str, output: str, follow: str | None = None):
    """Update the statistics per score as reviews arrive."""
    _run_stream(
        review_streams.track_score_stats(
            read_file_stream(spark, reviews, "book_reviews"), output
        ),
        follow,
    )


def stream_user_category_stats(
    spark, reviews: str, books: str, output: str, follow: str | None = None
):
    """Update the statistics per user and category as reviews arrive."""
    inputs = read_file_stream(spark, reviews, "book_reviews"), read_parquet(
        spark, books, "book_details"
    )
    _run_stream(review_streams.track_user_category_stats(*inputs, output), follow)


def stream_monthly_sentiment(
    spark, reviews: str, models: str, output: str, follow: str | None = None
):
    """Count incoming reviews by sentiment and event-time month."""
    inputs = read_file_stream(spark, reviews, "book_reviews"), read_table(
        spark, models, "sentiment_weights"
    )
    _run_stream(review_streams.track_monthly_sentiment(*inputs, output), follow)


def stream_annotate(
    spark, reviews: str, models: str, output: str, follow: str | None = None
):
    """Annotate each review once, as it arrives."""
    inputs = read_file_stream(spark, reviews, "book_reviews"), _load_models(
        spark, models
    )
    _run_stream(review_streams.annotate_review_stream(*inputs, output), follow)


def query(
    spark, name: str, data: str, output: str | None = None, file_format: str = "parquet"
):
    """Run a named query on a directory of tables, print a preview, and optionally write the full result."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    result = queries[name](spark, data)
    preview({name: write_result(result, output, file_format) if output else result})


def _read_deliveries(
    spark: SparkSession, reviews: str, books: str, output: str, strict: bool = False
) -> list[DataFrame]:
    return [
        read_delivery(spark, reviews, REVIEWS_LAYOUT, output, strict),
        read_delivery(spark, books, BOOKS_LAYOUT, output, strict),
    ]


def _read_documents(
    spark: SparkSession, path: str, output: str, multiline: bool
) -> DataFrame:
    """Read reviews as documents, from Parquet if the path ends in ``.parquet`` and otherwise from CSV with headers."""
    if path.rstrip("/").endswith(".parquet"):
        reviews = read_parquet(spark, path, "book_reviews")
    else:
        records = delivery_jobs.quarantine_malformed_records(
            read_delivery(spark, path, REVIEWS_LAYOUT, output),
            output,
            REVIEWS_LAYOUT,
            multiline,
        )
        reviews = csv_files.parse_reviews(records).withColumnRenamed(
            "line_id", "review_id"
        )
    return repartition_if_small(
        to_documents(reviews, "review_id", keep=("score",)), path, "doc_id"
    )


def _read_tag_weights(spark: SparkSession, models: str) -> DataFrame:
    """The taggers of a folder of models. Any that fit-entity-weights has put there replace the pretrained ones."""
    pretrained = read_table(spark, models, "tag_weights")
    if not has_table(spark, models, "entity_weights"):
        return pretrained
    return replace_taggers(
        pretrained,
        read_parquet(spark, table_path(models, "entity_weights"), "tag_weights"),
    )


def _load_models(spark: SparkSession, models: str) -> annotation.Models:
    return read_models(spark, models)._replace(
        tag_weights=_read_tag_weights(spark, models)
    )


def _annotate_documents(
    spark: SparkSession,
    path: str,
    models: str,
    output: str,
    multiline: bool,
    tagger: Tagger,
) -> DataFrame:
    return annotation.annotate(
        _read_documents(spark, path, output, multiline),
        _load_models(spark, models),
        [tagger],
    )


def _run_stream(table: LiveTable, follow: str | None) -> None:
    if follow:
        table.follow(follow).awaitTermination()
    else:
        preview({table.output: table.catch_up()})
