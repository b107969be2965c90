"""Jobs that annotate review texts and report on them. ``documents`` have a unique ``doc_id`` and a ``text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.frames import repartition_across_cores
from nearsay.operators.ranking import cap_rows
from nearsay.operators.text import reports
from nearsay.operators.text.annotate import Models, annotate, annotate_sentences, finish
from nearsay.operators.text.features import NER_TAGGER_WITHOUT_POS
from nearsay.operators.text.reports import order_by_count_desc
from nearsay.operators.text.segments import with_tokens
from nearsay.operators.text.tagging import with_tags
from nearsay.scratch import materialize
from nearsay.sources.sinks import preview, publish_reports, write_result


def report_on_texts(
    documents: DataFrame,
    models: Models,
    output: str,
    max_documents: int | None = None,
    top_n: int = 20,
) -> dict[str, DataFrame]:
    """Write and print the sentiment distribution and the ``top_n`` entities and POS tags per polarity.

    Texts are annotated once for all five reports. ``max_documents`` limits a trial run to the first documents.
    """
    if max_documents is not None:
        documents = repartition_across_cores(
            cap_rows(documents, max_documents, "doc_id"), "doc_id"
        )
    array_columns = {
        "sentiment": F.array(F.array_join("sentiment_result", ";")),
        "entities": reports.reportable_entities(),
        "pos": F.col("pos_result"),
    }
    counts = materialize(
        reports.item_counts(annotate(documents, models), array_columns)
    )
    entities = counts.filter("list = 'entities' AND pos_count + neg_count > 0")
    polarity_counts = {
        "entities_positive": entities.selectExpr(
            "item", "pos_count AS n", "neg_count AS n_opposite"
        ),
        "entities_negative": entities.selectExpr(
            "item", "neg_count AS n", "pos_count AS n_opposite"
        ),
        **_pos_counts_by_polarity(counts),
    }
    tables = {
        name: order_by_count_desc(table, "n").limit(top_n)
        for name, table in polarity_counts.items()
    }
    return publish_reports(
        {"sentiment": _select_item_counts(counts, "sentiment"), **tables}, output
    )


def report_on_cleaned_texts(
    documents: DataFrame, models: Models, spelling_words: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Spell-correct and normalise the texts, annotate them by sentence, and write and print four full reports.

    A document's sentiment is the concatenation of its sentence labels, such as ``positive;negative``,
    so only single-sentence documents have a polarity.
    """
    annotated = annotate_sentences(documents, models, spelling_words)
    labelled = annotated.withColumn(
        "sentiment_result", F.array_join("sentiment_result", ";")
    )
    array_columns = {
        "sentiment": F.array("sentiment_result"),
        "entity_tags": F.col("ner_result"),
        "pos": F.col("pos_result"),
    }
    counts = materialize(reports.item_counts(labelled, array_columns))
    tables = {
        name: _select_item_counts(counts, name) for name in ("sentiment", "entity_tags")
    } | _pos_counts_by_polarity(counts)
    return publish_reports(
        {name: order_by_count_desc(table, "n") for name, table in tables.items()},
        output,
        "n",
    )


def store_annotations(documents: DataFrame, models: Models, output: str) -> DataFrame:
    """Annotate every document once and write the results to ``annotated`` for reuse across reports.

    The table also includes the ``sentences``, ``tokens`` and ``mentions`` columns. With column
    pruning, these add no cost to queries that do not select them.
    """
    annotated = annotate(documents, models).withColumn(
        "n_sentences", F.size("sentences")
    )
    return write_result(annotated.drop("text", "pos"), f"{output}/annotated")


def report_on_annotations(
    annotated: DataFrame, output: str, top_n: int = 20
) -> dict[str, DataFrame]:
    """Write the full ``sentiment``, ``entities``, ``comparison`` and ``pos`` reports from stored annotations.

    Reads the three result arrays in a single pass, without loading texts or models. Prints the sentiment counts
    and the ``top_n`` entities and POS tags per polarity.
    """
    array_columns = {
        "documents": F.lit([""]),
        "entities": reports.reportable_entities(),
        "pos": F.col("pos_result"),
    }
    counts = materialize(reports.counts_by_sentiment(annotated, array_columns))
    documents, entities, tags = (
        counts.filter(F.col("list") == name).drop("list") for name in array_columns
    )
    tables = {
        "sentiment": documents.drop("item"),
        "entities": entities,
        "comparison": reports.pivot_polarity_counts(entities),
        "pos": tags.filter(F.col("sentiment").isin(*reports.POLARITY_COUNT_COLUMNS)),
    }
    stored = {
        name: write_result(table, f"{output}/{name}") for name, table in tables.items()
    }
    rankings = {
        f"{name}_{label}": order_by_count_desc(
            stored[name].filter(F.col("sentiment") == label).drop("sentiment"), "n"
        )
        for name in ("entities", "pos")
        for label in reports.POLARITY_COUNT_COLUMNS
    }
    preview({"sentiment": order_by_count_desc(stored["sentiment"], "n")})
    preview(rankings, top_n)
    return stored


def count_entities(annotated: DataFrame, output: str) -> DataFrame:
    """Write mention counts per entity and ``sentiment`` to ``entities``, most frequent first."""
    labelled = annotated.withColumn("sentiment_result", F.get("sentiment_result", 0))
    report = reports.entity_sentiment_frequency(labelled).withColumnRenamed(
        "sentiment_result", "sentiment"
    )
    return write_result(order_by_count_desc(report, "n_mentions"), f"{output}/entities")


def count_word_classes(annotated: DataFrame, output: str) -> DataFrame:
    """Write token counts per POS tag to ``word_classes``, partitioned by polarity, most frequent first."""
    report = reports.pos_frequency(annotated).orderBy(
        "sentiment", F.desc("n_tokens"), "pos"
    )
    return write_result(report, f"{output}/word_classes", partition_by=["sentiment"])


def count_entity_tags(
    documents: DataFrame, tag_weights: DataFrame, word_vectors: DataFrame, output: str
) -> DataFrame:
    """Write token and document counts per NER tag to ``entity_tags``, most frequent first."""
    tagged = with_tags(
        with_tokens(documents), [NER_TAGGER_WITHOUT_POS], tag_weights, word_vectors
    )
    report = reports.entity_tag_frequency(finish(tagged))
    return write_result(
        order_by_count_desc(report, "n_tokens"), f"{output}/entity_tags"
    )


def _select_item_counts(
    counts: DataFrame, list_name: str, count_col: str = "n"
) -> DataFrame:
    """Return the items of ``list_name`` with a positive count, aliasing ``count_col`` as ``n``."""
    return (
        counts.filter(F.col("list") == list_name)
        .selectExpr("item", f"{count_col} AS n")
        .filter("n > 0")
    )


def _pos_counts_by_polarity(counts: DataFrame) -> dict[str, DataFrame]:
    return {
        f"pos_{label}": _select_item_counts(counts, "pos", count_col)
        for label, count_col in reports.POLARITY_COUNT_COLUMNS.items()
    }
