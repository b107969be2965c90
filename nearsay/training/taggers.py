"""Train and evaluate taggers on hand-tagged sentences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.numbers import to_fixed_point
from nearsay.operators.joins import lookup_join
from nearsay.operators.text.entities import mention_table, with_mentions
from nearsay.operators.text.features import Tagger, extract_features, previous_label
from nearsay.operators.text.scoring import START
from nearsay.operators.text.segments import SENTENCE_KEY, explode_sentences
from nearsay.operators.text.tagging import with_tags
from nearsay.scratch import materialize
from nearsay.settings import SHUFFLE_PARTITIONS

# Vector components violate the Naive Bayes independence assumption, so each is down-weighted by this factor.
_VECTOR_DISCOUNT = 0.1

_F1_EXPR = "2 * n_correct / (n_gold + n_predicted) AS f1"


def labelled_documents(tagged_sentences: DataFrame, **layers: str) -> DataFrame:
    """Convert each valid sentence to a document with ``tokens`` and the given layers, e.g. ``label="pos_tags"``.

    A sentence is valid if its token and tag arrays have the same non-zero length and no missing values.
    """
    is_valid = (F.size("tokens") > 0) & F.forall("tokens", lambda token: token != "")
    for tag_column in layers.values():
        is_valid &= (F.size(tag_column) == F.size("tokens")) & F.forall(
            tag_column, F.isnotnull
        )
    layer_columns = [
        F.array(source).alias(layer)
        for layer, source in {"tokens": "tokens", **layers}.items()
    ]
    return tagged_sentences.filter(is_valid).select(
        F.col("sentence_id").alias("doc_id"), *layer_columns
    )


def deduplicate_examples(examples: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns``, then repartition to prevent coalescing, as the rows are small but compute-heavy."""
    return examples.dropDuplicates(list(columns)).repartition(
        SHUFFLE_PARTITIONS.of(examples), F.xxhash64(*columns)
    )


def fit_tagger(
    documents: DataFrame,
    tagger: Tagger,
    word_vectors: DataFrame | None = None,
    smoothing: float = 0.3,
) -> DataFrame:
    """Fit Naive Bayes weights for the ``label`` layer in one counting pass and return a tag weight table.

    Each feature's tag distribution is smoothed towards the prior. Up to a per-feature constant, its log
    ratio to the prior is zero for every unseen (feature, tag) pair, which keeps the table sparse.
    Given ``word_vectors``, an entity tagger also uses their signs as features to generalize to unseen words.
    """
    layers = ["tokens", "label", *(["pos"] if tagger.uses_pos else [])]
    # Deduplicate so that a frequently repeated sentence does not skew the tag priors.
    sentences = deduplicate_examples(
        explode_sentences(documents, *layers).select(*layers), *layers
    )
    by_feature_tag = extract_features(sentences, tagger).groupBy(
        "feature", F.expr("label[tok_idx] AS tag")
    )
    counts = materialize(by_feature_tag.count())

    tag_counts = counts.filter("feature = 'bias'")
    priors = tag_counts.select(
        "tag", (F.col("count") / tag_counts.agg(F.sum("count")).scalar()).alias("prior")
    )
    log_lift = F.log1p(F.col("count") / (smoothing * F.col("prior")))
    weight = to_fixed_point(
        F.when(F.col("feature") == "bias", F.log("prior")).otherwise(log_lift)
    )
    weights = lookup_join(counts, priors, ["tag"]).select(
        "feature", "tag", weight.alias("weight")
    )
    if tagger.sequence and word_vectors is not None:
        weights = weights.union(_fit_sign_weights(counts, word_vectors))
    return weights.select(F.lit(tagger.model).alias("model"), "*")


def _fit_sign_weights(counts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Compute the discounted log odds ratio of each component being positive in a tag's distinct words vs. overall."""
    words = counts.filter("startswith(feature, 'word=')").selectExpr(
        "substr(feature, 6) AS word", "tag"
    )
    sign_counts = (
        lookup_join(words, word_vectors, ["word"])
        .selectExpr("tag", "posexplode(vector) AS (component, value)")
        .groupBy("component", "tag")
        .agg(
            F.expr("count_if(value > 0) AS above"),
            F.expr("count_if(value <= 0) AS below"),
        )
    )
    overall_odds = "(sum(above) OVER (PARTITION BY component) + 1) / (sum(below) OVER (PARTITION BY component) + 1)"
    log_ratio = F.expr(f"ln((above + 1) / (below + 1)) - ln({overall_odds})")
    return sign_counts.select(
        F.expr("concat('vec=', component)"),
        "tag",
        to_fixed_point(_VECTOR_DISCOUNT * log_ratio),
    )


def fit_transitions(documents: DataFrame) -> DataFrame:
    """Compute the count ``n`` and add-one smoothed log probability of each tag transition in the ``label`` layer."""
    tags = explode_sentences(documents, "label").select(
        "label", F.posexplode("label").alias("tok_idx", "tag")
    )
    observed = materialize(
        tags.groupBy(previous_label().alias("prev_tag"), "tag").agg(
            F.expr("count(*) AS n")
        )
    )
    all_transitions = (
        observed.agg(F.collect_set("tag").alias("tags"))
        .select("tags", F.explode(F.array_append("tags", START)).alias("prev_tag"))
        .selectExpr("prev_tag", "explode(tags) AS tag", "0L AS n")
    )
    counts = (
        observed.unionByName(all_transitions)
        .groupBy("prev_tag", "tag")
        .agg(F.expr("sum(n) AS n"))
    )
    return counts.selectExpr(
        "*", "ln((n + 1) / sum(n + 1) OVER (PARTITION BY prev_tag)) AS weight"
    )


def evaluate_tags(
    documents: DataFrame, tagger: Tagger, tag_weights: DataFrame
) -> DataFrame:
    """Compute gold, predicted and correct token counts and ``f1`` per ``tag``, using ``label`` as ground truth."""
    tagged = with_tags(documents, [tagger._replace(layer="predicted")], tag_weights)
    tokens = tagged.selectExpr(
        "inline(arrays_zip(flatten(label), flatten(predicted))) AS (gold, predicted)"
    )
    confusion_matrix = (
        tokens.groupBy("gold", "predicted")
        .count()
        .withColumn("agree", F.expr("gold = predicted"))
    )
    return (
        confusion_matrix.unpivot(
            ["count", "agree"], ["gold", "predicted"], "side", "tag"
        )
        .groupBy("tag")
        .agg(
            F.expr("sum(if(side = 'gold', count, 0)) AS n_gold"),
            F.expr("sum(if(side = 'predicted', count, 0)) AS n_predicted"),
            F.expr("sum(if(side = 'gold' AND agree, count, 0)) AS n_correct"),
        )
        .selectExpr("*", _F1_EXPR)
    )


def evaluate_taggers(
    documents: DataFrame,
    taggers: Sequence[Tagger],
    tag_weights: DataFrame,
    word_vectors: DataFrame | None = None,
) -> DataFrame:
    """Compute gold, predicted and correct mention counts and ``f1`` per ``model`` and entity type.

    Gold mentions come from the ``label`` layer.
    """
    chunkers = [tagger._replace(layer=tagger.model, chunked=True) for tagger in taggers]
    return score_mentions(
        with_tags(documents, chunkers, tag_weights, word_vectors),
        [t.model for t in taggers],
    )


def score_mentions(documents: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate_taggers` metrics for documents that already have a mention layer per model."""
    tagged = with_mentions(documents, "label", "gold")
    sources = ["gold", *models]
    mentions = (
        mention_table(
            tagged.unpivot("doc_id", sources, "source", "mentions"), keep=("source",)
        )
        .groupBy(*SENTENCE_KEY, "begin_idx", "end_idx", "label")
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in sources)
        )
    )
    return (
        mentions.unpivot(["label", "gold"], models, "model", "predicted")
        .filter("gold OR predicted")
        .groupBy("model", "label")
        .agg(
            F.expr("count_if(gold) AS n_gold"),
            F.expr("count_if(predicted) AS n_predicted"),
            F.expr("count_if(gold AND predicted) AS n_correct"),
        )
        .selectExpr("*", _F1_EXPR)
    )
