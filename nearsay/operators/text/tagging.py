"""Part-of-speech and entity tagging using a table of ``model``, ``feature``, ``tag`` and ``weight``.

A token's score for a tag is the sum of its feature weights. Models are broadcast if small enough,
which avoids shuffling the documents. Otherwise the documents are hashed into buckets of limited
size, and each bucket is joined with only the weights that its words need.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearsay.operators.frames import union_by_name
from nearsay.operators.joins import collect_if_small, lookup_join
from nearsay.operators.text.entities import MENTION_TYPE
from nearsay.operators.text.features import POS_TAGGER, Tagger, lookup_key, lookup_keys
from nearsay.operators.text.scoring import build_dense_models, tag_layers
from nearsay.scratch import materialize, store
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK


def with_tags(
    documents: DataFrame,
    taggers: Sequence[Tagger],
    tag_weights: DataFrame,
    word_vectors: DataFrame | None = None,
) -> DataFrame:
    """Tag the ``tokens`` layer and add each tagger's output layer. Ties go to the tag that sorts first.

    A tagger that uses part-of-speech tags reads them from the documents' ``pos`` layer if present,
    and otherwise predicts them with the ``pos`` model.
    """
    documents = documents.drop(*(tagger.layer for tagger in taggers))
    needs_pos = any(tagger.uses_pos for tagger in taggers)
    has_pos = "pos" in documents.columns
    input_cols = ["tokens", "pos"] if needs_pos and has_pos else ["tokens"]
    # Pass plain dicts to tasks, since executors may not have this package installed to import the class.
    output_specs = [tagger._asdict() for tagger in taggers]
    specs_by_model = {
        spec["model"]: spec
        for spec in (
            [POS_TAGGER._asdict(), *output_specs]
            if needs_pos and not has_pos
            else output_specs
        )
    }

    tables = [tag_weights.filter(F.col("model").isin(list(specs_by_model)))]
    if word_vectors is not None and any(tagger.sequence for tagger in taggers):
        tables.append(
            word_vectors.selectExpr(
                "word", "transform(vector, value -> value > 0) AS positive"
            )
        )
    models = _collect_models_if_small(specs_by_model, tables)
    if models is None:
        return _tag_by_cogroup(
            store(documents), input_cols, output_specs, specs_by_model, tables
        )
    return _tag_by_broadcast(documents, input_cols, output_specs, models)


def replace_taggers(tag_weights: DataFrame, replacements: DataFrame) -> DataFrame:
    """Upsert the models in ``replacements`` into the tag weights, replacing whole models by name."""
    unchanged_weights = tag_weights.join(
        replacements.select("model").distinct(), "model", "left_anti"
    )
    return materialize(unchanged_weights.unionByName(replacements))


def _collect_models_if_small(
    specs_by_model: dict, tables: list[DataFrame]
) -> list[dict] | None:
    """Return the dense models, or ``None`` if either the tables or the dense matrices exceed the broadcast limit."""
    collected = collect_if_small(*tables)
    if collected is None:
        return None
    weights, *signs = collected
    model_stats = (
        weights.group_by("model")
        .aggregate([("tag", "distinct"), ("feature", "count_distinct")])
        .to_pylist()
    )
    n_cells = sum(
        len(stats["tag_distinct"])
        * (stats["feature_count_distinct"] + sum(map(len, signs)))
        for stats in model_stats
    )
    if 4 * n_cells > BROADCAST_BYTES.of(tables[0]):
        return None
    return build_dense_models(
        _with_tag_sets(
            specs_by_model,
            {stats["model"]: stats["tag_distinct"] for stats in model_stats},
        ),
        *collected,
    )


def _tag_by_broadcast(
    documents: DataFrame,
    input_cols: list[str],
    output_specs: list[dict],
    models: list[dict],
) -> DataFrame:
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(_layer_schema(output_specs))
    def tag(*layers: pa.Array) -> pa.Array:
        return pa.record_batch(
            tag_layers(broadcast_models.value, output_specs, *layers)
        ).to_struct_array()

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a filter.
    tagged = documents.withColumn("_layers", tag.asNondeterministic()(*input_cols))
    return tagged.select(*documents.columns, "_layers.*")


def _tag_by_cogroup(
    documents: DataFrame,
    input_cols: list[str],
    output_specs: list[dict],
    specs_by_model: dict,
    tables: list[DataFrame],
) -> DataFrame:
    specs = _with_tag_sets(
        specs_by_model,
        dict(tables[0].groupBy("model").agg(F.collect_set("tag")).collect()),
    )
    (total_size,) = documents.selectExpr(
        "coalesce(sum(size(flatten(tokens)) + 1), 1)"
    ).first()
    n_buckets = math.ceil(total_size / ROWS_PER_TASK.of(documents))
    bucketed = documents.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {n_buckets}) AS _bundle"
    )

    tokens = bucketed.selectExpr(
        "_bundle", "explode(flatten(tokens)) AS token"
    ).distinct()
    required_keys = materialize(
        tokens.select(
            "_bundle", F.explode(lookup_keys(F.col("token"))).alias("key")
        ).distinct()
    )
    keyed_tables = [tables[0].withColumn("key", lookup_key(F.col("feature")))]
    keyed_tables += [signs.withColumn("key", F.col("word")) for signs in tables[1:]]
    bucket_weights = lookup_join(required_keys, union_by_name(keyed_tables), ["key"])
    table_columns = [table.columns for table in tables]

    def tag(bucket: pa.Table, weights: pa.Table) -> pa.Table:
        models = build_dense_models(
            specs, *(weights.select(columns).drop_null() for columns in table_columns)
        )
        layers = tag_layers(
            models,
            output_specs,
            *(bucket[name].combine_chunks() for name in input_cols),
        )
        return pa.table(dict(zip(bucket.column_names, bucket.columns)) | layers)

    cogrouped = bucketed.groupBy("_bundle").cogroup(bucket_weights.groupBy("_bundle"))
    return cogrouped.applyInArrow(
        tag, StructType([*bucketed.schema, *_layer_schema(output_specs)])
    ).drop("_bundle")


def _with_tag_sets(specs_by_model: dict, tag_sets: dict[str, list[str]]) -> list[dict]:
    """Add each model's sorted ``tags`` to its spec."""
    if missing := specs_by_model.keys() - tag_sets.keys():
        raise ValueError(f"the tag weights hold no model {min(missing)!r}")
    return [
        spec | {"tags": sorted(tag_sets[model])}
        for model, spec in specs_by_model.items()
    ]


def _layer_schema(output_specs: list[dict]) -> StructType:
    fields = (
        f"{spec['layer']} array<array<{MENTION_TYPE if spec['chunked'] else 'string'}>>"
        for spec in output_specs
    )
    return StructType.fromDDL(", ".join(fields))
