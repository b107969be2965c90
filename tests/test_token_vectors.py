"""Tests for token vector storage size and streaming lookups. All words and vectors are synthetic test data."""

import random

import pytest

from nearsay.operators.text.vectors import embed_tokens
from nearsay.plans.text import token_vectors
from nearsay.settings import BROADCAST_BYTES
from nearsay.sources.folders import Folder
from nearsay.sources.sinks import write_result
from nearsay.sources.tables import SCHEMAS, table_path
from tests.helpers import create_df, collect_rows

RNG = random.Random(5)
VECTORS = {
    f"w{index}": [RNG.randrange(-1024, 1024) / 1024 for _ in range(100)]
    for index in range(800)
}


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_repeated_vectors_compress_on_disk(
    spark, tmp_path, output, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    words = list(VECTORS) * 100
    reviews = create_df(spark, "review_id bigint, text string", [(1, ". ".join(words))])
    reviews.write.parquet(table_path(tmp_path, "book_reviews"))
    create_df(spark, SCHEMAS["word_vectors"], VECTORS.items()).write.parquet(
        table_path(tmp_path, "word_vectors")
    )

    stored = write_result(token_vectors(spark, str(tmp_path)), output).filter("known")
    assert collect_rows(stored.select("sent_idx", "token")) == list(enumerate(words))
    assert collect_rows(stored.select("token", "vector").distinct()) == sorted(
        VECTORS.items()
    )
    assert Folder(spark, output).size() < 50 * len(words)


def test_embed_tokens_supports_streaming_input(spark, tmp_path, output):
    create_df(spark, "token string", [("W1",), ("other",)]).write.parquet(
        path := str(tmp_path / "tokens")
    )
    tokens = spark.readStream.schema("token string").parquet(path)
    writer = embed_tokens(
        tokens, create_df(spark, SCHEMAS["word_vectors"], VECTORS.items())
    ).writeStream
    writer.trigger(availableNow=True).start(
        output, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_rows(spark.read.parquet(output)) == [
        ("W1", True, VECTORS["w1"]),
        ("other", False, [0.0] * 100),
    ]
