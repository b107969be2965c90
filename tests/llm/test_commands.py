"""Tests for chaining CLI commands through their output tables. All documents are synthetic."""

import subprocess
import sys

from pyspark import cloudpickle

from nearsay.cli import main
from nearsay.llm import (
    batches,
    bpe,
    commands,
    embeddings,
    extraction,
    pii,
    quality,
    shingles,
    token_shards,
)
from nearsay.llm.encoder import tokenizer_path
from nearsay.llm.queries import BYTE_TOKENIZER
from tests.helpers import create_df, collect_rows


def test_redacted_texts_are_encoded_decoded_and_searched(spark, tmp_path):
    def run_command(command, **options):
        main(
            [
                command,
                f"--output={tmp_path / command}",
                *(f"--{k}={v}" for k, v in options.items()),
            ],
            commands,
        )
        return str(tmp_path / command)

    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    input_path = str(tmp_path / "documents")
    create_df(
        spark,
        "doc_id bigint, text string",
        [(1, "Hello world"), (2, "Ask a@example.org")],
    ).write.parquet(input_path)
    redacted = run_command("redact", documents=input_path)
    decoded = run_command(
        "decode",
        encoded=run_command("encode", documents=redacted, tokenizer=tokenizer),
        tokenizer=tokenizer,
    )
    assert collect_rows(spark.read.parquet(decoded)) == [
        (1, "Hello world"),
        (2, "Ask [EMAIL]"),
    ]
    matches = run_command(
        "find-token",
        shards=run_command("write-shards", documents=redacted, tokenizer=tokenizer),
        **{"token-id": 0},
    )
    assert collect_rows(spark.read.parquet(matches))[0] == (2, 1, 2)


def test_task_code_unpickles_without_package_installed(tmp_path):
    callables = [
        batches.slices,
        bpe._merge_chunk_trees,
        embeddings._SimilaritySearch,
        extraction._align_pages,
        pii.spans_in,
        quality._compute_signals,
    ]
    pickled = cloudpickle.dumps(
        [*callables, shingles.CirculantMinHash, token_shards._build_shards]
    )
    load_script = "import pickle, sys; sys.modules['nearsay'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, cwd=tmp_path, check=True
    )
