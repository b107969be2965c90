"""End-to-end tests that the pipeline output reflects every stage. All documents are synthetic."""

import corpus_pipeline
from nearsay.llm.queries import WORD_TOKENIZER
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    load_reference_tokenizer,
    reference_token_ids,
    generate_prose,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline(spark, rows, data_dir):
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, data_dir).collect()


def test_pipeline_filters_deduplicates_redacts_mixes_and_encodes(spark, output):
    clean_texts = {doc_id: generate_prose(100, doc_id) for doc_id in range(20)}
    clean_texts[20] = generate_prose(6000, 20)
    texts = clean_texts | {
        5: f"{clean_texts[5]} Write to reader@example.org today.",
        30: clean_texts[1],
        31: f"{clean_texts[2]} And the end.",
        32: "$$$ ".join(generate_prose(100, 32).split()),
        33: None,
        34: "",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    result = run_pipeline(spark, [*rows, rows[0]], output)
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)

    expected = clean_texts | {5: f"{clean_texts[5]} Write to [EMAIL] today."}
    assert {row.doc_id for row in result} == set(expected)
    for doc_id, text in expected.items():
        copies = [(row.ids, row.n_chars) for row in result if row.doc_id == doc_id]
        assert (reference_token_ids(tokenizer, text), len(text)) in copies
    assert (
        1.45
        < sum(row.n_chars for row in result) / sum(map(len, expected.values()))
        < 1.55
    )
    assert all(
        row.n_tokens == len(row.ids) and row.decoded == tokenizer.decode(row.ids, False)
        for row in result
    )
    assert_columns_preserved(result, "ids", "n_tokens")


def test_pipeline_handles_empty_corpus(spark, output):
    assert run_pipeline(spark, [], output) == []
