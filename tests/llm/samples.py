"""Sample texts and tables shared across tests. All texts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearsay.llm.encoder import tokenizer_path
from nearsay.llm.words import WORD
from tests.helpers import create_df

# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = "row Leaves ids spans span words signals identity redacted n_tokens size first node host kept c0".split()
SPECIAL_CHAR_COLUMN_NAMES = ["a.b", "with space"]

# Characters and strings that trigger tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *"ab e'srtl.,!1 \n\t",
    "  ",
    "'ll",
    "é",
    "É",
    "e\u0301",
    "\u0323",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "×",
    "İ",
    "Σ",
    "ß",
    "漢",
    "\u1100\u1161",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
    " the",
    "tion",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=300
).map("".join)


def split_words(text):
    return re.findall(WORD, text or "")


def generate_prose(n_words, seed):
    """Generate sentences that mix synthetic words with real stop words."""
    rng = random.Random(seed)
    syllables = "an ble er ing ou re sh st th tion ve lo mi ka".split()
    stop_words = "the of and to in is".split()
    words = (
        (
            rng.choice(stop_words)
            if index % 3 == 1
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for index in range(n_words)
    )
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def edge_case_texts():
    rng = random.Random(1)
    return [
        None,
        "",
        " ",
        " \n\t\r\x0b\x0c ",
        "one",
        "one",
        generate_prose(400, 1),
        generate_prose(400, 1),
        "a" * 3000,
        " " * 1500 + "x",
        "".join(rng.choices("abcdefgh", k=2500)),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=1500)),
        "漢字かな" * 400,
        "1234567890" * 150,
        "<|endoftext|>" * 120,
        "a" + "\u0301" * 900 + "\u0323 end",
        "😀" * 700,
    ]


def edge_case_rows():
    """``doc_id`` and ``text``, with a null id, an id used twice, and a repeated row."""
    rows = list(enumerate(edge_case_texts()))
    return [*rows, (None, generate_prose(300, 2)), (6, generate_prose(200, 3)), rows[7]]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from ``rows``, adding columns with conflicting or special-character names."""
    return create_df(spark, schema, rows).withColumns(
        {
            name: F.lit("mine")
            for name in [*CONFLICTING_COLUMN_NAMES, *SPECIAL_CHAR_COLUMN_NAMES]
        }
    )


def assert_columns_preserved(rows, *overwritten):
    """Assert that the extra columns added by :func:`documents` are unchanged, except those in ``overwritten``."""
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, *SPECIAL_CHAR_COLUMN_NAMES]
        if name not in overwritten
    )


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(
        os.path.join(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def min_reachable_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = list(range(len(ids)))
    for a, b in edges:
        old, new = components[a], components[b]
        if old != new:
            components = [
                new if component == old else component for component in components
            ]
    min_ids = {}
    for component, row_id in zip(components, ids):
        if row_id is not None:
            min_ids[component] = min(row_id, min_ids.get(component, row_id))
    return [min_ids.get(component) for component in components]
