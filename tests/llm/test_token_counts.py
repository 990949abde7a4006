from __future__ import annotations

import os

import pytest

from counterdesk.llm.token_counts import count_tokens, token_counter
from counterdesk.session import new_table_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_count(text: str) -> int:
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "text", ["", "a <|endoftext|>b", "it's  12\n\n x\t", "é漢😀‍\x85  x", " " * 700_000, "'S 'll" * 50]
)
def test_counts_equal_the_library(text):
    assert token_counter(TOKENIZER)([text]) == [library_count(text)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files(name):
    assert token_counter(os.path.join(os.environ["TOKENIZER_DIR"], name))(["", "hello there"])[1] > 0


def test_each_distinct_text_is_encoded_once_and_reused(spark, odd_documents, odd_rows):
    cache = new_table_path(spark, "cache")
    first = sorted(map(tuple, count_tokens(odd_documents, TOKENIZER, cache).collect()), key=str)
    stored = spark.read.parquet(cache).count()
    assert stored == len({row[1] or "" for row in odd_rows})
    assert sorted(map(tuple, count_tokens(odd_documents, TOKENIZER, cache).collect()), key=str) == first
    assert spark.read.parquet(cache).count() == stored
    texts = {(r[0], r[1] or "") for r in odd_rows}
    expected = {(i, len(t.encode()), n := library_count(t), n > 1024) for i, t in texts}
    assert set(first) == expected and len(first) == len(odd_rows)


def test_empty_table(spark, no_documents):
    assert count_tokens(no_documents, TOKENIZER, new_table_path(spark, "cache")).collect() == []
