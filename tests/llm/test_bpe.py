"""Test BPE encoding and decoding against the `tokenizers` library."""

import os
from pathlib import Path
from random import Random
from string import ascii_lowercase
from time import process_time

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.errors import ConfigurationError
from shelfcast.llm import queries
from shelfcast.llm.bpe import Vocabulary, decode_documents, encode_documents
from shelfcast.scaling.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, digest, documents, collect_sorted_by_id
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encode_matches_library_on_random_edge_cases(vocabulary, library):
    parts = [*"' \n\t 　\x85\x1c\x00asdtmrevlS1²é́\U0001f34e!<|", "  ", "'ll", "aaaa"]
    parts += ["<|endoftext|>", "<|endof", "text|>", "the", "===="]
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(30_000)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encode_matches_library_on_unicode_and_long_words(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x32000, 7)]
    texts = [f"a{character}'s 1{character}" for character in map(chr, code_points)]
    texts += ["a" * 100_001, "".join(Random(0).choices("etaoinshr", k=20_000))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encodes_megabyte_without_whitespace_within_time_limit(vocabulary, library):
    texts = ["".join(Random(0).choices(ascii_lowercase, k=2**20))]
    start = process_time()
    ids = vocabulary.encode(pa.array(texts))
    assert process_time() - start < 10
    assert ids.to_pylist() == encode_with_library(library, texts)


def test_query_hashes_token_ids_and_decoded_texts(
    spark, corpus_dir, corpus_texts, library
):
    result_df = queries.token_round_trip(spark, corpus_dir)
    texts = [t or "" for t in corpus_texts]
    assert [row[1:] for row in collect_sorted_by_id(result_df)] == [
        (len(ids), digest(",".join(map(str, ids))), digest(text))
        for text, ids in zip(texts, encode_with_library(library, texts))
    ]
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_decoding_restores_encoded_documents(spark, vocabulary):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_TEXTS), vocabulary)
    decoded_rows = collect_sorted_by_id(decode_documents(encoded_df, vocabulary))
    assert [row.text for row in decoded_rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_matches_library_on_arbitrary_token_ids(spark, vocabulary, library):
    rng = Random(0)
    sequences = [rng.choices([*range(300), 50256, 60000], k=8) for _ in range(500)]
    rows = list(enumerate([*sequences, None, [None, -1, 64]]))
    encoded_df = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert [
        row.text
        for row in collect_sorted_by_id(decode_documents(encoded_df, vocabulary))
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
