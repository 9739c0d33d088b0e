"""Tests for token files: shard encoding, random access and consistency with the tokenizer."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import queries, tokenizing
from hazeline.llm.dac import ShardReader, write_shard
from hazeline.llm.token_files import read_token_files, lookup_tokens, write_token_files
from hazeline.llm.tokenizing import TextEncoder
from tests.llm.support import (
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003'sΣİ1.\u0301\u1100\u1161",
    "<|endoftext|>",
    "We're",
    "e",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text())


class CountingFile:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


def test_random_token_access_reads_few_bytes():
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.concatenate([np.arange(70_000), rng.zipf(1.5, 954_000) % 70_000])
    ).astype(np.uint32)
    stream = pa.BufferOutputStream()
    write_shard(stream, [None, 5], np.array([1, len(ids) - 1]), ids)
    file = CountingFile(stream.getvalue().to_pybytes())
    shard = ShardReader(file)
    assert len(file.content) < 2 * len(ids) and shard.documents()[0].to_pylist() == [
        None,
        5,
    ]
    assert np.array_equal(shard.tokens(0, len(ids)), ids) and np.array_equal(
        shard.tokens(511, 1537), ids[511:1537]
    )
    for pos in [
        0,
        511,
        512,
        len(ids) - 1,
        int(np.argmax(ids)),
        *rng.integers(len(ids), size=300).tolist(),
    ]:
        file.bytes_read = 0
        assert shard.tokens(pos, pos + 1) == ids[pos] and file.bytes_read < 150
    with pytest.raises(IndexError):
        shard.tokens(len(ids), len(ids) + 1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_words and [
        ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_word_cache_eviction_does_not_change_encoding(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    for text in (generate_text(seed % 3, 200) for seed in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    text = " two  words\n"
    ids, _ = TextEncoder(Path(path).read_text()).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_round_trip_and_token_lookup_across_shards(
    spark, tmp_path, tokenizer_file, encode
):
    rows = [
        (-5, None),
        (0, ""),
        (2, "same row"),
        (2, "same row"),
        *((10 + n, generate_text(n, 9)) for n in range(30)),
    ]
    rows += [(50, generate_text(1, 500) * 1500), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]), "tie", "origin")
    write_token_files(docs_df, str(tmp_path), tokenizer_file, end_id=7, shard_tokens=50)
    actual = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")
    expected = [[*encode(text), 7] for _, text in rows]
    assert (
        actual["doc_id"].to_pylist() == [doc_id for doc_id, _ in rows]
        and actual["token_ids"].to_pylist() == expected
    )

    all_tokens = [token for tokens in expected for token in tokens]
    expected_by_position = {
        pos: all_tokens[pos] for pos in [*range(1200), len(all_tokens) - 1]
    }
    expected_by_position |= dict.fromkeys([-1, len(all_tokens), None])
    positions_df = spark.createDataFrame(
        [(pos,) for pos in expected_by_position], "position long"
    )
    assert (
        dict(lookup_tokens(positions_df, str(tmp_path)).collect())
        == expected_by_position
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, end_id=7)


def test_empty_table_round_trips(spark, tmp_path, tokenizer_file):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, end_id=7)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query_matches_tokenizer(spark, small_data_dir, encode):
    ids = {
        doc_id: [*encode(text), 2]
        for doc_id, text in sorted(read_texts_by_id(small_data_dir).items())
    }
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for (doc_id, tokens), start in zip(
            ids.items(), accumulate(map(len, ids.values()), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_data_dir).collect()))
        == expected
    )
