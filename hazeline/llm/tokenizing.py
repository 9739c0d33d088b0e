"""Encoding batches of texts with a tokenizer of the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazeline.llm.arrays import lengths_to_offsets, slice_by_size, to_lists

_MEMORY_BYTES = 48 << 20
_ENCODING_BYTES = 1 << 16
# The split pattern of word-end BPE vocabularies. None of its alternatives matches white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    If the tokenizer's definition shows that it drops white space and never looks across it, a text's ids are
    those of its words in turn. Each different word is then encoded once and remembered, within a fixed amount
    of memory, which is several times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self.by_words = _is_word_local(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, none of which may be null, and each text's offset in them."""
        if not self.by_words:
            encoded = self._through_library(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.values.dictionary_encode()
        encoded = self._recall(coded.dictionary).take(coded.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent words are met early, so the older half is the more useful one.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        asked_as = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(asked_as >= 0)
        places = np.full(len(words), -1)
        places[asked_as[known]] = known
        new_words = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._through_library(new_words)])
        return self._ids.take(places)

    def _through_library(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for part in slice_by_size(
            pc.binary_length(texts).to_numpy() + 1, _ENCODING_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return to_lists(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_word_local(definition: dict) -> bool:
    def steps(part: str, members: str) -> list[dict]:
        step = definition.get(part)
        return step.get(members, [step]) if step else []

    first, *later = steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first in _WHITESPACE_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation") for step in later
        )
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in steps("normalizer", "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
