"""Convert text to token ids, tokenizing each distinct word in a large batch only once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tallycurve.llm.arrays import sizes_to_offsets, chunk_slices
from tallycurve.llm.batches import sanitize_text

_BATCH_BYTES = 12 << 20
_BYTES_PER_CALL = 1 << 12

# A plain word is a sequence of Latin-1 letters, optionally followed by this punctuation.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if c.isalpha()
)
_PUNCTUATION = '.,;:!?#$%&*)"-'
_PROBE_TEXT = " ".join(
    ["It's  one,\ttwo 3\n\n(four)", *(f"{_LETTERS}{mark}." for mark in _PUNCTUATION)]
)


class Encoder:
    """Tokenizer that appends ``end_id`` to each text and emits uint16 ids, or uint32 if needed.

    Some tokenizers lowercase, drop whitespace, split letters from punctuation and use an
    end-of-word suffix. For those, a text's ids are the concatenation of its words' ids, and plain
    words can skip the slow normalizer. A probe text checks whether this fast path applies;
    otherwise the full texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._type = "<u2" if max(*vocabulary.values(), end_id) < 1 << 16 else "<u4"

        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._word_ends = [
                id_ for token, id_ in vocabulary.items() if token.endswith(suffix)
            ]
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            self._bare = Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
            self.by_word = self._by_word(pa.array([_PROBE_TEXT])) == self._whole(
                pa.array([_PROBE_TEXT])
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = self._by_word(texts) if self.by_word else self._whole(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        words = dict_encoded.dictionary
        prefixes = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.binary_join_element_wise(prefixes, suffixes, ""), words)
        prefixes = pc.if_else(is_plain, pc.utf8_lower(prefixes), "").dictionary_encode()
        suffixes = pc.if_else(is_plain, suffixes, words).dictionary_encode()

        part_ids = pa.concat_arrays(
            [self._plain(prefixes.dictionary), self._whole(suffixes.dictionary)]
        )
        pairs = np.column_stack(
            [prefixes.indices, suffixes.indices.to_numpy() + len(prefixes.dictionary)]
        )
        word_ids = _concat_lists(
            part_ids.take(pairs.ravel()), np.arange(0, pairs.size + 1, 2)
        )
        return _concat_lists(word_ids.take(dict_encoded.indices), word_lists.offsets)

    def _plain(self, words: pa.Array) -> pa.ListArray:
        """Tokenize lowercase, letter-only words in batches and split at end-of-word tokens."""
        sizes = pc.binary_length(words).to_numpy()
        lines = (
            " ".join(words[chunk].to_pylist())
            for chunk in chunk_slices(sizes, _BYTES_PER_CALL)
        )
        encoded = (self._bare.encode_batch_fast([line])[0].ids for line in lines)
        ids = np.fromiter(chain.from_iterable(encoded), self._type)
        offsets = np.append(
            0, np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        )
        return pa.ListArray.from_arrays(
            offsets.take(sizes_to_offsets(sizes > 0), mode="clip"), ids
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        token_counts: list[int] = []

        def iter_token_ids() -> Iterator[list[int]]:
            for chunk in chunk_slices(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
            ):
                strings = texts[chunk].to_pylist()
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                ):
                    token_counts.append(len(encoding))
                    yield encoding.ids

        values = np.fromiter(chain.from_iterable(iter_token_ids()), self._type)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.array(token_counts)), values
        )


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Add each text's token count, ``doc_tokens``, and its token ``ids`` as little-endian bytes.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read on the driver and serialized with
    the tasks. ``end_id`` is appended to every text, so an empty text has one token.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, so the library's own threads would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(tokenizer_json, end_id)
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
                ids, offsets = encoder.encode(texts[chunk].cast(pa.string()))
                pa.default_memory_pool().release_unused()
                columns = [pa.array(np.diff(offsets)), as_binary(ids, offsets)]
                yield pa.StructArray.from_arrays(columns, ["doc_tokens", "ids"])

    encoded = arrow_udf(encode_texts, "doc_tokens long, ids binary")(sanitize_text())
    return docs.drop("doc_tokens", "ids").select("*", inline(array(encoded)))


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of ``ids`` with one binary value per pair of consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
