"""Batch tokenization of texts using a Hugging Face `tokenizers` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airlattice.llm.firm_cuts import build_split_finder
from airlattice.llm.ragged import Ragged, lengths_to_offsets
from airlattice.llm.texts import WorkerSingleton

# Token id columns are stored as binary: packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

# Larger blocks contain more repeated words, so they benefit more from deduplication.
ENCODING_BLOCK_LIMITS = {"max_bytes": 2 << 20, "max_rows": 8192}

_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 1024
_WORDS_AT_ONCE = 1 << 19

# Whitespace followed by ASCII or common Latin, Greek, Cyrillic or Han characters, whose length no normalizer changes.
_PLAIN_WORD_PATTERN = r"\A[ \t\n\r]+[!-~À-įΑ-Ρα-ωЀ-џ一-龥]+\z"
# Space, tab, line feed and carriage return as represented in a byte-level vocabulary.
_BYTE_LEVEL_WHITESPACE = "ĠĉĊč"


def vocabulary_file(name: str) -> Path:
    """Return the path to `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodedBlock:
    """Token `ids` for each text in a block, plus the byte offset and token offset of each split point.

    Both offsets are relative to the start of the block. They cover the safe split points and the text boundaries.
    """

    ids: Ragged
    cut_offsets: np.ndarray
    ids_before_cut: np.ndarray

    def ended_with(self, end_id: int) -> Ragged:
        return Ragged.from_lengths(
            np.insert(self.ids.values, self.ids.offsets[1:], end_id),
            self.ids.lengths + 1,
        )


class BlockEncoder:
    """Caching encoder that returns the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Texts are split into words at safe split points, and each distinct word is tokenized once. When the word cache
    is full, only the oldest entries are retained, since they tend to include the most frequent words.
    """

    def __init__(self, tokenizer_json: str):
        # A Spark task gets one core, but `tokenizers` defaults to one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = build_split_finder(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

        vocab = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        stripped_lengths = [
            len(token.removesuffix(word_suffix).lstrip(_BYTE_LEVEL_WHITESPACE))
            for token in vocab
        ]
        self._visible_bytes = np.bincount(
            list(vocab.values()), stripped_lengths
        ).astype(np.int64)

    def encode(self, texts: Ragged) -> EncodedBlock:
        is_split = self._cuts.within(texts.values)
        is_split[texts.offsets] = True
        splits = np.flatnonzero(is_split)
        words = Ragged(texts.values, splits).to_binary()
        chunks = []
        for start in range(0, len(words) + 1, _WORDS_AT_ONCE):
            dict_encoded = words[start : start + _WORDS_AT_ONCE].dictionary_encode()
            chunks.append(
                self._look_up(dict_encoded.dictionary).take(
                    dict_encoded.indices.to_numpy()
                )
            )
        token_offsets = lengths_to_offsets(
            np.concatenate([chunk.lengths for chunk in chunks])
        )
        ids = Ragged(
            np.concatenate([chunk.values for chunk in chunks]),
            token_offsets[np.searchsorted(splits, texts.offsets)],
        )
        return EncodedBlock(ids, splits, token_offsets)

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids for each word, encoding and storing any cache misses. `words` must be distinct."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            num_retained = len(self._known_words) // 4
            self._known_words, self._known_ids = (
                self._known_words[:num_retained],
                self._known_ids[:num_retained],
            )
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(
                words.take(misses).view(pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        encoded_batches = [
            encode(words.take(indices[start : start + _WORDS_PER_CALL])).to_binary()
            for encode, indices in (
                (self._encode_as_one_text, plain_misses),
                (self._encode_one_by_one, other_misses),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        cache_indices[np.r_[plain_misses, other_misses]] = len(
            self._known_words
        ) + np.arange(len(misses))
        # Use the system allocator: Arrow's default pool would retain the memory of the replaced arrays.
        pool = pa.system_memory_pool()
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(np.r_[plain_misses, other_misses])], pool
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded_batches], pool)
        return Ragged.from_arrow(self._known_ids.take(cache_indices), TOKEN_ID_DTYPE)

    def _encode_as_one_text(self, words: pa.Array) -> Ragged:
        """Encode plain words as one concatenated string, which is twice as fast because it skips offset tracking.

        Word boundaries can be recovered because a plain word and its tokens have the same non-whitespace byte count.
        """
        joined = Ragged.from_arrow(words)
        strings = words.view(pa.large_string())
        if self._cuts.within(joined.values)[joined.offsets[1:-1]].all():
            batch = [joined.values.tobytes().decode()]
            ids = np.array(
                self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[
                    0
                ].ids,
                TOKEN_ID_DTYPE,
            )
            token_byte_offsets = lengths_to_offsets(self._visible_bytes[ids])
            word_byte_offsets = lengths_to_offsets(
                pc.binary_length(pc.ascii_ltrim_whitespace(strings)).to_numpy()
            )
            boundaries = np.searchsorted(token_byte_offsets, word_byte_offsets)
            if (
                boundaries[-1] == len(ids)
                and (token_byte_offsets[boundaries] == word_byte_offsets).all()
            ):
                return Ragged(ids, boundaries)
        return self._encode_one_by_one(words)

    def _encode_one_by_one(self, words: pa.Array) -> Ragged:
        texts = words.view(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return Ragged(
            np.array(encoding.ids, TOKEN_ID_DTYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def shared_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> WorkerSingleton[BlockEncoder]:
    """Create a per-worker encoder for use in Spark tasks.

    The tokenizer file (a few MB regardless of corpus size) is read on the driver and need not exist on the executors.
    """
    return WorkerSingleton(
        spark, BlockEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def max_token_id(tokenizer_file: str | Path) -> int:
    return max(Tokenizer.from_file(str(tokenizer_file)).get_vocab().values())
