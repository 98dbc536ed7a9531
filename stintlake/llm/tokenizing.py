"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stintlake.llm.arrays import bounded_slices, find_indices, split_words

MAX_CACHED_WORDS = 1 << 20
# The library uses about 100 bytes of memory per input byte, so text is encoded in batches of this size.
ENCODE_BATCH_BYTES = 1 << 16
# It also has per-text overhead, so uncached words are encoded in groups, delimited by a rare separator token.
WORDS_PER_GROUP = 64
SEPARATOR = "~"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PUNCTUATION_PATTERN = "[.,;:!?]"
# Matches the UTF-8 bytes of ASCII or Latin-1 letters, followed by optional punctuation.
_PLAIN_WORD_PATTERN = (
    rf"^(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+{_PUNCTUATION_PATTERN}*$"
)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, and concatenate the results into the token ids of each text."""
    words, offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    token_ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(token_ids.offsets.take(offsets), token_ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain words and insert a space before their trailing punctuation. Other words are unchanged."""
    lowercased = pc.ascii_lower(words.view(pa.string())).view(pa.binary())
    normalized = pc.replace_substring_regex(
        lowercased, f"{_PUNCTUATION_PATTERN}+$", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


class Encoder:
    """A tokenizer that is serialized to tasks as its ``definition``, so only the driver needs the file.

    With ``by_words``, each task encodes a word once and caches the token ids of up to ``max_words`` words, which is
    several times faster. The ids are only identical if the tokenizer splits on whitespace and discards it, so do not
    use this with a tokenizer that keeps spaces in its tokens.

    If the tokenizer also lowercases and splits letters from punctuation, enable ``fold`` as well. "Tyre", "tyre," and
    "TYRE!" then share one cache entry, which greatly reduces cache misses.
    """

    def __init__(
        self,
        definition: str,
        by_words: bool = False,
        max_words: int = MAX_CACHED_WORDS,
        fold: bool = False,
    ) -> None:
        self.definition = definition
        self.by_words = by_words
        self.max_words = max_words
        self.fold = fold
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    @classmethod
    def from_file(
        cls,
        path: str,
        by_words: bool = False,
        max_words: int = MAX_CACHED_WORDS,
        fold: bool = False,
    ) -> Encoder:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), by_words, max_words, fold)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. No special tokens are added."""
        encode_cached = self._recall_folded if self.fold else self._recall
        encoded = (
            _encode_by_word(texts, encode_cached)
            if self.by_words
            else self._each(texts)
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _closing_ids(self) -> np.ndarray:
        """The ids of tokens with the end-of-word suffix, or an empty array if the model defines none."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab() if suffix else {}
        return np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)],
            np.int32,
        )

    def _recall_folded(self, words: pa.Array) -> pa.ListArray:
        return _encode_by_word(_normalize_words(words), self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if len(self._words) > self.max_words:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                self._words[: self.max_words // 2],
                self._ids[: self.max_words // 2],
            )
        indices = find_indices(self._words, words)
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, self._each(uncached)])
        return self._ids.take(indices)

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._in_groups if self.by_words else self._one_by_one
        batches = bounded_slices(pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES)
        raw_texts = texts.to_numpy(zero_copy_only=False)
        encoded = (
            encode([text.decode(errors="replace") for text in raw_texts[batch]])
            for batch in batches
        )
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded])

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids_of(texts), _TOKEN_IDS_TYPE)

    def _in_groups(self, words: list[str]) -> pa.ListArray:
        if not self.fold or not len(self._closing_ids):
            return self._with_separators(words)
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        encoded = self._by_closing_ids(
            list(compress(words, is_alpha))
        ), self._with_separators(list(compress(words, ~is_alpha)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _by_closing_ids(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words in groups. Each has exactly one end-of-word token, so no separator is needed."""
        joined = [
            " ".join(words[i : i + WORDS_PER_GROUP])
            for i in range(0, len(words), WORDS_PER_GROUP)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids_of(joined)), np.int32)
        ends = np.flatnonzero(np.isin(ids, self._closing_ids))
        if len(ends) != len(words):
            return self._with_separators(words)
        return pa.ListArray.from_arrays(np.append(0, ends + 1).astype(np.int32), ids)

    def _with_separators(self, words: list[str]) -> pa.ListArray:
        delimiter = f" {SEPARATOR} "
        joined = (
            delimiter.join(words[i : i + WORDS_PER_GROUP]) + delimiter
            for i in range(0, len(words), WORDS_PER_GROUP)
        )
        separator_ids, *groups = self._ids_of([delimiter, *joined])
        ids = np.fromiter(chain.from_iterable(groups), np.int32)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._one_by_one(words)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))
