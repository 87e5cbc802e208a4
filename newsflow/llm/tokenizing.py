"""Tokenize texts with a ``tokenizers`` file, caching token ids so that each distinct word is encoded only once."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsflow.llm import words

# The pre-tokenizer rule that lets words be encoded independently: whitespace ends a token without producing one, and no
# token has punctuation after a letter.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE = {"type": "Lowercase"}
_WORD_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_ENCODE_BATCH_SIZE = 64


class Encoder:
    """A lazily loaded tokenizer. When broadcast, each worker process keeps one instance with its own word cache.

    The ids always equal ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding. Falls
    back to encoding whole texts if the tokenizer config does not guarantee that words are independent.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 1_500_000):
        self._definition = tokenizer_json
        self._capacity = remembered_words
        config = json.loads(tokenizer_json)
        normalizers = _steps(config["normalizer"], "normalizers")
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self._punctuation = string.punctuation.encode().translate(
            None, b"".join(self._special)
        )
        self._ignores_case = _LOWERCASE in normalizers
        self.by_word = (
            _steps(config["pre_tokenizer"], "pretokenizers")[:1] == [_WORD_SPLIT]
            and all(step in _WORD_NORMALIZERS for step in normalizers)
            and all(token.split() == [token] for token in self._special)
            and not config["model"].get("dropout")
        )
        self._tokenizer = self._memory = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if not self.by_word:
            return _unpack_token_ids(self._ask(texts))
        word_spans = words.split_words(
            self._folded(texts) if self._ignores_case else texts, self._punctuation
        )
        dict_encoded = word_spans.to_arrow().dictionary_encode()
        token_ids, offsets = _unpack_token_ids(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return token_ids, offsets[word_spans.bounds]

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters that no combining accent can follow, unless special token matches could change."""
        data, offsets = words.to_byte_buffer(texts)
        lowercased = data.copy()
        lowercased[:-1] |= (
            words.between(data[:-1], "A", "Z") & (data[1:] < 0x80)
        ).view(np.uint8) << 5
        search_bytes = data.tobytes().lower()
        can_lowercase = not any(
            token.lower() in search_bytes for token in self._special
        )
        return (
            words.from_bytes(lowercased, offsets, pa.large_binary())
            if can_lowercase
            else texts
        )

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        if self._memory is None or self._memory.is_full:
            self._memory = _FixedSizeCache(self._capacity)
        is_cached, cached_ids = self._memory.find(unique_words)
        uncached_words = unique_words.filter(~is_cached)
        new_ids = self._ask(uncached_words)
        self._memory.add(uncached_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.argsort(~is_cached, kind="stable"))
        )

    def _ask(self, texts: pa.Array) -> pa.LargeBinaryArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        id_lists = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .cast(pa.large_string())
                .to_pylist()
            )
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        token_ids = pa.array(id_lists, pa.large_list(pa.uint32()))
        return words.from_bytes(
            token_ids.values.to_numpy().view(np.uint8),
            4 * token_ids.offsets.to_numpy(),
            pa.large_binary(),
        )


class _FixedSizeCache:
    """A fixed-size bytes-to-bytes cache with vectorized lookups. On a hash collision, the older key is evicted."""

    def __init__(self, capacity: int):
        # Entry 0 is a sentinel: the empty key, which never matches a word.
        self._slots = np.zeros(4 * capacity, np.int32)
        self._data = np.empty((2, 20 * capacity), np.uint8)
        self._offsets = np.zeros((2, capacity + 2), np.int64)
        self._count, self.is_full = 1, False

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits, and the cached values for those keys."""
        offsets = self._offsets[:, : self._count + 1]
        cached_keys, cached_values = (
            words.from_bytes(*buffers, pa.large_binary())
            for buffers in zip(self._data, offsets)
        )
        entry_idx = self._slots[self._slots_of(keys)]
        is_cached = pc.equal(cached_keys.take(entry_idx), keys).to_numpy(
            zero_copy_only=False
        )
        return is_cached, cached_values.take(entry_idx[is_cached])

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        start, end = self._count, self._count + len(keys)
        buffers = list(
            zip(self._data, self._offsets, map(words.to_byte_buffer, (keys, values)))
        )
        self.is_full = any(
            end >= len(offsets) or offsets[start] + len(new_data) > len(data)
            for data, offsets, (new_data, _) in buffers
        )
        if not self.is_full:
            for data, offsets, (new_data, new_offsets) in buffers:
                data[offsets[start] : offsets[start] + len(new_data)] = new_data
                offsets[start : end + 1] = offsets[start] + new_offsets
            self._slots[self._slots_of(keys)], self._count = np.arange(start, end), end

    def _slots_of(self, keys: pa.Array) -> np.ndarray:
        data, offsets = words.to_byte_buffer(keys)
        return words.hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(
            len(self._slots)
        )


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.to_byte_buffer(packed)
    return data.view("<u4"), offsets // 4


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
