"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workhorizon.llm.batches import concat_ranges, iter_slices, split_words

ID_BYTES = 4
# Number of words whose token ids each worker caches, using roughly 80 MB.
REMEMBERED_WORDS = 1_500_000
WORD_SLOTS = 4 * REMEMBERED_WORDS

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Latin, Greek and Cyrillic letters, which normalization never combines with each other.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Normalizer and pre-tokenizer steps that keep a word's token ids independent of adjacent words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with a ``tokenizers`` JSON file, without adding special tokens, and
    terminated with ``eos_id``. Documents over ``max_length`` tokens are split into pieces of that
    length; only the last may be shorter. ``ids`` holds little-endian unsigned 32-bit integers, and
    ``start`` is the piece's token offset in the document.

    Null or empty text produces only ``eos_id``. Every row is treated as a document, even if its id
    is null or duplicated, and other columns are ignored. The file is only needed on the driver.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = supports_wordwise_encoding(json.loads(tokenizer_json))
    # Workers reuse the broadcast value across tasks, so the word cache stored in it persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if use_word_cache and "encode" not in worker_state:
            worker_state["encode"] = _CachedWordEncoder(
                worker_state["tokenizer"]
            ).encode
        encode = worker_state.get(
            "encode", partial(_encode_texts, worker_state["tokenizer"])
        )
        for batch in record_batches:
            for row_slice in iter_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    eos_id,
                    max_length,
                )
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether a tokenizer config gives the same ids word by word as for the whole text."""

    def get_steps(component: str, list_key: str) -> list[dict]:
        return (
            config[component].get(list_key, [config[component]])
            if config.get(component)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = (token["content"] for token in config.get("added_tokens", []))
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORD_SPLITTERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(re.fullmatch(r"[<\[]\S+[>\]]", token) for token in added_tokens)
        and not config["model"].get("dropout")
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


class _CachedWordEncoder:
    """Encode texts by concatenating cached per-word token ids. The tokenizer must drop whitespace.

    Each word hashes to a slot holding an index into the cached words and their ids. A hash
    collision is treated as a cache miss, and the word is encoded again.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.spellings = _normalized_letter_map(tokenizer)
        letters = "".join(map(chr, self.spellings))
        self.plain_word = re.compile(f"([{letters}]+)([.,]?)" if letters else "(?!)")
        self.slots = np.zeros(WORD_SLOTS, np.int32)
        self.words = _ByteStringBuffer()
        self.ids = _ByteStringBuffer()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = REMEMBERED_WORDS * 2 // 3
            self.slots[self.slots >= num_retained] = 0
            self.words.truncate(num_retained)
            self.ids.truncate(num_retained)
        words = split_words(texts)
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(xxhash.xxh32_intdigest, distinct_words), np.int64)
            % WORD_SLOTS
        )
        cache_indices = self.slots[slots]
        is_miss = np.asarray(
            pc.not_equal(self.words.take(cache_indices), dict_encoded.dictionary)
        )
        self.slots[slots[is_miss]] = cache_indices[is_miss] = len(
            self.words
        ) + np.arange(is_miss.sum())
        self.words.extend(distinct_words[is_miss])
        self.ids.extend(list(self._encode_words(distinct_words[is_miss])))
        ids_per_word = self.ids.take(cache_indices).take(dict_encoded.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, ids_per_word), b""
        ).to_pylist()

    def _encode_words(self, words: np.ndarray) -> Iterator[bytes]:
        """Yield the token ids of each word.

        Plain alphabetic words skip normalization and pre-tokenization, which cost more than the
        model's subword merges.
        """
        tokenize = self.tokenizer.model.tokenize
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        suffix_ids = {suffix: encode(suffix).ids for suffix in ("", ".", ",")}
        for word in map(bytes.decode, words):
            if match := self.plain_word.fullmatch(word):
                tokens = tokenize(match[1].translate(self.spellings))
                yield array(
                    "I", [token.id for token in tokens] + suffix_ids[match[2]]
                ).tobytes()
            else:
                yield array("I", encode(word).ids).tobytes()


class _ByteStringBuffer:
    """A growable list of byte strings in one buffer, initialized with a single empty string."""

    def __init__(self):
        self.content = bytearray()
        self.offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def extend(self, values: Sequence[bytes]) -> None:
        self.offsets.extend(accumulate(map(len, values), initial=self.offsets.pop()))
        self.content += b"".join(values)

    def truncate(self, count: int) -> None:
        del self.content[self.offsets[count] :], self.offsets[count + 1 :]

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.content)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(places)


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters to their normalized, pre-tokenized form, omitting those that split a word."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    letter_map = {}
    for letter in _LETTERS:
        word = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (pretoken, _), *extra_pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if not extra_pretokens:
            letter_map[ord(letter)] = pretoken[1:-1]
    return letter_map


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], eos_id: int, max_length: int
) -> pa.RecordBatch:
    documents = [ids + eos_id.to_bytes(ID_BYTES, "little") for ids in encoded]
    lengths = np.array([len(ids) // ID_BYTES for ids in documents], np.int64)
    piece_counts = -(-lengths // max_length)
    doc_indices = np.repeat(np.arange(len(documents)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * max_length
    ids = [
        documents[doc_index][start * ID_BYTES : (start + max_length) * ID_BYTES]
        for doc_index, start in zip(doc_indices.tolist(), starts.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": np.minimum(lengths[doc_indices] - starts, max_length),
            "ids": pa.array(ids, pa.binary()),
        }
    )
