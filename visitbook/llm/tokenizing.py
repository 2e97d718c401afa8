"""Tokenization from a ``tokenizers`` file, with fragment caching to avoid encoding every text from scratch."""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from visitbook.llm.corpus import to_binary_array, split_batches
from visitbook.llm.fragments import FragmentCache, decode_binary_column

ENCODED_BYTES_AT_ONCE = 1 << 20
# Memory limit per worker and tokenizer. Cached fragments are evicted once it is reached.
CACHE_BYTES = 32 << 20
_FRAGMENTS_PER_CALL = 128
_BYTE_LEVEL_SPACE = "Ġ"

# Normalizers that never act across the boundaries from ``_find_fragment_starts``, and the split pattern of tokenizers
# that separate letters, digits and punctuation and drop whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# A batch of documents: ``doc_id`` values, concatenated token ids, and the token count per document.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]

T = TypeVar("T")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def narrowest_type(max_id: int) -> np.dtype:
    """Return little-endian uint16 if ``max_id`` fits in it, otherwise little-endian uint32."""
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``build`` so that consecutive tasks on the same Python worker reuse its result.

    The result is cached in a broadcast variable, which the worker releases when it runs a task that does not use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


class FragmentEncoder(ABC):
    """Base encoder that splits texts where the tokenizer cannot merge and caches each fragment's token ids."""

    def __init__(self, id_type: np.dtype, splits_at_words: bool):
        self.id_type = id_type
        self._splits_at_words = splits_at_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""
        (ids,) = self._cache.of(
            texts, self.starts, lambda fragments: [self.encode_fragments(fragments)]
        )
        return decode_binary_column(ids, self.id_type)

    def encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as bytes, bypassing the cache."""
        is_word = pc.and_(
            pc.starts_with(fragments, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(fragments, 1)),
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._splits_at_words
        ids = [np.empty(0, self.id_type)]
        offsets = [np.zeros(1, np.int64)]
        for mask, encode in (
            (is_word, self._encode_as_one_text),
            (~is_word, self._encode_apart),
        ):
            texts = fragments.filter(mask).to_numpy(zero_copy_only=False).tolist()
            for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
                batch_ids, batch_offsets = encode(
                    texts[start : start + _FRAGMENTS_PER_CALL]
                )
                ids.append(batch_ids)
                offsets.append(offsets[-1][-1] + batch_offsets[1:])
        indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return to_binary_array(np.concatenate(ids), np.concatenate(offsets)).take(
            indices
        )

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in the concatenated texts at which a fragment may start."""

    @abstractmethod
    def _encode_apart(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments independently and return their concatenated token ids and offsets."""

    @abstractmethod
    def _encode_as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_apart``, but faster for plain words, whose boundaries can be recovered from their tokens."""

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache(1, CACHE_BYTES)


class LibraryEncoder(FragmentEncoder):
    """Encoder backed by a ``tokenizers`` JSON definition. Does not add special tokens.

    Texts are split at word boundaries if the tokenizer is known never to merge across them, and are encoded whole
    otherwise. With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        config = json.loads(tokenizer_json)
        self._word_marks = _word_marks(self._tokenizer)
        super().__init__(
            narrowest_type(_max_token_id(config)), _splits_at_words(config)
        )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token of a byte-level tokenizer, indexed by token id.

        The vocabulary stores visible Latin-1 bytes as themselves and maps the rest to characters starting at U+0100.
        """
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        to_latin_1 = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        tokens = map(self._tokenizer.id_to_token, range(len(self._word_marks[0])))
        return [
            (token or "").translate(to_latin_1).encode("latin-1", "replace")
            for token in tokens
        ]

    def starts(self, content: np.ndarray) -> np.ndarray:
        return (
            _find_fragment_starts(content)
            if self._splits_at_words
            else np.zeros(len(content), bool)
        )

    def _encode_apart(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.searchsorted(
            encoding.word_ids, np.arange(len(fragments) + 1)
        )

    def _encode_as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids, (starts_word, ends_word) = (
            np.array(encoding.ids, self.id_type),
            self._word_marks,
        )
        offsets = np.flatnonzero(
            np.append(starts_word[ids], True) | np.append(True, ends_word[ids])
        )
        return (
            (ids, offsets)
            if len(offsets) == len(words) + 1
            else self._encode_apart(words)
        )


class DocumentEncoder:
    """Tokenizes each document without adding special tokens, then appends ``end_id``.

    Null text is treated as empty. The encoder holds the tokenizer definition, so executors do not need the file.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self.end_id = end_id
        self.narrowest_type = narrowest_type(
            max(end_id, _max_token_id(json.loads(self._definition)))
        )

    def on_executors(
        self, spark: SparkSession
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Wrap ``encode`` so that tasks on the same worker share a fragment cache."""
        get_encoder = cache_per_worker(spark, partial(LibraryEncoder, self._definition))
        return lambda batches: self.encode(batches, get_encoder())

    def encode(
        self, batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder | None = None
    ) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text``, reusing ``encoder`` if provided."""
        encoder = encoder or LibraryEncoder(self._definition)
        for batch in split_batches(batches, ENCODED_BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"].fill_null(""))
            ids_with_eos = np.insert(
                ids.astype(self.narrowest_type, copy=False), offsets[1:], self.end_id
            )
            yield batch["doc_id"], ids_with_eos, np.diff(offsets) + 1


def _word_marks(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return word-start and word-end masks for a byte-level tokenizer, indexed by token id."""
    vocab = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    starts_word, ends_word = np.zeros((2, max(vocab.values()) + 1), bool)
    starts_word[
        [
            token_id
            for token, token_id in vocab.items()
            if token.startswith(_BYTE_LEVEL_SPACE)
        ]
    ] = True
    ends_word[
        [
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    added_ids = list(tokenizer.get_added_tokens_decoder())
    starts_word[added_ids] = ends_word[added_ids] = True
    return starts_word, ends_word


def _max_token_id(config: dict) -> int:
    vocab = config["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
    return max(chain(ids, (token["id"] for token in config["added_tokens"])))


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer encodes both sides of every ``_find_fragment_starts`` boundary independently."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def may_span_boundary(token: dict) -> bool:
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or bool(set(" \n.,") & set(token["content"]))
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_known_split = True
        case [split, {"type": "ByteLevel"}]:
            is_known_split = split == _WORD_SPLIT
        case _:
            is_known_split = False
    normalizers_are_local = all(
        step in _LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
    )
    return (
        is_known_split
        and normalizers_are_local
        and not any(map(may_span_boundary, config["added_tokens"]))
    )


def _find_fragment_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of split points in UTF-8 text: at the space before a word, at a period or comma after a letter,
    and on both sides of an isolated newline.
    """
    byte_classes = np.zeros(256, np.uint8)
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    byte_classes[list(chain(range(0xC3, 0xE1), range(0xE4, 0xF5)))] = word_start = 1
    byte_classes[0x21:0x7F] = visible = 2
    byte_classes[list(string.ascii_letters.encode())] = letter = 3
    padded = np.pad(byte_classes.take(content), 1)
    prev_class, next_class = padded[:-2], padded[2:]
    is_isolated_newline = (
        (content == ord("\n")) & (prev_class >= visible) & (next_class >= word_start)
    )
    starts = is_isolated_newline | (content == ord(" ")) & (next_class >= word_start)
    starts |= ((content == ord(".")) | (content == ord(","))) & (prev_class == letter)
    starts[1:] |= is_isolated_newline[:-1]
    return starts
