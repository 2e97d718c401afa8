"""Encode text fragments into token ids with a SentencePiece byte-pair encoding (BPE) model."""

from itertools import chain, pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from visitbook.llm.tokenizing import FragmentEncoder, narrowest_type

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class SentencePieceEncoder(FragmentEncoder):
    """Encodes texts that already start with the model's dummy prefix space, followed by at least one character.

    A text can be split between any two characters whose adjoining bytes are never adjacent in a vocabulary piece.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._unspaced_model = SentencePieceProcessor(
            model_proto=model + _DISABLE_DUMMY_PREFIX
        )
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._opens_word = np.array(
            [piece.startswith(_SPACE_MARK) for piece in self._pieces]
        )
        self._may_cut = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self._may_cut[:, 0x80:0xC0] = False
        for byte_pair in set(chain.from_iterable(map(pairwise, self.token_bytes()))):
            self._may_cut[byte_pair] = False
        splits_at_words = not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces
        )
        super().__init__(narrowest_type(len(self._pieces) - 1), splits_at_words)

    def token_bytes(self) -> list[bytes]:
        """Return the bytes for each token id. A byte-fallback piece such as ``<0x0A>`` maps to that single byte."""
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]

    def starts(self, content: np.ndarray) -> np.ndarray:
        return self._may_cut.take(np.roll(content, 1).astype(np.uint16) << 8 | content)

    def _encode_apart(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._ids, fragments))
        return np.fromiter(chain.from_iterable(encoded), self.id_type), np.cumsum(
            [0, *map(len, encoded)]
        )

    def _encode_as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = np.array(self._ids("".join(words)), self.id_type)
        word_offsets = np.flatnonzero(np.append(self._opens_word[token_ids], True))
        return (
            (token_ids, word_offsets)
            if len(word_offsets) == len(words) + 1
            else self._encode_apart(words)
        )

    def _ids(self, fragment: str) -> list[int]:
        # Stripping a lone space would leave an empty string, for which the model returns no tokens.
        if fragment.startswith(" ") and len(fragment) > 1:
            return self._model.encode(fragment[1:])
        return self._unspaced_model.encode(fragment)
