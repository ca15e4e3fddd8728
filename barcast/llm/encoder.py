"""Fast tokenization of Arrow string arrays, producing the same ids as the ``tokenizers`` library."""

from __future__ import annotations

import re
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barcast.llm.arrays import lengths_to_offsets, expand_ranges
from barcast.llm.words import WordCache, split_words

TOKEN_DTYPE = np.dtype("<u4")
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A tokenizer is treated as whitespace-insensitive if this text encodes the same whole and word by word.
SPACING_PROBE = " It's  one\tsmall\n\nstep, 42 ?\r\n"

# Latin letters can be normalized independently: none combines with a neighbour or lowercases by position.
LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class Encoder:
    """Tokenizer wrapper that caches ids per distinct word when possible, and otherwise encodes whole texts.

    Normalization and pre-tokenization cost three times as much as the model itself. Each letter's
    normalized form is therefore precomputed, so simple words can be passed directly to the model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = sum(
            map(self._encode_text, SPACING_PROBE.split()), []
        ) == self._encode_text(SPACING_PROBE)
        self.memo = WordCache(self._encode_word, TOKEN_IDS_TYPE)

        pieces_by_letter = {letter: self._split(f"a{letter}a") for letter in LETTERS}
        self.spellings = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1 and re.fullmatch("a.+a", pieces[0])
        }
        split_punctuation = [
            char
            for char in punctuation
            if self._split(f"a{char}") == ["a", *self._split(char)]
        ]
        self.endings = {
            suffix: self._encode_text(suffix) for suffix in ["", *split_punctuation]
        }
        self.plain = re.compile(
            f"([{''.join(map(chr, self.spellings))} ]+)([{re.escape(''.join(split_punctuation))} ]?)"
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.has_shortcut = not any(
            self.plain.fullmatch(f"a{token}") for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. No special tokens are added."""
        if not self.by_word:
            return _flatten_token_lists(
                pa.array(
                    (self._encode_text(text or "") for text in texts.to_pylist()),
                    TOKEN_IDS_TYPE,
                )
            )
        words = split_words(texts)
        ids, lengths = _flatten_token_lists(self.memo(words.distinct))
        return ids[
            expand_ranges(
                lengths_to_offsets(lengths)[words.codes], lengths[words.codes]
            )
        ], words.total(lengths)

    def _encode_word(self, word: str) -> list[int]:
        if self.has_shortcut and (match := self.plain.fullmatch(word)):
            tokens = self.model.tokenize(match[1].translate(self.spellings))
            return [token.id for token in tokens] + self.endings[match[2]]
        return self._encode_text(word)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces that the model would receive."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _flatten_token_lists(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy().astype(
        TOKEN_DTYPE, copy=False
    ), id_lists.value_lengths().to_numpy().astype(np.int64)
