"""Token ids of whole texts by the tokenizers library, with repeated words encoded once.

The vocabularies in use split a text wherever white space follows another
character, so its ids are those of its space-led words in a row.  Natural text
repeats words so often that looking up their ids is several times faster than
encoding each text anew.  Words of plain letters go straight to the library's
BPE model; everything else takes its whole pipeline.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Letters that any later letter or mark leaves as they are, with at most one mark of punctuation after them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"( ?[{LETTERS}]+)([.,;:!?]?)")
#: Words held for lookup by one encoder; all are forgotten when there are more.
HELD_WORDS = 1_000_000
#: Longer words are rare and large, and are not held.
HELD_CHARS = 64

class LooseSpace(Exception):
    """The text cannot be split at every space."""


def _is_loose(word: str) -> bool:
    """Whether a space beside this part of a text stands next to other white space or at an end."""
    return not word or word[0].isspace() or word[-1].isspace()


class Held(dict):
    """The packed ids of short words, worked out by ``encode`` when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= HELD_CHARS:
            if len(self) >= HELD_WORDS:
                self.clear()
            self[word] = ids
        return ids


_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with the tokenizer of a local file, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        small = self.tokenizer.get_vocab_size() <= 2**16
        #: Little-endian unsigned integers, of 16 bits where all ids fit.
        self.dtype = np.dtype("<u2" if small else "<u4")
        letters = [chr(c) for c in range(256) if re.match(f"[{LETTERS}.,;:!?]", chr(c))]
        self.packed = [np.array([i], dtype=self.dtype).tobytes() for i in range(self.tokenizer.get_vocab_size())]
        #: By what the BPE model sees of a word, by words with the white space before them, and by what stands between
        #: single spaces.  The first has far fewer entries, and only its misses cost much.
        self.read, self.led, self.after_space = Held(self._model_ids), Held(self._word), Held(self._after_space)
        self.as_read = str.maketrans({c: self._read(c) for c in letters} | {" ": self._read(" a")[:-1]})

    def _read(self, text: str) -> str:
        """The characters that the BPE model gets to see for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def encode(self, text: str) -> bytes:
        """The text's ids as packed integers of ``dtype``."""
        first, *words = text.split(" ")
        try:
            if _is_loose(first):
                raise LooseSpace
            return self._led_words(first) + b"".join(map(self.after_space.__getitem__, words))
        except LooseSpace:
            return self._led_words(text)

    def _led_words(self, text: str) -> bytes:
        return b"".join(map(self.led.__getitem__, LED_WORD.findall(text)))

    def _after_space(self, word: str) -> bytes:
        led = " " + word
        if plain := PLAIN_WORD.fullmatch(led):
            return self._plain(*plain.groups())
        if _is_loose(word):
            raise LooseSpace
        return self._led_words(led)

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            return self._plain(*plain.groups())
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _plain(self, letters: str, mark: str) -> bytes:
        ids = self.read[letters.translate(self.as_read)]
        return ids + self.read[mark.translate(self.as_read)] if mark else ids

    def _model_ids(self, text: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model.tokenize(text)])


def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, shared by all tasks of a Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
