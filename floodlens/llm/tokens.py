"""Tokenising whole texts with a ready-made byte-level BPE vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_OF_TEXT = 0  # id that closes every document's sequence
_CACHED_WORDS = 300_000
# The published split pattern of byte-level vocabularies: merges stay inside a match.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same, but for runs of letters and digits together, which the standard library finds faster.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_COARSE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_]+| ?(?:[^{_WHITE}\w]|_)+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, others from U+0100 on."""
    symbols, spare = {}, 0x100
    written = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 0x100}
    for byte in range(256):
        symbols[byte] = chr(byte if byte in written else spare)
        spare += byte not in written
    return symbols


class _KnownWords(dict):
    """Encoded words; others are encoded when they are looked up.

    When it is full, every eighth word makes room, so most words of a text that is like the last ones stay known.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            for known in list(islice(self, 0, None, 8)):
                del self[known]
        encoded = self[word] = self._encode(word)
        return encoded


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to those of the tokenizer itself."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._model = self._tokenizer.model
        # Strings that the vocabulary adds as whole tokens, such as an end-of-text mark.
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._symbols = _byte_symbols()
        self._words = _KnownWords(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for part in [word] if word.lstrip(" ").isalpha() else _SPLIT.findall(word):
            symbols = part.encode("utf-8").decode("latin-1").translate(self._symbols)
            ids += [token.id for token in self._model.tokenize(symbols)]
        return array("I", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, followed by the end-of-text id; a null text counts as empty."""
        end = END_OF_TEXT.to_bytes(4, "little")
        word_ids, out = self._words.__getitem__, []
        for text in texts:
            if text and any(token in text for token in self._added):
                out.append(array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + end)
                continue
            out.append(b"".join(map(word_ids, _COARSE.findall(text or ""))) + end)
        return out


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary."""
    return TextEncoder(vocabulary)
