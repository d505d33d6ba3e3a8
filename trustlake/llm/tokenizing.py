"""Encode text with a ``tokenizers`` file, caching token ids per word when words are tokenized independently."""

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# A tokenizer configuration that drops whitespace, lowercases, and splits runs of letters from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters with optional trailing punctuation. The normalizers above only lowercase such words.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTE_MAP = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

# Limit each worker's word cache to about 150 MB.
_MOST_WORDS, _LONGEST_WORD = 1_000_000, 32


class TextEncoder:
    """Produces exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, packed as ``dtype``."""

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.bits = max(
            *self._tokenizer.get_vocab().values(), eos_token_id, 1
        ).bit_length()
        self.dtype = np.dtype(np.uint16 if self.bits <= 16 else np.uint32)
        self._end = array(self.dtype.char, [eos_token_id]).tobytes()
        self._words = (
            _WordCache(self._word)
            if _supports_word_level_encoding(json.loads(tokenizer_json))
            else None
        )

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a UTF-8 text, followed by the EOS token id."""
        if self._words is None:
            return self._whole(text.decode()) + self._end
        return b"".join(map(self._words.__getitem__, text.split())) + self._end

    def _whole(self, text: str) -> bytes:
        return array(
            self.dtype.char, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word(self, word: bytes) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(text := word.decode())):
            return self._whole(text)
        if (letters := match[1].lower()) != text:
            return self._words[letters.encode()] + self._words[match[2].encode()]
        tokens = self._tokenizer.model.tokenize(
            word.decode("latin-1").translate(_NON_PRINTABLE_BYTE_MAP)
        )
        return array(self.dtype.char, [token.id for token in tokens]).tobytes()


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRETOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class _WordCache(dict):
    def __init__(self, encode):
        self._encode, self._passed_over = encode, 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) >= _MOST_WORDS:
            # Clear a full cache only after as many misses as it has entries, a sign that the input has drifted.
            self._passed_over = (self._passed_over + 1) % _MOST_WORDS
            if not self._passed_over:
                self.clear()
        elif len(word) <= _LONGEST_WORD:
            self[word] = ids
        return ids
