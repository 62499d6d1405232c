"""Tokenizer for whole texts that encodes each distinct word once per worker."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

# Unicode white space, as tokenizers see it (Python's own \s also holds the separators U+001C to U+001F).
_RARE_SPACE = "\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = f" \n{_RARE_SPACE}"
# A word with the space before it, or white space that belongs to no word.  Byte-level and word-end
# tokenizers never merge across these borders, so the pieces' ids add up to the ids of the text.
_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Latin letters and ASCII signs after them; neither tokenizer merges the two.  An apostrophe may start an ending ('s).
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

# Marks the borders between pieces.  In texts without what _UNEVEN finds, every line feed is a piece, and every
# space starts one.
_BORDER = "\x1f"
_UNEVEN = rf"[{_RARE_SPACE}{_BORDER}]|[ \n]{{3}}|[ \n]{{2}}\z"

#: A worker holds up to about twice as many words; others were not met for long and are too rare to be worth their memory.
CACHED_WORDS = 200_000
LONGEST_CACHED = 64


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printed]
    return {byte: chr(256 + place) for place, byte in enumerate(others)}


class WordCachedEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without adding special tokens.

    Splitting a text into words and joining their ids is several times faster
    than encoding the text, as most words were seen before; this dictionary
    holds their ids.  New words of Latin letters go straight to the tokenizer's
    vocabulary, others through all its steps, and texts that hold the string of
    a special token are encoded whole.  The number of words held is bounded, beside
    those of the texts in hand.
    """

    def __init__(self, path: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._word_ends = bool(self._model.end_of_word_suffix)  # such vocabularies are lower case and without spaces

    def _in_all_steps(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _letters_only(self, word: str) -> bytes:
        if self._word_ends:
            word = word.lstrip(" ").lower()
        # ASCII letters stand for themselves.
        in_bytes = word.replace(" ", self._letters[32]) if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(in_bytes)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD(word)
        if plain and plain[2]:
            return self[plain[1]] + self[plain[2]]  # held in parts, which many words share
        ids = self._older.get(word)
        if ids is None:
            ids = self._letters_only(word) if plain else self._in_all_steps(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def _make_room(self) -> None:
        """Let go of words that were not met since this was last needed."""
        if len(self) > CACHED_WORDS:
            self._older = dict(self)
            self.clear()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return self._in_all_steps(text)
        self._make_room()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """What ``encode`` gives for each text; each distinct word of them all is looked up once."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        self._make_room()
        uneven = pc.match_substring_regex(pa.array(texts, pa.string()), _UNEVEN).to_pylist()
        alone = [odd or any(token in text for token in self._special) for odd, text in zip(uneven, texts)]
        marked = pa.array(["" if own else text.replace(" ", f"{_BORDER} ").replace("\n", f"{_BORDER}\n{_BORDER}")
                           for own, text in zip(alone, texts)], pa.string())
        pieces = pc.split_pattern(marked, _BORDER)
        words = pieces.values.dictionary_encode()
        ids = pa.array([self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        borders = np.frombuffer(ends, dtype=np.int64)[pieces.offsets.to_numpy()].tolist() if data else [0] * (len(texts) + 1)
        joined = data.to_pybytes() if data else b""
        return [self.encode(text) if own else joined[a:b] for own, text, a, b in zip(alone, texts, borders, borders[1:])]


@functools.cache
def encoder(path: str) -> WordCachedEncoder:
    """The worker's encoder for a tokenizer file; its cache serves later tasks too."""
    return WordCachedEncoder(path)


def groups_of_texts(batches: Iterable, characters: int = 4_000_000) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of consecutive rows of Arrow batches with columns id and text, a bounded
    number of characters at a time (one text at least).  NULL text counts as empty."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= characters:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts
