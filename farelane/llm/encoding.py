"""Tokenizer files and encoding that does each distinct word once.

Vocabularies that discard white space give a text the tokens of its words, one
word after another. For these, a slice of texts is cut into words, each
distinct word is encoded once, and the results are looked up. Other
vocabularies get whole texts.

Nearly all words are Latin letters only. The library's text rules turn these letter
by letter into symbols of the vocabulary; with the letters' symbols at hand, such words
go to its BPE model directly.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.words import split_words

# Words remembered by one Python worker; beyond it, it starts afresh.
CACHED_WORDS = 700_000
# A letter followed by one of these marks always ends a token.
AFTER_LETTER = r"(\p{L})([,.!?;:#$%&*])"
# Letters of the Latin blocks of Unicode.
LATIN = [chr(c) for c in range(0x250) if chr(c).isalpha()]


def letter_symbols(model) -> dict[int, str]:
    """The vocabulary's symbols for each Latin letter, as a table for ``str.translate``.

    Letters that the text rules split or drop are left out. Empty if words of
    letters are not treated letter by letter.
    """
    if not model.normalizer or not model.pre_tokenizer:
        return {}
    table = {}
    for letter in LATIN:
        pieces = model.pre_tokenizer.pre_tokenize_str(model.normalizer.normalize_str(letter))
        if len(pieces) == 1:
            table[ord(letter)] = pieces[0][0]
    letters = "".join(map(chr, table))
    words = [letters[i : i + n] for n in (1, 2, 7, 30) for i in range(0, len(letters), n)]
    whole = [e.ids for e in model.encode_batch_fast(words, add_special_tokens=False)]
    return table if whole == [[t.id for t in model.model.tokenize(w.translate(table))] for w in words] else {}


class Encoder:
    """Token ids of texts by one vocabulary file, ``.json`` or ``.model``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._symbols: dict[int, str] = {}
        self._special: list[str] = []
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self._special = [t.content for t in model.get_added_tokens_decoder().values()]
            self._symbols, self._tokenize = letter_symbols(model), model.model.tokenize
            self._of_letters = re.compile(f"[{''.join(map(chr, self._symbols))}]+").fullmatch if self._symbols else None
        self._known: dict[str, int] = {}
        self._forget()
        whole, parts = self._encode([" Ab,  c'll\n\td1. \r\n\u00e9&&& $x", "Ab", ",", "c'll", "d1", ".", "\u00e9", "&&&", "$x"]), []
        for part in whole[1:]:
            parts += part
        self.by_word = whole[0] == parts
        # Whether "Word" and "word" have the same tokens.
        self._ignores_case = bool(self._symbols) and all(self._symbols.get(c) == self._symbols.get(c + 32) for c in range(ord("A"), ord("Z") + 1))

    def _forget(self) -> None:
        self._known.clear()
        # Tokens of all words one after another, and where each word's tokens end.
        self._ids, self._used, self._ends = np.empty(1 << 16, np.uint16), 0, np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if not self._symbols:
            return self._encode(words)
        coded = [[t.id for t in self._tokenize(w.translate(self._symbols))] if self._of_letters(w) else None for w in words]
        others = iter(self._encode([w for w, c in zip(words, coded) if c is None]))
        return [next(others) if c is None else c for c in coded]

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Number of each word in the store of encoded words."""
        number = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(number < 0)
        if self._known and len(self._known) + len(missing) > CACHED_WORDS:
            self._forget()
            number, missing = np.empty(len(words), np.int64), np.arange(len(words))
        number[missing] = np.arange(len(missing)) + len(self._known)
        new, sizes = [words[i] for i in missing.tolist()], []
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        for start in range(0, len(new), 20_000):
            coded = self._encode_words(new[start : start + 20_000])
            sizes += map(len, coded)
            flat = np.fromiter(chain.from_iterable(coded), np.uint32)
            if len(flat) and flat.max() > np.iinfo(self._ids.dtype).max:
                self._ids = self._ids.astype(np.uint32)
            while self._used + len(flat) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
            self._ids[self._used : self._used + len(flat)] = flat
            self._used += len(flat)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        return number

    def _places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts of each text, then each word's place and length in the store."""
        spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), AFTER_LETTER, r"\1 \2")
        if self._ignores_case:
            lower = pc.ascii_lower(spaced)
            # Strings that stand for special tokens keep their meaning, and others do not take it on.
            if not any(pc.any(pc.match_substring(lower, s)).as_py() for s in self._special):
                spaced = lower
        starts, words = split_words(spaced)
        coded = words.dictionary_encode()
        number, ends = self._look_up(coded.dictionary.to_pylist()), self._ends
        which = coded.indices.to_numpy()
        return starts, ends[number][which], (ends[number + 1] - ends[number])[which]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not self.by_word:
            return np.array([len(ids) for ids in self._encode(pc.fill_null(texts, "").to_pylist())], np.int64)
        starts, _, length = self._places(texts)
        total = np.concatenate([[0], np.cumsum(length)])
        return total[starts[1:]] - total[starts[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the tokens of all texts in order."""
        if not self.by_word:
            coded = self._encode(pc.fill_null(texts, "").to_pylist())
            return np.array([len(ids) for ids in coded], np.int64), np.fromiter((i for ids in coded for i in ids), np.uint32)
        starts, place, length = self._places(texts)
        total = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(place - total[:-1], length) + np.arange(total[-1])
        return total[starts[1:]] - total[starts[:-1]], self._ids[at].astype(np.uint32)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a file, made once in each Python worker."""
    return Encoder(path)
