"""Token ids of whole texts through a cache of words.

For a tokenizer that drops white space and never joins tokens across it, the
ids of a text are the ids of its words, one after another. Most words of a
corpus are repeats, so looking words up is much cheaper than tokenizing texts.
"""

from __future__ import annotations

import ctypes
import gc
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words remembered until a task ends, the first that come; about 30 MB in each Python worker.
KNOWN_WORDS = 150_000
#: Symbols that are always tokens of their own behind letters.
TRAILING = ".,!?;:*#&%$|"
#: Characters that Python takes for white space and the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Stands for the end of a word inside a merge table.
END = "\0"


class Words(dict):
    """Ids by word; ``rare`` holds words that are remembered for one batch only."""

    rare: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.rare[word]


def give_back_memory() -> None:
    """Return what this worker no longer uses to the system, as Spark keeps it for other tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def narrow_ids(ids: bytes) -> bytes:
    """32-bit ids as 16-bit ones, if they all fit."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max(initial=0) < 1 << 16 else ids


def read_ids(ids: bytes, length: int) -> np.ndarray:
    """``length`` ids of either width."""
    return np.frombuffer(ids, f"<u{len(ids) // length}" if length else "<u4")


def merge_table(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges for runs of letters or of symbols that end in ``END``.

    Its token numbers follow the order of its merges, which is all that a
    byte-pair encoding needs, and this form encodes single words much faster.
    """
    # printable bytes are shown as themselves, the others by the characters after them
    characters = sorted(ByteLevel.alphabet())
    shown = {c: ord(c) for c in characters if ord(c) < 256}
    shown.update(zip(characters[len(shown) :], sorted(set(range(256)) - set(shown.values()))))
    ranks = {}
    for token, number in tokenizer.get_vocab().items():
        word, end = (token[:-4], END) if token.endswith("</w>") and token != "</w>" else (token, "")
        if all(c in shown for c in word):
            ranks[bytes(shown[c] for c in word) + end.encode()] = number
    return tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Ids as bytes (little-endian unsigned 32-bit numbers) for texts."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.merges = merge_table(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        # texts with these are tokenized as they are
        self.special = [*NOT_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")
        self.known = Words()

    @staticmethod
    @lru_cache(maxsize=2)
    def load(tokenizer_path: str) -> "WordIds":
        return WordIds(tokenizer_path)

    def forget(self) -> None:
        """Drop the remembered words. Spark keeps a worker for later tasks, which may need its memory."""
        self.known = Words()
        give_back_memory()

    def encode(self, text: str) -> bytes:
        """Ids of one text, straight from the tokenizer."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of single words. Letters with symbols behind them, which is nearly
        all, go through the merge table together."""
        found, plain, parts, runs = {}, [], [], []
        for word in words:
            stem = word.rstrip(TRAILING)
            low = stem.lower()
            # a final sigma is the one lower case that depends on a letter's place, and not in the tokenizer
            if low.isalpha() and "\u03c2" not in low:
                plain.append(word)
                runs.append(low)
                if len(stem) < len(word):
                    runs.append(word[len(stem) :])
                parts.append(len(runs))
            else:
                found[word] = self.encode(word)
        if plain:
            joined = unicodedata.normalize("NFC", END.join(runs)) + END
            ids = np.array(self.merges.encode_ordinary(joined), "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            data, stops = ids.tobytes(), (4 * ends[np.array(parts) - 1]).tolist()
            found.update(zip(plain, (data[a:b] for a, b in zip([0, *stops], stops))))
        return found

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        split = [(t or "").split() for t in texts]
        new = self._words(set().union(*split).difference(self.known))
        if len(self.known) + len(new) <= KNOWN_WORDS:
            self.known.update(new)
        else:
            self.known.rare = new
        find = self.known.__getitem__
        return [
            self.encode(text) if text and any(s in text for s in self.special) else b"".join(map(find, words))
            for text, words in zip(texts, split)
        ]
