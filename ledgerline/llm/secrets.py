"""Secrets in texts: fixed patterns, and a sequence tagger that learns from them.

The patterns find assigned credentials, access keys and long hexadecimal
strings. A linear-chain conditional random field tags tokens as begin, inside
or outside of a secret by shape, neighbouring words and what kind of text they
stand in. It is trained on the patterns' finds and on made-up secrets of other
forms and under other names, set among ordinary fields, and so adds secrets that
the patterns don't cover.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass
from functools import cached_property, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Fixed patterns, in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32

#: Texts that the tagger is trained on, at most: half with a credential word or access key, half with digits.
TRAINING_TEXTS = 3_000
#: Texts are tagged in blocks of so many tokens, each read with so many tokens before and after it.
BLOCK, OVERLAP = 192, 32
#: Blocks that one training step reads.
TRAINED_TOGETHER = 300
#: Different words whose features and scores are kept at a time.
KEPT_WORDS = 50_000
#: Texts that are held as Python strings at a time.
TEXTS_TOGETHER = 200
#: Made-up examples that the tagger learns from: names of credentials and of
#: ordinary fields, and what stands between a name and its value.
MADE_UP = 3_000
SECRET_NAMES = (
    "pwd", "pass", "passphrase", "passcode", "credential", "auth", "auth_key", "private_key", "access_key", "client_key",
    "Authorization: Bearer", "Bearer", "login key", "db_pass", "-----BEGIN PRIVATE KEY-----",
)
FIELD_NAMES = ("title", "date", "version", "count", "page", "url", "author", "size", "note", "see", "from", "id")
JOINS = (": ", ":", "=", " = ", ' = "', ": '", " is ", " ", "\n")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = 1 << 12

_CREDENTIAL_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+|[^\sA-Za-z0-9+/_.=-]")
_HEX_DIGITS = frozenset("0123456789abcdef")
#: Checksums of what a word's start is added to in the features of the words around it.
_GIVEN = (crc32(b"before "), crc32(b"before that "), crc32(b"after "))
_HEX_MAP = bytes(49 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPAN = "struct<kind: string, start: long, end: long, value_start: long>"


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Finds of the fixed patterns: kind, start, end and where the secret itself begins.

    Sorted by start, then kind. Offsets count code points; the end is exclusive.
    """
    found = []
    low = text.lower()
    if any(w in low for w in _CREDENTIAL_WORDS):
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if b"1" * MIN_HEX in text.encode().translate(_HEX_MAP):
        found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(token: str) -> str:
    """Character classes of a token, runs shortened to one character."""
    classes = ("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in token[:40])
    out = ""
    for c in classes:
        if out[-1:] != c:
            out += c
    return out[:6]


@lru_cache(maxsize=10_000)
def _own_features(shape: str, bits: int, digits: int, different: int, is_hex: bool, is_long: bool) -> tuple[int, ...]:
    named = (
        f"shape {shape}",
        f"length {bits}",
        f"digits {digits} {bits}",
        f"different {different}",
        f"hex {is_hex} {is_long}",
        "always",
        f"text code {bits}",
        f"text prose {bits}",
    )
    return tuple(crc32(f.encode("utf-8", "replace")) % FEATURES for f in named)


class _Words(dict):
    """Numbers of words. ``rows`` has each word's features: six of its own, one
    for each kind of text, and those it gives to the word after it, the second
    after it and the one before it."""

    def __init__(self) -> None:
        self.rows = np.zeros((1 << 12, 11), np.int16)
        self[""]

    def __missing__(self, w: str) -> int:
        size, low = max(len(w), 1), w.lower()
        letters = w.isalpha()
        digits = 0 if letters else sum(c.isdigit() for c in w)
        shape = "a" if letters and w.islower() else _shape(w)
        own = _own_features(shape, size.bit_length(), 4 * digits // size, 8 * len(set(w)) // size, _HEX_DIGITS.issuperset(low), size >= 16)
        start = low[:12].encode("utf-8", "replace")
        if len(self) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[len(self)] = *own, *(crc32(start, given) % FEATURES for given in _GIVEN)
        self[w] = len(self)
        return self[w]

    def number(self, text: str) -> np.ndarray:
        """The text's words, between two empty ones and another."""
        return np.array([0, 0, *map(self.__getitem__, _TOKEN.findall(text)), 0])


def _kind_of_text(text: str) -> str:
    """Code-like texts have braces or semicolons at line ends; others are prose."""
    return "code" if ";\n" in text or "{\n" in text else "prose"


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field over three tags."""

    emission: np.ndarray
    transition: np.ndarray

    def __getstate__(self) -> dict:
        return {"emission": self.emission, "transition": self.transition}

    @cached_property
    def known(self) -> tuple[_Words, list[np.ndarray]]:
        """Words met so far and their scores, which go with the tagger when a task ends."""
        return _Words(), [np.zeros((0, 5, 3), np.float32)]

    def _scored_words(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The words of each text by number. For each number: the scores of the word in code
        and in prose, and those it gives to the word after it, the second after it and the one before it."""
        if len(self.known[0]) > KEPT_WORDS:
            del self.known
        words, scores = self.known
        numbers = [words.number(t) for t in texts]
        fresh = words.rows[len(scores[0]) : len(words)]
        if len(fresh):
            each = self.emission[fresh]
            own = each[:, :6].sum(axis=1)
            parts = [own + each[:, 6], own + each[:, 7], each[:, 8], each[:, 9], each[:, 10]]
            scores[0] = np.concatenate([scores[0], np.stack(parts, axis=1).astype(np.float32)])
        return numbers, scores[0]

    def decode(self, scores: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest tags (Viterbi) of padded blocks (token, block, tag).

        The ``first`` block of a text begins after an outside token, others after any.
        """
        scores = np.ascontiguousarray(scores.transpose(0, 2, 1))
        best = scores[0] + np.where(first, self.transition[OUTSIDE][:, None], 0)
        back = np.zeros(scores.shape, np.int8)
        steps, shortest = self.transition[:, :, None], lengths.min()
        for t in range(1, len(scores)):
            outside, begin, inside = best[:, None] + steps
            most = np.maximum(outside, begin)
            back[t] = np.where(inside > most, INSIDE, begin > outside)
            ahead = np.maximum(most, inside) + scores[t]
            best = ahead if t < shortest else np.where(t < lengths, ahead, best)
        tags = np.zeros((len(scores), len(lengths)), np.int8)
        state, each = best.argmax(axis=0), np.arange(len(lengths))
        for t in range(len(scores) - 1, -1, -1):
            tags[t] = np.where(t < lengths, state, OUTSIDE)
            state = np.where(t < lengths, back[t, state, each], state)
        return tags

    def tags(self, texts: list[str]) -> list[np.ndarray]:
        """A tag for every token of each text."""
        numbers, known = self._scored_words(texts)
        scores, blocks, at = [], [], 0
        for i, (text, n) in enumerate(zip(texts, numbers)):
            size = len(n) - 3
            kind = 0 if _kind_of_text(text) == "code" else 1
            scores.append(known[n[2:-1], kind] + known[n[1:-2], 2] + known[n[:-3], 3] + known[n[3:], 4])
            for start in range(0, size, BLOCK):
                a, b = max(0, start - OVERLAP), min(size, start + BLOCK + OVERLAP)
                blocks.append((at + a, b - a, a == 0, at + start, min(BLOCK, size - start), start - a))
            at += size
        flat = np.zeros(at, np.int8)
        if blocks:
            all_scores = np.concatenate(scores)
            # blocks of about the same length together, so that little is padded
            blocks.sort(key=lambda b: b[1])
            for k in range(0, len(blocks), 500):
                some = blocks[k : k + 500]
                begin, lengths, first = (np.array(c) for c in list(zip(*some))[:3])
                places = np.minimum(begin + np.arange(lengths.max())[:, None], at - 1)
                found = self.decode(all_scores[places], lengths, first)
                for j in np.flatnonzero(found.any(axis=0)):
                    _, _, _, to, n, skip = some[j]
                    flat[to : to + n] = found[skip : skip + n, j]
        return np.split(flat, np.cumsum([len(n) - 3 for n in numbers])[:-1])

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Character spans tagged as secrets in each text."""
        out: list[list[tuple[int, int]]] = [[] for _ in texts]
        for found, text, tags in zip(out, texts, self.tags(texts) if texts else []):
            if not tags.any():
                continue
            for token, tag in zip(_TOKEN.finditer(text), tags.tolist()):
                if tag == INSIDE and found:
                    found[-1] = (found[-1][0], token.end())
                elif tag != OUTSIDE:
                    found.append(token.span())
        return out


def _made_up_secret(rng: random.Random) -> str:
    """A key, a password with numbers and a symbol, or words joined by hyphens."""
    def some(characters: str, low: int, high: int) -> str:
        return "".join(rng.choices(characters, k=rng.randint(low, high)))

    kind = rng.random()
    if kind < 0.4:
        return some(string.ascii_letters + string.digits + "+/", 12, 64)
    if kind < 0.7:
        parts = [some(string.ascii_letters, 2, 6), some(string.digits, 1, 4), some(string.ascii_lowercase, 1, 5), some("&!$#@%*_", 1, 1)]
        return "".join(parts) + some(string.digits, 0, 2)
    return "-".join(some(string.ascii_lowercase, 4, 8) for _ in range(rng.randint(3, 5)))


def _ordinary_value(rng: random.Random, words: list[str]) -> str:
    number = rng.randint(0, 3000)
    return rng.choice([rng.choice(words), str(number), f"{number}-0{number % 9 + 1}-1{number % 8}", f"https://{rng.choice(words)}.org/{number}", f"{number % 9}.{number % 7}"])


def made_up_examples(texts: list[str], n: int = MADE_UP, seed: int = 0) -> list[tuple[str, list[tuple[int, int]]]]:
    """Passages of ``texts`` with a named value put into each, half of them secrets, and where the secrets are."""
    rng = random.Random(seed)
    out = []
    for text in rng.choices(texts, k=n) if texts else []:
        at = rng.randrange(len(text) + 1)
        words = text[at : at + 400].split()[1:-1]
        if len(words) < 4 or pattern_spans(" ".join(words)):
            continue
        half = " ".join(words[: len(words) // 2])
        is_secret = rng.random() < 0.5
        name = rng.choice(SECRET_NAMES if is_secret else FIELD_NAMES)
        start = f"{half} {name}{rng.choice(JOINS)}"
        value = _made_up_secret(rng) if is_secret else _ordinary_value(rng, words)
        whole = f"{start}{value} {' '.join(words[len(words) // 2 :])}"
        out.append((whole, [(len(start), len(start) + len(value))] if is_secret else []))
    return out


def _training_blocks(examples: list[tuple[str, list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and tags of all tokens of texts with known secrets, in padded blocks, and the blocks' lengths."""
    words = _Words()
    numbers = [words.number(text) for text, _ in examples]
    rows = words.rows
    features, tags = [], []
    for (text, secret), n in zip(examples, numbers):
        kind = 6 if _kind_of_text(text) == "code" else 7
        own = rows[n[2:-1]]
        idx = np.column_stack([own[:, :6], own[:, kind], rows[n[1:-2], 8], rows[n[:-3], 9], rows[n[3:], 10]])
        tag = np.zeros(len(idx), np.int8)
        if secret:
            spans = np.array([m.span() for m in _TOKEN.finditer(text)])
            for a, b in reversed(secret):
                hit = np.flatnonzero((spans[:, 0] < b) & (a < spans[:, 1]))
                tag[hit], tag[hit[:1]] = INSIDE, BEGIN
        for at in range(0, len(idx), BLOCK):
            features.append(idx[at : at + BLOCK])
            tags.append(tag[at : at + BLOCK].copy())
            # a block begins after an outside token
            tags[-1][:1] = np.minimum(tags[-1][:1], BEGIN)
    lengths = np.array([len(t) for t in tags], np.int64)
    padded = np.zeros((len(tags), BLOCK, 10), np.int16), np.zeros((len(tags), BLOCK), np.int8)
    for i, (f, t) in enumerate(zip(features, tags)):
        padded[0][i, : len(f)], padded[1][i, : len(t)] = f, t
    return *padded, lengths


def train(texts: list[str], steps: int = 90, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
    """Fit a tagger by maximum likelihood to the fixed patterns' finds in ``texts`` and to made-up secrets.

    Every step reads other blocks of the texts, in turn.
    """
    found = [(text, [(s[3], s[2]) for s in pattern_spans(text)]) for text in texts]
    all_idx, all_tags, all_lengths = _training_blocks(found + made_up_examples(texts))
    tagger = Tagger(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    # an inside tag can't follow an outside one
    tagger.transition[OUTSIDE, INSIDE] = -1e3
    if not all_tags.any():
        tagger.emission[crc32(b"always") % FEATURES, OUTSIDE] = 1e2
        return tagger
    order = np.random.default_rng(0).permutation(len(all_tags))
    parts = np.array_split(order, -(-len(order) // TRAINED_TOGETHER))
    squares = np.full((FEATURES, 3), 1e-8), np.full((3, 3), 1e-8)
    for turn in range(max(steps, len(parts))):
        part = parts[turn % len(parts)]
        idx, lengths = all_idx[part], all_lengths[part]
        n, most = idx.shape[:2]
        real = np.arange(most) < lengths[:, None]
        gold = np.eye(3)[all_tags[part]] * real[:, :, None]
        pairs = np.einsum("ita,itb->ab", gold[:, :-1], gold[:, 1:]) + np.outer([1, 0, 0], gold[:, 0].sum(axis=0))
        scores = tagger.emission[idx].sum(axis=2)
        ahead = np.empty((n, most, 3))
        behind = np.zeros((n, most, 3))
        ahead[:, 0] = tagger.transition[OUTSIDE] + scores[:, 0]
        for t in range(1, most):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + tagger.transition, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(most - 2, -1, -1):
            step = np.logaddexp.reduce(tagger.transition + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        likely = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        joint = ahead[:, :-1, :, None] + tagger.transition + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        expected = (np.exp(joint - total[:, None, None, None]) * real[:, 1:, None, None]).sum(axis=(0, 1))
        expected += np.outer([1, 0, 0], likely[:, 0].sum(axis=0))
        missing = (gold - likely)[real]
        used = idx[real].ravel()
        slope = np.column_stack([np.bincount(used, np.repeat(missing[:, k], idx.shape[2]), FEATURES) for k in range(3)])
        for weights, g, s in ((tagger.emission, slope / n, squares[0]), (tagger.transition, (pairs - expected) / n, squares[1])):
            g = g - decay * np.where(weights < -1e2, 0, weights)
            s += g * g
            weights += rate * g / np.sqrt(s)
    return tagger


def training_texts(docs: DataFrame, text_column: str = "text", most: int = TRAINING_TEXTS) -> list[str]:
    """Texts to train on: by hash, half of them with credential words, half with any digits."""
    text = docs.select(F.col(f"`{text_column}`").alias("text")).filter("text IS NOT NULL")
    likely = F.lower("text").rlike("|".join(_CREDENTIAL_WORDS)) | F.contains("text", F.lit("AKIA"))
    rows = []
    for part in (text.filter(likely), text.filter(~likely & F.col("text").rlike("[0-9]{3}"))):
        # the hashes alone are compared, and the few texts chosen are then fetched
        hashes = part.select(F.xxhash64("text").alias("hash")).distinct().orderBy("hash").limit(most // 2)
        rows += text.withColumn("hash", F.xxhash64("text")).join(F.broadcast(hashes), "hash").dropDuplicates(["hash"]).collect()
    return sorted({r["text"] for r in rows})


def text_secrets(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int, int]]]:
    """All secrets of each text: kind, start, end and where the secret itself begins.

    Finds of the fixed patterns always stay; tagged spans are added where they
    don't overlap one.
    """
    out = []
    for text, tagged in zip(texts, tagger.spans(texts)):
        spans = pattern_spans(text)
        free = [(TAGGED, a, b, a) for a, b in tagged if not any(s[1] < b and a < s[2] for s in spans)]
        out.append(sorted(spans + free, key=lambda s: s[1]) if free else spans)
    return out


def find_secrets(tagger: Tagger, text: Column) -> Column:
    """The secrets of a text column as an array of ``SPAN``, by start, then kind. A null text has none."""

    def run(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column), TEXTS_TOGETHER):
            found = text_secrets(tagger, [t or "" for t in column.slice(at, TEXTS_TOGETHER).to_pylist()])
            out += [[dict(zip(("kind", "start", "end", "value_start"), s)) for s in spans] for spans in found]
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, f"array<{SPAN}>")(text)


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (an array of ``SPAN``) for every row of ``docs``."""
    tagger = train(training_texts(docs, text_column))
    return docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), find_secrets(tagger, F.col(f"`{text_column}`")).alias("spans")
    )


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; the names of credentials stay.

    ``n_chars``, where there is such a column, follows the new text.
    """
    tagger = train(training_texts(docs, text_column))

    def clear(text: str, found: list[tuple[str, int, int, int]]) -> str:
        pieces, at = [], 0
        for start, end in sorted((s[3], s[2]) for s in found):
            if start >= at:
                pieces += [text[at:start], mark]
            at = max(at, end)
        return "".join([*pieces, text[at:]])

    def run(column: pa.Array) -> pa.Array:
        done = []
        for at in range(0, len(column), TEXTS_TOGETHER):
            part = column.slice(at, TEXTS_TOGETHER)
            texts = part.to_pylist()
            found = text_secrets(tagger, [t or "" for t in texts])
            if any(found):
                part = pa.array([clear(t, f) if f else t for t, f in zip(texts, found)], column.type)
            done.append(part)
        return pa.concat_arrays(done) if done else column

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    text = F.col(f"`{text_column}`")
    clean = docs.withColumn(text_column, F.arrow_udf(run, "string")(text))
    if "n_chars" in docs.columns and text_column != "n_chars":
        length = F.when(text.isNull(), F.col("n_chars")).otherwise(F.char_length(text))
        clean = clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean
