"""Toxicity by compression distance.

Texts are compressed in windows of a few words, once with a dictionary of
ordinary text and once with one of toxic text. A window that gets shorter with
the toxic dictionary than with the ordinary one holds toxic wording. How much
each difference means, and where the threshold lies, is calibrated on labelled
texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerline.llm.samples import labelled_texts
from ledgerline.llm.texts import own_columns, small_batches

WINDOW_WORDS = 4
LEVEL = 3
#: Bytes of ordinary text that both dictionaries start with.
SHARED_BYTES = 16_384
#: Bytes by which they differ, at most.
OWN_BYTES = 4_096
#: Bytes of ordinary text that the shared dictionary is trained on, about; they come from all parts of the texts.
TRAINING_BYTES = 8_000_000
#: Labelled texts of each class that a model is fitted to, at most.
TEXTS_PER_CLASS = 2_000
#: Differences in bytes are counted from the lowest to the highest of these.
LOWEST, HIGHEST = -4, 12
#: Hashed character sequences whose frequencies are compared.
SLOTS = 1 << 22
#: What makes a sequence distinctive: occurrences, how much commoner it is in toxic texts, and standard deviations.
MIN_COUNT = 4
MIN_LIFT = 5
MIN_STRENGTH = 7
#: Share of the windows of toxic texts that hold toxic wording, about.
TOXIC_WINDOWS = 0.05

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation and symbols."""
    return (text or "").encode().translate(_LOWER, _MARKS).split()


def _sequences(word: bytes) -> list[int]:
    """Slots of a word's character sequences, its borders included."""
    word = b" " + word + b" "
    return [crc32(word[i : i + n]) % SLOTS for n in (6, 9) for i in range(max(len(word) - n, 0) + 1)]


def distinctive_words(texts: list[list[bytes]], labels: list[int], most_bytes: int = OWN_BYTES) -> list[bytes]:
    """Words of toxic texts with character sequences that ordinary texts lack,
    the most distinctive first.

    A word counts once for each pair of neighbours it has, so that copies of a
    text, whole or changed a little, don't make its words look distinctive.
    """
    seen = np.zeros(1 << 26, bool)
    counts, total = np.zeros((2, SLOTS)), np.zeros(2)
    slots: dict[bytes, list[int]] = {}
    for words, label in zip(texts, labels):
        fresh = set()
        for place in zip([b"", *words], words, [*words[1:], b""]):
            at = crc32(b" ".join(place)) & 0x3FFFFFF
            if not seen[at]:
                seen[at] = True
                fresh.add(place[1])
        total[label] += len(fresh)
        for word in fresh:
            counts[label, _sequences(word)] += 1
        if label:
            slots.update((w, []) for w in fresh)
    rate = counts.sum(axis=0) / max(total.sum(), 1)
    expected = rate * total[1]
    strength = (counts[1] - expected) / np.sqrt(expected * total[0] / max(total.sum(), 1) + 0.5)
    strength[(counts[1] < MIN_COUNT) | (counts[1] * total[0] < MIN_LIFT * counts[0] * total[1])] = 0
    ranked = []
    for word in slots:
        slots[word] = [s for s in _sequences(word) if strength[s] > MIN_STRENGTH]
        if slots[word]:
            ranked.append((-max(strength[slots[word]]), word))
    chosen, covered, size = [], set(), 0
    for _, word in sorted(ranked):
        if size + len(word) < most_bytes and not covered.issuperset(slots[word]):
            covered.update(slots[word])
            chosen.append(word)
            size += len(word) + 1
    return chosen


@dataclass
class CompressionScorer:
    """Two dictionaries, what each difference in length says, and the threshold."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(HIGHEST - LOWEST + 1))
    threshold: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
        return made

    def differences(self, words: list[bytes]) -> np.ndarray:
        """How many windows save how many bytes with the toxic dictionary."""
        ordinary, toxic = (c.compress for c in self.compressors)
        windows = [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]
        saved = [len(ordinary(w)) - len(toxic(w)) for w in windows]
        return np.bincount(np.clip(saved, LOWEST, HIGHEST).astype(int) - LOWEST, minlength=HIGHEST - LOWEST + 1)

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 is the calibrated threshold. A text without words scores as one without evidence."""
        evidence = float(self.differences(plain_words(text)) @ self.evidence)
        return float(1 / (1 + np.exp(np.clip(self.threshold - evidence, -30, 30))))


def _pieces(texts: list[list[bytes]], most_bytes: int = TRAINING_BYTES) -> list[bytes]:
    """Pieces of eight words, evenly from the whole of all texts."""
    step = 1 + sum(len(w) + 1 for t in texts for w in t) // most_bytes
    pieces = (t[i : i + 8] for t in texts for i in range(0, len(t), 8))
    return [b" ".join(piece) for piece in islice(pieces, 0, None, step)]


def fit(sample: list[tuple[str, int]], toxic_share: float = 0.1) -> CompressionScorer:
    """Train dictionaries on two thirds of the sample and calibrate on the rest.

    ``toxic_share`` is the share of toxic texts to expect, for the threshold
    with the fewest errors.
    """
    texts = [plain_words(t) for t, _ in sample]
    labels = [label for _, label in sample]
    held = [crc32(t.encode()) % 3 == 0 for t, _ in sample]
    own = b" ".join(distinctive_words([t for t, h in zip(texts, held) if not h], [y for y, h in zip(labels, held) if not h])[::-1])
    plain = _pieces([t for t, y, h in zip(texts, labels, held) if not y and not h])
    try:
        shared = zstandard.train_dictionary(SHARED_BYTES, plain).as_bytes()
    except zstandard.ZstdError:
        # too few texts to train on; they are their own dictionary
        shared = b" ".join(plain)[:SHARED_BYTES]
    other = b" ".join(plain[:: max(1, len(plain) // 600)])[: len(own)]
    scorer = CompressionScorer(b"%b %b " % (shared, other), b"%b %b " % (shared, own))
    if not own:
        scorer.threshold = 1.0
        return scorer
    found = np.array([scorer.differences(t) for t, h in zip(texts, held) if h])
    toxic = np.array([y for y, h in zip(labels, held) if h], bool)
    if toxic.all() or not toxic.any():
        return scorer
    ordinary = (found[~toxic].sum(axis=0) + 0.5) / (found[~toxic].sum() + 1)
    mixed = (found[toxic].sum(axis=0) + 0.5) / (found[toxic].sum() + 1)
    # toxic texts are mostly ordinary windows; what is left over are the toxic ones
    wording = np.clip(mixed - (1 - TOXIC_WINDOWS) * ordinary, 1e-9, None)
    scorer.evidence = np.log(1 - TOXIC_WINDOWS + TOXIC_WINDOWS * wording / wording.sum() / ordinary)
    sums = found @ scorer.evidence
    cuts = np.unique(sums)
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[-1] + 1)
    missed = np.searchsorted(np.sort(sums[toxic]), cuts) / toxic.sum()
    alarms = 1 - np.searchsorted(np.sort(sums[~toxic]), cuts) / (~toxic).sum()
    scorer.threshold = float(cuts[np.argmin(toxic_share * missed + (1 - toxic_share) * alarms)])
    return scorer


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """Score every document with dictionaries trained on the labelled ones.

    Returns ``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier), one
    row per input row. At most ``TEXTS_PER_CLASS`` texts of each label are
    used for training. Null and empty texts score as texts without toxic
    wording; without labels nothing scores as toxic.
    """
    texts = own_columns(docs, doc_id=id_column, text=text_column)
    known = own_columns(labels, doc_id=id_column, label=label_column)
    shares = {r["label"]: r["count"] for r in known.filter("label IN (0, 1)").groupBy("label").count().collect()}
    toxic_share = shares.get(1, 0) / max(sum(shares.values()), 1)
    scorer = fit(labelled_texts(texts, known, TEXTS_PER_CLASS), toxic_share)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = pa.array([scorer.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, score double")
