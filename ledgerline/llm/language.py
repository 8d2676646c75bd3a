"""Language of texts, by a bidirectional gated recurrent network over bytes.

The network reads segments of a text forwards and backwards and gives every
byte a probability for each language; a text has the mean over all its bytes.
It is trained with numpy, by backpropagation through time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.sources.tables import materialize

#: Language of texts without a letter.
UNDETERMINED = "und"
#: The network is trained on so many different texts of each language, at most, from each
#: of so many parts; and on so many segments of each text.
TEXTS_PER_PART, PARTS = 10, 60
SEGMENTS_PER_TEXT = 6
#: Bytes that the network reads in a row.
SEGMENT = 64
#: Numbers that it remembers in each direction.
HIDDEN = 8
#: Segments read together, in training and in use.
TRAINED_TOGETHER, READ_TOGETHER = 128, 2_048
TRAINING_STEPS = 400


def _read(segments: np.ndarray, table: np.ndarray, memory: np.ndarray, steps: list | None = None) -> np.ndarray:
    """What one direction remembers after each byte of ``segments`` (bytes by segments).

    ``table`` has what each byte adds to the two gates and to the candidate,
    ``memory`` what the last state adds. What training needs of each step is
    appended to ``steps``.
    """
    length, count = segments.shape
    size = memory.shape[1]
    state = np.zeros((count, size), np.float32)
    states = np.empty((length, count, size), np.float32)
    # the logistic function of the gates is taken by the hyperbolic tangent of half their input
    inputs = table[0] * np.float32(0.5), table[1] * np.float32(0.5), table[2]
    recurrent = memory[0] * np.float32(0.5), memory[1] * np.float32(0.5), memory[2]
    for t in range(length):
        keep, reset, candidate = (np.take(i, segments[t], axis=0) for i in inputs)
        for gate, own in ((keep, recurrent[0]), (reset, recurrent[1])):
            gate += state @ own
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
        recalled = state @ recurrent[2]
        candidate += reset * recalled
        np.tanh(candidate, out=candidate)
        if steps is not None:
            steps.append((state, keep, reset, candidate, recalled))
        state = np.subtract(state, candidate, out=states[t])
        state *= keep
        state += candidate
    return states


def _gradients(segments: np.ndarray, memory: np.ndarray, steps: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the memory weights, given those of the states."""
    of_memory = np.zeros_like(memory)
    of_inputs = np.empty((3, *wanted.shape), np.float32)
    carried = np.zeros_like(wanted[0])
    for t in range(len(segments) - 1, -1, -1):
        state, keep, reset, candidate, recalled = steps[t]
        carried = carried + wanted[t]
        inner = carried * (1 - keep) * (1 - candidate**2)
        of_inputs[0, t] = carried * (state - candidate) * keep * (1 - keep)
        of_inputs[1, t] = inner * recalled * reset * (1 - reset)
        of_inputs[2, t] = inner
        carried = carried * keep
        for i, back in enumerate((of_inputs[0, t], of_inputs[1, t], inner * reset)):
            of_memory[i] += state.T @ back
            carried += back @ memory[i].T
    ones = np.zeros((256, segments.size), np.float32)
    ones[segments.ravel(), np.arange(segments.size)] = 1
    return ones @ of_inputs.reshape(3, segments.size, -1), of_memory


@dataclass
class LanguageNetwork:
    """Weights of both directions (byte table, memory) and of the languages."""

    languages: list[str]
    weights: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        if not self.weights:
            rng = np.random.default_rng(0)
            shapes = [(3, 256, HIDDEN), (3, HIDDEN, HIDDEN)] * 2 + [(len(self.languages), 2 * HIDDEN)]
            self.weights = [(rng.normal(size=s) * 0.3).astype(np.float32) for s in shapes] + [np.zeros((len(self.languages), 1), np.float32)]

    def label(self, segments: np.ndarray, steps: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of every byte, and the states of both directions that tell them.

        ``segments`` has one row per segment; the probabilities are languages
        by bytes, all first bytes before all second ones.
        """
        table, memory, back_table, back_memory, out, bias = self.weights
        across = np.ascontiguousarray(segments.T)
        forward = _read(across, table, memory, steps[0]).reshape(-1, HIDDEN)
        backward = _read(across[::-1], back_table, back_memory, steps[1])[::-1].reshape(-1, HIDDEN)
        raw = out[:, :HIDDEN] @ forward.T + out[:, HIDDEN:] @ backward.T
        raw += bias
        raw -= raw.max(axis=0)
        np.exp(raw, out=raw)
        raw /= raw.sum(axis=0)
        return raw, forward, backward

    def gradients(self, segments: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over all bytes; zero bytes are padding."""
        steps: tuple[list, list] = ([], [])
        error, forward, backward = self.label(segments, steps)
        across = np.ascontiguousarray(segments.T)
        error[np.tile(languages, SEGMENT), np.arange(segments.size)] -= 1
        error *= (across.ravel() != 0) / np.float32(max(np.count_nonzero(segments), 1))
        back = (error.T @ self.weights[4]).reshape(*across.shape, 2 * HIDDEN)
        of_forward = _gradients(across, self.weights[1], steps[0], back[:, :, :HIDDEN])
        of_backward = _gradients(across[::-1], self.weights[3], steps[1], back[::-1, :, HIDDEN:])
        of_out = np.concatenate([error @ forward, error @ backward], axis=1)
        return [*of_forward, *of_backward, of_out, error.sum(axis=1, keepdims=True)]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty one."""
        lengths = np.array([len(t) for t in texts], np.int64)
        counts = -(-lengths // SEGMENT)
        padded = np.zeros(counts.sum() * SEGMENT, np.uint8)
        for text, start in zip(texts, (np.cumsum(counts) - counts) * SEGMENT):
            padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
        segments, owners = padded.reshape(-1, SEGMENT), np.repeat(np.arange(len(texts)), counts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(segments), READ_TOGETHER):
            some = segments[at : at + READ_TOGETHER]
            found = self.label(some)[0].reshape(-1, SEGMENT, len(some))
            np.add.at(total, owners[at : at + READ_TOGETHER], (found * (some.T != 0)).sum(axis=1).T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-30)


def train(pieces: list[bytes], languages: list[str], steps: int = TRAINING_STEPS, rate: float = 0.02, seed: int = 0) -> LanguageNetwork:
    """Fit a network to segments and their languages (Adam); each language counts alike."""
    network = LanguageNetwork(sorted(set(languages)))
    segments = np.frombuffer(b"".join(p.ljust(SEGMENT, b"\0") for p in pieces), np.uint8).reshape(-1, SEGMENT)
    known = np.array([network.languages.index(x) for x in languages])
    members = [np.flatnonzero(known == i) for i in range(len(network.languages))]
    rng = np.random.default_rng(seed)
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.array([rng.choice(members[i]) for i in rng.integers(0, len(members), TRAINED_TOGETHER)])
        found = network.gradients(segments[rows], known[rows])
        norm = np.sqrt(sum(float((g**2).sum()) for g in found))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(network.weights, found, mean, square):
            g = g / max(norm, 1.0)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def training_segments(known: DataFrame) -> DataFrame:
    """Segments from all over the sampled texts of ``known`` (``doc_id``, ``text``, ``language``).

    Different texts are dealt to ``PARTS`` parts by hash, and those with the
    smallest hashes are chosen in each, so copies of a text can't fill the sample
    and no task sorts all texts of a language. A segment begins at the start of a
    character.
    """
    usable = known.filter("doc_id IS NOT NULL AND language IS NOT NULL AND length(text) > 0")
    first = usable.groupBy("language", F.xxhash64(F.lit(3), "text").alias("hash")).agg(F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("language", F.pmod("hash", F.lit(PARTS))).orderBy("hash"))
    chosen = first.withColumn("place", place).filter(F.col("place") <= TEXTS_PER_PART).select("doc_id", "language")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pieces, rows = [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                for i in range(min(SEGMENTS_PER_TEXT, -(-len(text) // SEGMENT))):
                    start = len(text) * i // SEGMENTS_PER_TEXT if len(text) > SEGMENT * SEGMENTS_PER_TEXT else i * SEGMENT
                    while start and text[start] & 0xC0 == 0x80:
                        start -= 1
                    pieces.append(text[start : start + SEGMENT])
                    rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), batch["language"].take(pa.array(rows, pa.int64()))], ["piece", "language"])

    return usable.join(F.broadcast(chosen), ["doc_id", "language"]).select("text", "language").mapInArrow(cut, "piece binary, language string")


def identify(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Language of every document, learned from those with a known one.

    ``known`` has the texts and languages to learn from. Returns ``doc_id``,
    ``language`` and ``score`` (its probability, 0 to 1), one row per input
    row. Null texts and texts without a letter are ``UNDETERMINED`` with score
    0, and so is everything when ``known`` has no usable row. Whole texts are
    read, however long.
    """
    texts = own_columns(docs, doc_id=id_column, text=text_column)
    pieces = materialize(
        training_segments(own_columns(known, doc_id=id_column, text=text_column, language=language_column)), "language-segments"
    )

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            # the same order however the segments were stored
            ordered = sorted(zip(table["language"].to_pylist(), table["piece"].to_pylist()))
            network = train([p for _, p in ordered], [x for x, _ in ordered])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)])], ["network"])

    # the sample is of bounded size, and one task learns from it
    learned = None if pieces.isEmpty() else pieces.coalesce(1).mapInArrow(learn, "network binary").first()
    network = pickle.loads(learned["network"]) if learned else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            languages, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch["lettered"].to_numpy(zero_copy_only=False))
            if network and len(rows):
                found = network.probabilities(batch["text"].cast(pa.binary()).take(pa.array(rows)).to_pylist())
                for row, best, score in zip(rows, found.argmax(axis=1), found.max(axis=1)):
                    languages[row], scores[row] = network.languages[best], min(score, 1.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages), pa.array(scores)], ["doc_id", "language", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return texts.select("doc_id", "text", lettered).mapInArrow(run, f"doc_id {kind}, language string, score double")
