"""Document quality from line labels: a linear-chain conditional random field.

Each line with a word is content or boilerplate. A line's own traits (symbols,
capitals, separators, repetition, sentence ends, ...) speak for either label, and
so do its neighbours' labels. Viterbi decoding finds the most likely labels of all
lines of a text together. A document stays if content lines hold at least
``CONTENT_SHARE`` of its words and it passes two base rules on its number of words
and their repetition.

The field is trained by gradient ascent on its exact likelihood over a bounded
sample of documents marked good or bad, whose lines all take the document's mark.

Defined results: a null, empty or wordless text has zero counts and fails the
base rules; repeated rows get equal verdicts; without labelled rows of both
classes every line is content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import textbytes as tb
from curbside.llm.samples import labelled_sample

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
CONTENT_SHARE = 0.5
JUDGEMENT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
             "content_words:bigint>")
JUDGEMENT_TYPE = pa.struct([(c.split(":")[0], pa.int64()) for c in JUDGEMENT[7:-1].split(",")])


def _bytes(chars: str | bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode() if isinstance(chars, str) else chars)] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
CAPITALS = _bytes(bytes(range(65, 91)))
DIGITS = _bytes("0123456789")
LETTERS = _bytes(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))
STOPS = _bytes(".!?")
FIRST_BYTES = ~_bytes(bytes(range(0x80, 0xC0)))  # of a character


@dataclass
class Lines:
    """The lines with a word of several texts: traits, words and the first line of each text."""

    traits: np.ndarray
    words: np.ndarray
    first: np.ndarray
    counts: dict[str, np.ndarray]


def _repeated(rows: np.ndarray, hashes: np.ndarray, earlier_only: bool) -> np.ndarray:
    """Which hashes occur twice or more in their row; ``earlier_only``: after their first place."""
    keys = tb.mix(hashes + rows.astype(np.uint64) * tb.BASE)
    order = np.argsort(keys, kind="stable" if earlier_only else "quicksort")
    equal = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][equal]] = True
    if not earlier_only:
        out[order[:-1][equal]] = True
    return out


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Count the words, symbols and repetitions of each text and describe its lines."""
    inside = tb.NOT_SPACE[data]
    starts, ends, rows = tb.spans(inside, offsets)
    word_at = np.searchsorted(rows, np.arange(len(offsets)))
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) >= REPEAT_WINDOW:
        windows = tb.window_hashes(tb.span_hashes(data, starts, ends), REPEAT_WINDOW)
        whole = np.flatnonzero(rows[REPEAT_WINDOW - 1:] == rows[:len(windows)])
        twice = whole[_repeated(rows[whole], windows[whole], earlier_only=False)]
        change = np.zeros(len(starts) + 1, np.int64)
        change[twice] += 1
        change[twice + REPEAT_WINDOW] -= 1
        repeated = np.cumsum(change[:-1]) > 0

    line_starts, line_ends, line_rows = tb.spans(data != 0x0A, offsets)
    a, b = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    worded = b > a
    line_starts, line_ends, line_rows, a, b = (x[worded] for x in (line_starts, line_ends, line_rows, a, b))
    copies = _repeated(line_rows, tb.span_hashes(data, line_starts, line_ends), earlier_only=True)

    def total(flags: np.ndarray) -> np.ndarray:
        out = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=out[1:])
        return out

    def per_line(running: np.ndarray) -> np.ndarray:
        return (running[line_ends] - running[line_starts]).astype(float)

    symbols, chars, again = total(SYMBOLS[data]), total(FIRST_BYTES[data] & inside), total(repeated)
    words = (b - a).astype(float)
    length = np.maximum(per_line(chars), 1)
    letters = per_line(total(LETTERS[data]))
    traits = np.stack([
        np.ones(len(words)),
        np.log1p(words) / 3,
        np.minimum(3 * per_line(symbols) / words, 3),
        per_line(total(CAPITALS[data])) / np.maximum(letters, 1),
        per_line(total(DIGITS[data])) / length,
        1 - np.minimum(letters / length, 1),
        length / words / 10,
        np.minimum(5 * per_line(total(STOPS[data])) / words, 3),
        STOPS[data[ends[b - 1] - 1]].astype(float) if len(b) else np.zeros(0),
        copies.astype(float),
        (again[b] - again[a]) / words,
    ], axis=1)
    first = np.searchsorted(line_rows, np.arange(len(offsets)))
    running_copies = total(copies)
    return Lines(traits, b - a, first, {
        "n_words": np.diff(word_at), "word_chars": np.diff(chars[offsets]), "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": np.diff(running_copies[first]), "n_repeat_words": np.diff(again[word_at])})


def _by_step(first: np.ndarray):
    """For step 0, 1, ...: the texts with so many lines, longest first, and their line at that step."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    falling = -sizes[order]
    for step in range(int(sizes.max(initial=0))):
        texts = order[:np.searchsorted(falling, -step, "left")]
        yield texts, first[texts] + step


@dataclass(frozen=True)
class LineField:
    """Label 0 is content, 1 is boilerplate. ``weights`` score label 1 by traits, ``moves`` pairs of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def labels(self, lines: Lines) -> np.ndarray:
        """The most likely labels of each text's lines (Viterbi)."""
        own = np.stack([np.zeros(len(lines.traits)), lines.traits @ self.weights], axis=1)
        best, back = own.copy(), np.zeros(own.shape, np.int8)
        steps = list(_by_step(lines.first))
        for _, at in steps[1:]:
            ways = best[at - 1][:, :, None] + self.moves
            back[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        labels = best.argmax(axis=1)  # right for last lines; the others follow from their successor
        for _, at in reversed(steps[1:]):
            labels[at - 1] = back[at, labels[at]]
        return labels

    def judge(self, texts: pa.Array) -> pa.Array:
        parts = []
        for data, offsets in tb.pieces(texts):
            lines = read_lines(data, offsets)
            content = np.concatenate([[0], np.cumsum(np.where(self.labels(lines) == 0, lines.words, 0))])
            columns = lines.counts | {"content_words": np.diff(content[lines.first])}
            parts.append(pa.StructArray.from_arrays([pa.array(columns[f.name], pa.int64()) for f in JUDGEMENT_TYPE],
                                                    fields=list(JUDGEMENT_TYPE)))
        return pa.concat_arrays(parts) if parts else pa.array([], JUDGEMENT_TYPE)


ALL_CONTENT = LineField(np.array([-1.0] + [0.0] * 10), np.zeros((2, 2)))


def fit(texts: list[str], bad: list[bool], rounds: int = 200, rate: float = 0.5, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the texts' marks as labels of all their lines."""
    parts = [read_lines(*p) for p in tb.pieces(pa.array(texts, pa.string()), 1 << 40)]
    lines = parts[0]
    label = np.repeat(np.array(bad, dtype=int), np.diff(lines.first))
    if not len(label):
        return ALL_CONTENT
    steps = list(_by_step(lines.first))
    follows = np.concatenate([at for _, at in steps[1:]]) if len(steps) > 1 else np.zeros(0, np.int64)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[follows - 1], label[follows]), 1)
    weights, moves = np.zeros(lines.traits.shape[1]), np.zeros((2, 2))
    n = len(label)
    for _ in range(rounds):
        own = np.stack([np.zeros(n), lines.traits @ weights], axis=1)
        ahead, behind = own.copy(), np.zeros((n, 2))
        for _, at in steps[1:]:
            ahead[at] += np.logaddexp(*np.moveaxis(ahead[at - 1][:, :, None] + moves, 1, 0))
        for _, at in reversed(steps[1:]):
            behind[at - 1] = np.logaddexp(*np.moveaxis((own[at] + behind[at])[:, None, :] + moves, 2, 0))
        both = ahead + behind
        norm = np.logaddexp(both[:, 0], both[:, 1])
        share = np.exp(both[:, 1] - norm)
        pairs = np.exp(ahead[follows - 1][:, :, None] + moves + (own[follows] + behind[follows])[:, None, :]
                       - norm[follows][:, None, None]).sum(axis=0)
        weights = weights + rate * (lines.traits.T @ (label - share) / n - decay * weights)
        moves = moves + rate * ((seen - pairs) / n - decay * moves)
    return LineField(weights, moves)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows_per_class: int = 1000, max_chars: int = 20_000) -> LineField:
    """Fit on a sample of the documents that ``labels`` marks 1 (good) or 0 (bad)."""
    rows = labelled_sample(documents, labels, id_col, text_col, label_col, [0, 1], rows_per_class, max_chars)
    bad = [r[1] == 0 for r in rows]
    return fit([r[0] for r in rows], bad) if any(bad) and not all(bad) else ALL_CONTENT


def with_judgement(documents: DataFrame, field: LineField, into: str, text_col: str = "text") -> DataFrame:
    """The documents with a struct column ``into`` of counts, content_words among them."""
    @F.arrow_udf(JUDGEMENT)
    def judge(texts: pa.Array) -> pa.Array:
        return field.judge(texts)

    return documents.withColumn(into, judge.asNondeterministic()(F.col(text_col)))


def fails_base_rules(judged: str):
    """Too few words, or too many of them in repeated windows."""
    return (F.col(f"{judged}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{judged}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{judged}.n_words"))


def is_kept(judged: str):
    return ~fails_base_rules(judged) & (
        F.col(f"{judged}.content_words") >= CONTENT_SHARE * F.col(f"{judged}.n_words"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    field = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_judgement(documents, field, "judged").select(
        "doc_id", "judged.n_words", "judged.word_chars", "judged.n_symbols", "judged.n_dup_lines",
        "judged.n_repeat_words", fails_base_rules("judged").alias("base_failed"), is_kept("judged").alias("kept"),
        "judged.content_words")
