"""Scoring texts by language models learnt from the corpus: PPM over bytes, word frequencies beside it.

Prediction by partial matching gives every byte the probability it has after
the bytes before it. Contexts of up to CONTEXT bytes are tried from the
longest down: a byte not seen after a context costs an escape to the next
shorter one, where the bytes seen after the longer context no longer count
(symbol exclusion). Words are lower-cased and parted by one blank; a text
begins after line ends and closes with one.

The counts come from every training text, and all of them count. A run is a
byte with the CONTEXT bytes before it. Tasks hold the probabilities of frequent
runs, which bounds their memory whatever the corpus. Rarer runs are joined to
theirs, and runs that no training text has are worked out beside the part of
the trie that they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.llm.storage import stored
from emberwatch.llm.text import slices, split_words

CONTEXT = 6
END = "\n"
SHORT = 3  # contexts below this length are few in any corpus, and all tasks that need the trie hold them
MAX_RUNS = 1 << 23  # runs whose probabilities all tasks hold: a run needs this share of the text
RUNS_AT_ONCE = 1 << 16  # training runs in each part of the trie, about
MAX_WORDS = 1 << 18  # words whose counts all tasks hold: a word needs this share of the tokens
COUNTED_AT_ONCE = 1 << 22  # bytes
MERGED_AT_ONCE = 1 << 22  # runs of a task that are counted together before they are shuffled, about
SHARE_BITS = 11  # runs are counted in 2^SHARE_BITS shares, all runs of a context in one
SCORED_AT_ONCE = 1 << 18
CACHE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_stream(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of bytes, each behind CONTEXT line ends, and where each begins."""
    lines = pc.binary_join_element_wise(END * CONTEXT, pc.binary_join(words, " "), END, "").cast(pa.large_string())
    _, offsets, data = lines.buffers()
    starts = np.frombuffer(offsets, np.int64, len(lines) + 1)
    return np.frombuffer(data, np.uint8, starts[-1]) if len(lines) else np.empty(0, np.uint8), starts[:-1]


def sequences(data: np.ndarray) -> np.ndarray:
    """Every byte from the CONTEXT-th on with the bytes before it, as one number."""
    found = np.zeros(max(0, len(data) - CONTEXT), np.int64)
    for at in range(CONTEXT + 1):
        found = found << 8 | data[at : at + len(found)]
    return found


def inside(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which bytes belong to a text, as opposed to the line ends before it."""
    own = np.ones(len(data), bool)
    for at in range(CONTEXT):
        own[starts + at] = False
    return own


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in sorted ``values``, and which are there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def nodes(runs: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length: the distinct ends of the runs, sorted, and how often they occur."""
    found = []
    for length in lengths:
        ends, where = np.unique(runs & (1 << 8 * (length + 1)) - 1, return_inverse=True)
        found.append((ends, np.bincount(where, counts, len(ends)).astype(np.int64)))
    return found


class Depth(NamedTuple):
    """The trie at one context length. All but the first two arrays hold a value per context."""

    runs: np.ndarray  # context and next byte as one number, sorted
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray  # occurrences of its next bytes
    kinds: np.ndarray  # distinct next bytes
    shorter: np.ndarray  # occurrences of its next bytes after the next shorter context


class ByteModel:
    """A PPM trie given by its nodes for each context length from 0 on."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.depths: list[Depth] = []
        for length, (runs, counts) in enumerate(levels):
            if not len(runs):
                break
            contexts, first = np.unique(runs >> 8, return_index=True)
            shorter = np.zeros(len(runs), np.int64)
            if length:
                above = self.depths[-1]
                shorter = above.counts[find(above.runs, runs & (1 << 8 * length) - 1)[0]]
            self.depths.append(Depth(runs, counts, contexts, np.add.reduceat(counts, first), np.diff(np.r_[first, len(runs)]), np.add.reduceat(shorter, first)))

    def compute(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each run after the ones before it."""
        result = np.zeros(len(runs))
        left = np.ones(len(runs), bool)  # bytes not yet found
        known, gone = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)  # excluded bytes: kinds, occurrences
        for length in range(len(self.depths) - 1, -1, -1):
            depth = self.depths[length]
            context, there = find(depth.contexts, runs >> 8 & (1 << 8 * length) - 1)
            run, seen = find(depth.runs, runs & (1 << 8 * (length + 1)) - 1)
            escape = depth.kinds[context] - known
            everything = depth.total[context] - gone + escape
            here = left & there
            known, gone = np.where(here, depth.kinds[context], known), np.where(here, depth.shorter[context], gone)
            here &= everything > 0  # else all its bytes are excluded, and the escape is certain
            result[here] += np.log10(np.where(seen, depth.counts[run], escape)[here] / everything[here])
            left &= ~seen
        result[left] -= np.log10(np.maximum(256 - known[left], 1))
        return result


class FrequentRuns:
    """log10 of the probabilities of frequent runs."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray):
        by_run = np.argsort(runs)
        self.runs, self.logs = runs[by_run], logs[by_run]

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """One run for each hash value, which spares most searches."""
        keys, values = np.full(1 << CACHE_BITS, -1, np.int64), np.zeros(1 << CACHE_BITS)
        at = self._slot(self.runs)
        keys[at], values[at] = self.runs, self.logs
        return keys, values

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return (runs.view(np.uint64) * _SPREAD >> np.uint64(64 - CACHE_BITS)).view(np.int64)

    def log10(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each run, zero for those not held, and which are held."""
        keys, values = self._table
        at = self._slot(runs)
        held = keys[at] == runs
        result = np.where(held, values[at], 0.0)
        others = np.flatnonzero(~held)
        if len(others) and len(self.runs):
            wanted, where = np.unique(runs[others], return_inverse=True)
            place, there = find(self.runs, wanted)
            result[others], held[others] = np.where(there, self.logs[place], 0.0)[where], there[where]
        return result, held

    def score(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """For every text of a byte stream the sum over the runs held, and its other runs."""
        result, own = np.zeros(len(starts)), inside(data, starts)
        rows, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for begin in range(CONTEXT, len(data), SCORED_AT_ONCE):
            end = min(begin + SCORED_AT_ONCE, len(data))
            runs = sequences(data[begin - CONTEXT : end])
            values, held = self.log10(runs)
            first, last = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, end)
            result[first:last] += np.add.reduceat(values * own[begin:end], np.r_[begin, starts[first + 1 : last]] - begin)
            missing = np.flatnonzero(~held & own[begin:end])
            rows.append(np.searchsorted(starts, missing + begin, "right") - 1)
            others.append(runs[missing])
        ends = np.cumsum(np.bincount(np.concatenate(rows), minlength=len(starts)))
        return result, pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), np.concatenate(others))


class LanguageModel(NamedTuple):
    """A trained model. ``words`` has the count of every training word that is not in ``frequent``.

    ``runs`` has the count of every training run and log10 of its probability.
    """

    words: DataFrame
    frequent: Broadcast  # (words, counts)
    runs: DataFrame
    frequent_runs: Broadcast  # FrequentRuns
    short: Broadcast  # nodes of the contexts shorter than SHORT
    n_runs: int
    n_tokens: int
    n_kinds: int
    n_texts: int


def _lower_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts.cast(pa.string())))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of text ends in each slice of texts."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            found = _lower_words(texts).flatten().value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": pa.array([END]), "n": [len(texts)]})


def merge(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of several counts, sorted, and how often each occurs in all."""
    runs, counts = (np.concatenate(column) for column in zip(*counted))
    by_run = np.argsort(runs, kind="stable")
    runs = runs[by_run]
    first = np.flatnonzero(np.diff(runs, prepend=-1))
    return runs[first], np.add.reduceat(counts[by_run], first)


def pack(runs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted runs and their counts in few bytes: steps between runs are small, so most of their high bytes are zero."""
    numbers = np.concatenate([np.diff(runs, prepend=0), counts])
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` runs and counts given to ``pack``."""
    numbers = np.frombuffer(pa.decompress(packed, 16 * size, "zstd"), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
    return np.cumsum(numbers[:size]), numbers[size:]


def _packed_shares(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    runs, counts = merge(counted)
    share = ((runs >> 8).view(np.uint64) * _SPREAD >> np.uint64(64 - SHARE_BITS)).astype(np.int32)
    by_share = np.argsort(share, kind="stable")
    runs, counts, share = runs[by_share], counts[by_share], share[by_share]
    edges = np.r_[np.flatnonzero(np.diff(share, prepend=-1)), len(share)]
    packed = [pack(runs[start:end], counts[start:end]) for start, end in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(share[edges[:-1]]), pa.array(np.diff(edges)), pa.array(packed, pa.binary())], ["share", "size", "packed"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs, packed by share."""
    counted, size = [], 0
    for batch in batches:
        for texts in slices(batch.column(0)):
            data, starts = byte_stream(_lower_words(texts))
            own = inside(data, starts)
            for begin in range(CONTEXT, len(data), COUNTED_AT_ONCE):
                piece = slice(begin - CONTEXT, begin + COUNTED_AT_ONCE)
                counted.append(np.unique(sequences(data[piece])[own[piece][CONTEXT:]], return_counts=True))
                size += len(counted[-1][0])
                if size >= MERGED_AT_ONCE:
                    yield _packed_shares(counted)
                    counted, size = [], 0
    if size:
        yield _packed_shares(counted)


def _add_up(share: pa.Table) -> pa.Table:
    """The count of every run of a share and log10 of its probability.

    A run that was seen needs no shorter context: its count is taken against
    those of its context's next bytes and one escape for each.
    """
    runs, counts = merge([unpack(packed, size) for packed, size in zip(share["packed"].to_pylist(), share["size"].to_pylist())])
    first = np.flatnonzero(np.diff(runs >> 8, prepend=-1))
    kinds = np.diff(np.r_[first, len(runs)])
    everything = np.repeat(np.add.reduceat(counts, first) + kinds, kinds)
    return pa.table({"run": runs, "n": counts, "log": np.log10(counts) - np.log10(everything)})


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; a null text is an empty one, an empty table gives the uniform model."""
    spark = docs.sparkSession
    texts = docs.select(text_col)
    words = stored(texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "language-words", "zstd")
    shares = texts.mapInArrow(_count_runs, "share int, size bigint, packed binary").groupBy("share")
    runs = stored(shares.applyInArrow(_add_up, "run bigint, n bigint, log double"), "language-runs", "zstd")
    n_tokens, n_kinds, n_texts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    n_bytes, n_runs = runs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    is_frequent = F.col("n") * MAX_WORDS >= n_tokens
    frequent = words.where(is_frequent).where(F.col("word") != END).toArrow()
    held_runs = runs.where(F.col("n") * MAX_RUNS >= n_bytes).select("run", "log").toArrow()
    ends = runs.groupBy(F.col("run").bitwiseAND((1 << 8 * SHORT) - 1).alias("end")).agg(F.sum("n").alias("n")).toArrow()
    share = spark.sparkContext.broadcast
    held = (frequent.column("word").combine_chunks(), frequent.column("n").to_numpy())
    frequent_runs = FrequentRuns(held_runs.column("run").to_numpy(), held_runs.column("log").to_numpy())
    short = nodes(ends.column("end").to_numpy(), ends.column("n").to_numpy(), range(SHORT))
    return LanguageModel(words.where(~is_frequent), share(held), runs, share(frequent_runs), share(short), n_runs, n_tokens, n_kinds, n_texts)


def _score_new_runs(runs: DataFrame, model: LanguageModel) -> DataFrame:
    """run and log for distinct runs that no training text has.

    All contexts of a run from length SHORT on end in the same bytes, so runs
    meet the part of the trie that they need by those bytes.
    """
    short = model.short

    def score(part: pa.Table) -> pa.Table:
        run, n = part.column("run").to_numpy(), part.column("n").to_numpy()
        new, seen = run[n == 0], n > 0
        logs = [np.empty(0)]
        if len(new):
            trie = ByteModel([*short.value, *nodes(run[seen], n[seen], range(SHORT, CONTEXT + 1))])
            logs += [trie.compute(new[at : at + SCORED_AT_ONCE]) for at in range(0, len(new), SCORED_AT_ONCE)]
        return pa.table({"run": new, "log": np.concatenate(logs)})

    ending = F.shiftright("run", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    part = F.pmod(F.xxhash64(ending), F.lit(model.n_runs // RUNS_AT_ONCE + 1)).alias("part")
    together = model.runs.select("run", "n").unionByName(runs.select("run", F.lit(0).cast("bigint").alias("n")))
    return together.select(part, "run", "n").groupBy("part").applyInArrow(score, "run bigint, log double")


def _scorer(frequent: Broadcast, frequent_runs: Broadcast, names: list[str]):
    """Score the texts in the last column of each batch, beside the other columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        logs = np.r_[np.log10(counts + 0.5), 0.0]
        for batch in batches:
            row = 0
            for part in slices(batch.column(batch.num_columns - 1), 4 << 20):
                words = _lower_words(part)
                sizes = words.value_lengths().to_numpy()
                coded = words.flatten().dictionary_encode()
                place = pc.fill_null(pc.index_in(coded.dictionary, known), len(known)).to_numpy()[coded.indices.to_numpy()]
                rare = place == len(known)
                ends = np.cumsum(sizes)
                sums = lambda values: np.diff(np.r_[0, np.cumsum(values)][np.r_[0, ends]])
                rare_ends = np.r_[0, np.cumsum(sums(rare))].astype(np.int32)
                held, other_runs = frequent_runs.value.score(*byte_stream(words))
                columns = [
                    pa.array(sizes + 1, pa.int64()),
                    pa.array(sums(~rare), pa.int64()),
                    pa.array(sums(logs[place]), pa.float64()),
                    pa.ListArray.from_arrays(rare_ends, words.flatten().filter(pa.array(rare))),
                    pa.array(held),
                    other_runs,
                ]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(part)).columns[:-1], *columns], names)
                row += len(part)

    return score


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text: columns ``keep``, n_tokens, n_known, base_score and score.

    Tokens are the words and one end per text; n_known counts those that
    occur in the training texts. base_score is the log10 probability of the
    tokens by their frequency alone, each count raised by a half, with one kind
    set aside for unknown words; score is that of the text by PPM.

    Frequent words and runs are at hand in the tasks. Only the rarer ones are
    shuffled to meet theirs, so none makes a hot key.
    """
    found = StructType.fromDDL("n_tokens bigint, n_frequent bigint, frequent_log double, rare array<string>, held_log double, runs array<bigint>")
    schema = StructType([*docs.select(*keep).schema, *found])
    scored = docs.select(*keep, F.col(text_col).cast("string").alias("_text")).mapInArrow(_scorer(model.frequent, model.frequent_runs, schema.names), schema)
    hashed = F.transform("rare", lambda word: F.xxhash64(word))
    scored = stored(scored.withColumn("rare", hashed).withColumn("_row", F.monotonically_increasing_id()), "language-scores", "zstd")
    counts = model.words.select(F.xxhash64("word").alias("word"), F.col("n").alias("count"))
    rare = (
        scored.select("_row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("_row")
        .agg(F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_log"))
    )
    other_runs = scored.select("_row", F.explode("runs").alias("run"))
    # One row for all seen runs of a text, and one for each run that no training text has.
    new_run = F.when(F.col("log").isNull(), F.col("run")).alias("run")
    met = other_runs.join(model.runs.select("run", "log"), "run", "left").groupBy("_row", new_run).agg(F.sum("log").alias("log"), F.count("*").alias("n"))
    met = stored(met, "language-other-runs", "zstd")
    new_runs = met.where("run is not null").drop("log")
    new_logs = new_runs.join(_score_new_runs(new_runs.select("run").distinct(), model), "run").select("_row", (F.col("n") * F.col("log")).alias("log"))
    others = met.where("run is null").select("_row", "log").unionByName(new_logs).groupBy("_row").agg(F.sum("log").alias("other_log"))
    end_log, all_log = float(np.log10(model.n_texts + 0.5)), float(np.log10(model.n_tokens + 0.5 * (model.n_kinds + 1)))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(rare, "_row", "left").join(others, "_row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_frequent") + zero("n_rare") + F.lit(int(model.n_texts > 0))).alias("n_known"),
        (F.col("frequent_log") + zero("rare_log") + end_log - F.col("n_tokens") * all_log).alias("base_score"),
        (F.col("held_log") + zero("other_log")).alias("score"),
    )
