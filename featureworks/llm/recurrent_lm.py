"""Log-probabilities of whole documents by a gated recurrent language model.

The output is factored by word class: the network gives each class its chance from everything read
so far in the document, and the counts of all training documents give each word its chance within
its class.  Classes group word endings that stand between similar neighbours.  Neighbours, words
and the network's few thousand weights are all learned from every training document: each partition
fits the weights on its own documents, and their average starts the next round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.chain import in_steps
from featureworks.llm.lineage import cut
from featureworks.sources.tables import read_table

#: Word classes, hidden units, steps per window, and most streams read side by side.
CLASSES, HIDDEN, WINDOW, STREAMS = 64, 24, 32, 256
#: Rounds of averaging, tokens a partition needs to fit weights of its own, and windows in which a
#: piece is read at least, if it is long enough.
ROUNDS, SHARE, STEPS = 4, 1 << 19, 32
#: Endings that get a class of their own, frequent words looked up without a join at most, rare
#: words remembered by a task, and documents scored together.
ENDINGS, FREQUENT, REMEMBERED, BATCH = 4000, 1 << 17, 1 << 17, 1000
#: The token after the last word; no word can hold white space.
END = b"\n"
#: White space among the byte values.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end."""
    return [*(text or "").encode().lower().split(), END]


def endings_of(texts: Iterable[str | None]) -> np.ndarray:
    """The ending of every word as a big-endian number, and 0 at the end of each text."""
    stop = b" \xff "  # no UTF-8 text holds this byte
    raw = np.frombuffer(b"    " + b"".join((t or "").encode().lower() + stop for t in texts), np.uint8)
    space = SPACE[raw]
    last = np.flatnonzero(space[1:] & ~space[:-1])
    found, inside = raw[last].astype(np.uint32), np.ones(len(last), bool)
    for i in (1, 2, 3):
        gap = space[last - i]
        found |= np.where(gap, 32, raw[last - i]).astype(np.uint32) * inside << np.uint32(8 * i)
        inside &= ~gap
    found[raw[last] == 255] = 0
    return found


def number_endings(docs: DataFrame, common: list[bytes]) -> DataFrame:
    """``n, endings``: tokens of some texts in a row as 16-bit numbers.

    0 is the end, then come the ``common`` endings in order, then one number for all others.
    """
    codes = np.array([int.from_bytes(e, "big") for e in common], np.uint32)
    order = np.argsort(codes)
    codes, numbers = np.append(codes[order], np.uint32(0)), np.append(order + 1, 0).astype(np.uint16)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                found = endings_of(batch["text"].iloc[at:at + BATCH])
                places = np.searchsorted(codes[:-1], found)
                own = np.where(codes[places] == found, numbers[places], len(common) + 1)
                own[found == 0] = 0
                yield pd.DataFrame({"n": [len(own)], "endings": [own.astype(np.uint16).tobytes()]})
    return docs.select("text").mapInPandas(encode, "n long, endings binary")


def count_neighbours(numbered: DataFrame, common: int) -> np.ndarray:
    """How often each common ending stands after and before the end and the most frequent endings."""
    wide = min(256, common) + 2
    cells = (common + 2) * wide

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(2 * cells, np.int64)
        for batch in batches:
            for raw in batch["endings"]:
                ids = np.frombuffer(raw, np.uint16).astype(np.int64)
                beside = np.minimum(ids, wide - 1)
                found[:cells] += np.bincount(ids[1:] * wide + beside[:-1], minlength=cells)
                found[cells:] += np.bincount(ids[:-1] * wide + beside[1:], minlength=cells)
        places = np.flatnonzero(found)
        yield pd.DataFrame({"cell": places, "n": found[places]})

    rows = numbered.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(2 * cells)
    found[rows["cell"]] = rows["n"]
    return np.concatenate(found.reshape(2, common + 2, wide), axis=1)[1:-1]


def learn_classes(beside: np.ndarray) -> np.ndarray:
    """Classes 2 and up of endings, the most frequent first, by their neighbours (k-means)."""
    if not len(beside):
        return np.zeros(0, np.int64)
    weight = beside.sum(axis=1) + 1e-9
    points = np.sqrt(beside / weight[:, None])
    centres = points[:CLASSES - 2].copy()
    for _ in range(12):
        nearest = (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)
        for k in np.unique(nearest):
            centres[k] = np.average(points[nearest == k], axis=0, weights=weight[nearest == k])
    return nearest + 2


def ending(word: bytes) -> bytes:
    """The last four bytes, with a space before shorter words."""
    return (b" " + word)[-4:]


def class_of(word: bytes, classes: dict[bytes, int]) -> int:
    """Class 0 is the end, class 1 holds words with rare endings."""
    return 0 if word == END else classes.get(ending(word), 1)


def keep_freed_memory() -> None:
    """Make the C library hold on to some freed memory, so that short-lived arrays need no new pages.

    It stops handing blocks back one by one up to the largest size that was freed.
    """
    np.empty(1 << 24, np.uint8)


class GatedNetwork:
    """A gated recurrent unit over classes with a softmax over the next class.

    Inputs lead to the new state, the gate that keeps the old one and the gate that resets it; the
    old state leads to the two gates and the new state.
    """

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.parts = [draw.normal(0, 0.1, shape).astype(np.float32) for shape in
                      ((3, CLASSES, HIDDEN), (3, HIDDEN, HIDDEN), (HIDDEN, CLASSES), (1, CLASSES))]

    def step(self, state: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading ``last``, with the gates for going back."""
        found, inner = self.parts[0].take(last, axis=1), state @ self.parts[1]
        new, gates = found[0], found[1:]
        gates += inner[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates
        new += reset * inner[2]
        np.tanh(new, out=new)
        state = state - new
        state *= keep
        state += new
        return state, keep, reset, new, inner[2]

    def chances(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each class's weight as the next one, a column for each state, and the logs of the weights."""
        logs = self.parts[2].T @ states.T
        logs += self.parts[3].T
        logs -= logs.max(axis=0)
        return np.exp(logs), logs

    def slopes(self, state: np.ndarray, last: np.ndarray, truth: np.ndarray
               ) -> tuple[np.ndarray, list[np.ndarray]]:
        """The state after a window and the gradient, cut at the window's start."""
        passed, states, goes_on = [], [], (last != 0).astype(np.float32)[..., None]
        for before, same in zip(last, goes_on):
            state = state * same
            made = self.step(state, before)
            passed.append((state, *made[1:]))
            state = made[0]
            states.append(state)
        every = np.concatenate(states)
        wrong = self.chances(every)[0]
        wrong /= wrong.sum(axis=0)
        wrong[truth.ravel(), np.arange(len(every))] -= 1
        wrong /= len(every)
        down = (wrong.T @ self.parts[2].T).reshape(len(last), -1, HIDDEN)
        back, turned = np.zeros_like(state), self.parts[1].transpose(0, 2, 1)
        into = np.empty((4, *last.shape, HIDDEN), np.float32)  # new state, two gates, new state after the reset
        for t in range(len(last) - 1, -1, -1):
            before, keep, reset, new, inner = passed[t]
            back += down[t]
            d_new, d_keep, d_reset, d_inner = into[:, t]
            kept = back * keep
            np.multiply(back - kept, 1 - new * new, out=d_new)
            np.multiply(kept * (1 - keep), before - new, out=d_keep)
            np.multiply(d_new, reset, out=d_inner)
            np.multiply(d_inner * (1 - reset), inner, out=d_reset)
            back = (into[1:, t] @ turned).sum(axis=0)
            back += kept
            back *= goes_on[t]
        into = into.reshape(4, -1, HIDDEN)
        befores, read = np.concatenate([p[0] for p in passed]), last.ravel().astype(np.uint8)
        order, inputs = np.argsort(read, kind="stable"), np.zeros_like(self.parts[0])
        met, firsts = np.unique(read[order], return_index=True)
        inputs[:, met] = np.add.reduceat(into[:3].take(order, axis=1), firsts, axis=1)
        return state, [inputs, befores.T @ into[1:], every.T @ wrong.T, wrong.sum(axis=1)[None]]

    def fit(self, pieces: Iterable[np.ndarray], rate: float) -> int:
        """Truncated backpropagation (Adam) over pieces of documents in a row; the tokens read."""
        keep_freed_memory()
        means, squares = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        count = total = 0
        for tokens in pieces:
            streams = min(STREAMS, max(1, len(tokens) // (STEPS * WINDOW)))
            length = -(-(len(tokens) - 1) // streams)
            if length < 1:
                continue
            total += len(tokens)
            tokens = np.resize(tokens, length * streams + 1)  # the last stream ends with the first tokens again
            last, truth = (tokens[i:i + length * streams].reshape(streams, -1).T for i in (0, 1))
            state = np.zeros((streams, HIDDEN), np.float32)
            for at in range(0, length, WINDOW):
                state, slopes = self.slopes(state, last[at:at + WINDOW], truth[at:at + WINDOW])
                count += 1
                pace = rate * np.sqrt(1 - 0.99 ** count) / (1 - 0.9 ** count)
                for part, slope, mean, square in zip(self.parts, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    part -= (pace * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
        return total

    def score(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each document's classes; states run on across windows."""
        sizes, places = in_steps(lengths)
        truth = tokens[places]
        found, ends = np.zeros(len(tokens)), np.cumsum(sizes)
        last, state = np.zeros(len(lengths), np.int64), np.zeros((len(lengths), HIDDEN), np.float32)
        for at in range(0, len(sizes), WINDOW):
            states = []
            for size, end in zip(sizes[at:at + WINDOW], ends[at:at + WINDOW]):
                state = self.step(state[:size], last[:size])[0]
                states.append(state)
                last = truth[end - size:end]
            own = slice(ends[at] - sizes[at], ends[min(at + WINDOW, len(sizes)) - 1])
            chances, logs = self.chances(np.concatenate(states))
            found[places[own]] = logs[truth[own], np.arange(logs.shape[1])] - np.log(chances.sum(axis=0))
        return np.add.reduceat(found, np.cumsum(lengths) - lengths) if len(lengths) else found


def fit_network(numbered: DataFrame, kinds: np.ndarray) -> GatedNetwork:
    """A network fitted on all tokens of ``numbered``, whose endings have the classes ``kinds``.

    Every round reads another part of each piece, so each token is read once, however many there
    are; partitions work from the same weights, and the average by their tokens goes on.  A
    partition returns some 30 KB.
    """
    network, tokens = GatedNetwork(), numbered.agg(F.sum("n")).first()[0] or 0
    numbered = numbered.coalesce(max(1, tokens // SHARE))
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pd.DataFrame], network=network, turn=turn) -> Iterator[pd.DataFrame]:
            def pieces() -> Iterator[np.ndarray]:
                for batch in batches:
                    for raw in batch["endings"]:
                        ids = np.frombuffer(raw, np.uint16)
                        start, end = (len(ids) * i // ROUNDS for i in (turn, turn + 1))
                        before = ids[start - 1:start] if start else np.zeros(1, np.uint16)
                        yield kinds[np.concatenate((before, ids[start:end]))]
            n = network.fit(pieces(), 0.01 * 0.5 ** turn)
            yield pd.DataFrame({"n": [n], "weights": [b"".join(p.tobytes() for p in network.parts)]})

        found = numbered.mapInPandas(learn, "n long, weights binary").where("n > 0").toPandas()
        if len(found):
            mean = np.average([np.frombuffer(w, np.float32) for w in found["weights"]], axis=0, weights=found["n"])
            cuts = np.cumsum([p.size for p in network.parts])[:-1]
            network.parts = [m.reshape(p.shape).astype(np.float32)
                             for m, p in zip(np.split(mean, cuts), network.parts)]
    return network


class WordIndex(dict):
    """Numbers words as they are met, with their class and the log of a frequent word's count."""

    def __init__(self, classes: dict[bytes, int], frequent: pd.DataFrame):
        self.classes, self.fixed = classes, len(frequent)
        super().__init__(zip(frequent["word"], range(self.fixed)))
        self.words = frequent["word"].tolist()
        self.kinds = frequent["class"].tolist()
        self.logs = np.log10(frequent["n"].to_numpy(np.float64) + 0.5)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self.words)
        self.words.append(word)
        self.kinds.append(class_of(word, self.classes))
        return found

    def trim(self) -> None:
        """Forget the rare words when there are too many."""
        if len(self.words) > self.fixed + REMEMBERED:
            for word in self.words[self.fixed:]:
                del self[word]
            del self.words[self.fixed:], self.kinds[self.fixed:]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                found = Counter()
                for text in batch["text"].iloc[at:at + BATCH]:
                    found.update(words_of(text))
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words of ``counts``: those with a count from a common bound up.

    The bound comes from a histogram of a few hundred count ranges, so no list of words is sorted.
    """
    level = F.floor(8 * F.log2("n")).cast("int")
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, bound = 0, 1 << 20
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        bound = row["level"]
    return counts.where(level >= bound)


def score_documents(docs: DataFrame, learns: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; the model learns from the rows where ``learns`` is true.
    ``base_score`` is the smoothed unigram log10 probability, ``score`` the model's.  Null and empty
    texts are the end token alone.  Repeated rows and null ids are scored like any other; without
    training rows every token is unknown; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = cut(count_words(docs.where("learns")))
    own = F.substring(F.concat(F.lit(b" "), "word"), -4, 4)
    common = [bytes(r["ending"]) for r in counts.where(F.col("word") != F.lit(END)).groupBy(own.alias("ending"))
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()]
    numbered = cut(number_endings(docs.where("learns"), common))
    kinds = learn_classes(count_neighbours(numbered, len(common)))
    network = fit_network(numbered, np.array([0, *kinds, 1], np.int64))
    classes = dict(zip(common, kinds.tolist()))

    known = spark.createDataFrame(list(classes.items()), "ending binary, class int")
    counts = counts.withColumn("ending", own).join(F.broadcast(known), "ending", "left").select(
        "word", F.when(F.col("word") == F.lit(END), 0).otherwise(F.coalesce("class", F.lit(1))).alias("class"), "n")
    frequent = most_frequent(counts, FREQUENT)
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    inside = np.full(CLASSES, np.log10(0.5))
    inside[totals["class"]] = np.log10(totals["n"] + 0.5 * (totals["words"] + 1))
    shared = spark.sparkContext.broadcast((classes, network, inside, frequent.toPandas()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep_freed_memory()
        classes, network, inside, frequent = shared.value
        index = WordIndex(classes, frequent)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                index.trim()
                some = batch.iloc[at:at + BATCH]
                ids = [np.fromiter(map(index.__getitem__, words_of(t)), np.int64) for t in some["text"]]
                lengths, ids = np.array([len(i) for i in ids]), np.concatenate(ids)
                starts = np.cumsum(lengths) - lengths
                kinds, common = np.array(index.kinds)[ids], ids < index.fixed
                logs = np.zeros(len(ids))
                logs[common] = index.logs[ids[common]]
                classed = network.score(kinds, lengths) / np.log(10) - np.add.reduceat(inside[kinds], starts)
                keys = some["row"].to_numpy()
                yield pd.DataFrame({"row": keys, "doc_id": some["doc_id"].astype("Int64"), "n": lengths,
                                    "word": [b"\n%d" % k for k in keys], "classed": classed,
                                    "known": np.add.reduceat(common.astype(np.int64), starts),
                                    "logs": np.add.reduceat(logs, starts)})
                rare = np.repeat(np.arange(len(lengths)), lengths)[~common] << 32 | ids[~common]
                rare, times = np.unique(rare, return_counts=True)
                yield pd.DataFrame({"row": keys[rare >> 32], "n": times,
                                    "word": [index.words[i] for i in (rare & 0xFFFFFFFF).tolist()]}
                                   ).reindex(columns=["row", "doc_id", "n", "word", "classed", "known", "logs"])

    seen = (docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
            .mapInPandas(score, "row long, doc_id long, n long, word binary, classed double, known long, logs double"))
    known = seen.join(counts.select("word", F.col("n").alias("c")), "word", "left")
    rare = F.col("classed").isNull()
    summed = known.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max(F.when(~rare, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(rare, F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.when(rare, F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).otherwise(F.col("logs"))).alias("logs"),
        F.max("classed").alias("classed"))
    tokens, words = int(totals["n"].sum()), int(totals["words"].sum())
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (words + 1)))).alias("base_score"),
                         (F.col("logs") + F.col("classed")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return (score_documents(read_table(spark, root, "documents"), ~held_out)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))
