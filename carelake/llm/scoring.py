"""How likely texts are under an n-gram model of the training documents.

The model is a weighted backoff automaton.  Its states are the n-grams that a text
may have just read.  An arc reads one more word, with the smoothed probability of
that word in this state; where a state lacks an arc for the word, its failure arc
leads to the state of a shorter n-gram, at the price of its backoff weight.  A text
is read once from left to right.

An n-gram's probability mixes its own frequency with the probability of the next
shorter one, which counts like ``PRIOR`` observations.  Single words start from
add-one frequencies, which leave room for unknown words.

The automaton of a whole corpus grows with it.  So each block of documents gets just
the states and arcs that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.corpus_counts import with_corpus_counts
from carelake.llm.words import blocks, hashed_words, mix, text_blocks

#: Words in the longest n-gram.
ORDER = 2
#: Observations that the next shorter n-gram counts for.
PRIOR = 4.0
#: Stands for the end of a text, which is read like a word.
END = np.uint64(0x5DEECE66D1234567)


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text followed by its end, and the number of tokens per text."""
    parts = [hashed_words(texts[start:end]) for start, end in blocks(texts, 1 << 18)]
    words, counts = (np.concatenate(part) for part in zip(*parts))
    return np.insert(words, np.cumsum(counts), END), counts + 1


class Grams:
    """The distinct n-grams of some texts and where they occur.

    For each length, ``keys`` holds the sorted distinct n-grams, ``at`` numbers the
    one that ends at each token (-1 where the text is too young), and ``sample``
    is a token where each one ends.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, order: int) -> None:
        nth = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.keys, self.at, self.sample = [], [], []
        gram = tokens
        for length in range(1, order + 1):
            if length > 1:
                gram = mix(np.concatenate(([np.uint64(0)], gram[:-1])) * np.uint64(3) + tokens + np.uint64(length))
            whole = np.flatnonzero(nth >= length - 1)
            keys, sample, at = np.unique(gram[whole], return_index=True, return_inverse=True)
            self.keys.append(keys)
            self.at.append(np.full(len(tokens), -1))
            self.at[-1][whole] = at
            self.sample.append(whole[sample])

    def counts(self, weight: np.ndarray) -> list[np.ndarray]:
        """How often each n-gram occurs, where ``weight`` tells how often each token counts."""
        return [
            np.bincount(at[at >= 0], weight[at >= 0], len(keys)).astype(np.int64) for keys, at in zip(self.keys, self.at)
        ]


class Automaton:
    """The part of the model that some texts can reach.

    ``seen`` tells how often each n-gram occurs in the training documents, ``total``
    how many tokens these have and ``distinct`` how many different ones.
    """

    def __init__(self, grams: Grams, seen: list[np.ndarray], total: int, distinct: int) -> None:
        order, self.width = len(seen), len(seen[0])
        # State 0 has read nothing; the states of each length follow those of the length before.
        first = np.cumsum([1, *map(len, seen)])
        arcs, weights, failure, price = [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
        self.after = np.zeros(len(grams.at[0]), np.int64)  # the state that each token leads to
        for length, (count, sample) in enumerate(zip(seen, grams.sample), 1):
            if length == 1:
                source, shorter, known = 0, np.zeros(len(count), np.int64), np.ones(len(count), bool)
                chance = (count + 1) / (total + distinct + 1)
            else:
                context, tail = grams.at[length - 2][sample - 1], grams.at[length - 2][sample]
                source, shorter, known = first[length - 2] + context, reached[tail], count > 0
                chance = (count + PRIOR * chance[tail]) / (seen[length - 2][context] + PRIOR)
            # What has been read once an n-gram ends: the longest part of it that is a state.
            reached = shorter
            if length < order:
                reached = np.where(count > 0, first[length - 1] + np.arange(len(count)), shorter)
                failure.append(shorter)
                price.append(np.log10(PRIOR / (count + PRIOR)))
            arcs.append((source * self.width + grams.at[0][sample])[known])
            weights.append(np.log10(chance[known]))
            old = np.flatnonzero(grams.at[length - 1] >= 0)
            self.after[old] = reached[grams.at[length - 1][old]]
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), np.concatenate(weights).tolist()))
        self.failure, self.price = np.concatenate(failure).tolist(), np.concatenate(price).tolist()
        self.words = grams.at[0]

    def read(self, start: int, end: int) -> float:
        """The log10 probability of the text between two tokens."""
        arc, width = self.arcs.get, self.width
        state, total = 0, 0.0
        for word, after in zip(self.words[start:end].tolist(), self.after[start:end].tolist()):
            while (weight := arc(state * width + word)) is None:
                total += self.price[state]
                state = self.failure[state]
            total += weight
            state = after
        return total


def _training_size(docs: DataFrame) -> tuple[int, int, int]:
    """Bytes of all texts, training tokens, and how many of those are different."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            tokens, counts = text_tokens(texts)
            used = np.unique(tokens[np.repeat(learn, counts)]).view(np.int64)
            first = np.zeros((2, max(1, len(used))), np.int64)
            first[:, 0] = sum(map(len, texts)), counts[learn].sum()
            word = pa.array(used) if len(used) else pa.array([None], pa.int64())
            yield pa.RecordBatch.from_arrays([word, pa.array(first[0]), pa.array(first[1])], ["word", "bytes", "tokens"])

    words = docs.select("text", "learn").mapInArrow(run, "word long, bytes long, tokens long")
    each = words.groupBy("word").agg(F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"))
    return tuple(n or 0 for n in each.agg(F.sum("bytes"), F.sum("tokens"), F.count("word")).first())


def score_texts(docs: DataFrame, learn: str, keep: list[str], order: int = ORDER) -> DataFrame:
    """The columns ``keep`` of every row and the log10 probability of its whole text.

    The model learns from the rows where the boolean column ``learn`` is true.
    Further columns: ``n_tokens`` (words and the end), ``n_known`` (those that
    training holds), ``train_tokens``, ``base_score`` (by add-one frequencies of
    single words alone) and ``score`` (by the model).

    Words are separated by ASCII white space and compare with A-Z in lower case.
    Null and empty texts hold just their end.  A null in ``learn`` counts as false.
    """
    rows = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size, total, distinct = _training_size(rows)

    def prepare(table: pa.Table):
        texts = [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        tokens, counts = text_tokens(texts)
        grams = Grams(tokens, counts, order)
        keys = np.concatenate(grams.keys)
        by_key = np.argsort(keys)
        return keys[by_key], (grams, counts, by_key)

    def count(table: pa.Table, state) -> np.ndarray:
        grams, counts, by_key = state
        return np.concatenate(grams.counts(np.repeat(table["learn"].to_numpy().astype(np.int64), counts)))[by_key]

    def finish(table: pa.Table, state, values: np.ndarray) -> pa.Table:
        grams, counts, by_key = state
        seen = np.empty_like(values)
        seen[by_key] = values
        seen = np.split(seen, np.cumsum([len(k) for k in grams.keys])[:-1])
        model = Automaton(grams, seen, total, distinct)
        single = seen[0][grams.at[0]]
        starts = np.cumsum(counts) - counts
        base = np.log10((single + 1) / (total + distinct + 1))
        columns = [table[f"k{i}"] for i in range(len(keep))] + [
            pa.array(counts.astype(np.int64)),
            pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)),
            pa.array(np.full(len(counts), total)),
            pa.array(np.add.reduceat(base, starts)),
            pa.array([model.read(a, a + n) for a, n in zip(starts, counts)]),
        ]
        return pa.table(columns, names)

    names = [*(f"k{i}" for i in range(len(keep))), "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = ", ".join(f"k{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    shape = f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = with_corpus_counts(rows, size, prepare, count, lambda keys, sums: sums, finish, shape)
    return scored.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *names[len(keep) :])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that leaves a seventh of them out of its training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return score_texts(rows, "learn", ["doc_id", "held_out"])
