"""How the tokens of two vocabularies line up in the same texts.

Two tokens are linked where their bytes overlap.  Places where tokens of both
vocabularies end cut a text into groups, each of which says the same in both.

Neither vocabulary has tokens across a single space between two words, so both
always end a token there.  Any range of a text therefore yields a *fragment*: an
open beginning up to its first such place, closed groups, and an open end after its
last one.  Fragments join associatively: the open end of one and the open beginning
of the next make up whole words, whose groups close.  So a very long document is cut
into ranges that many tasks align, and its fragments are joined as a tree.  Shorter
documents are a single range.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.corpus_counts import packed, unpacked, with_summaries
from carelake.llm.encoding import byte_letters
from carelake.llm.staging import staged

#: Characters in one range, and fragments that one task joins at a time.
RANGE, FAN_IN = 1 << 16, 16

#: How byte-level vocabularies of this family split texts into words.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Later characters may be newer than a library's tables; the first one without a meaning is U+0378.
_FAR_SIGNS = re.compile("[\u0378-\U0010ffff]")
_UNEVEN = re.compile(r" (?!\S)|\s ")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"


class Vocabularies:
    """A byte-level vocabulary (A) and a sentencepiece model (B), and the bytes of their tokens."""

    def __init__(self, rules: str, model: bytes) -> None:
        self.whole = Tokenizer.from_str(rules)
        self.whole.encode_special_tokens = True
        read = json.loads(rules)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"] for t in read["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in read["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError("this model has pieces that cross words")
        self.b_bytes = [
            bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)
        ]
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = list(map(len, ranks))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        # How each id is written: inside its side of a group, and as the last there.
        sides = (len(self.a_size), ",|"), (len(names), ",;")
        self.written = [f"{i}{sign}".encode() for size, signs in sides for i in range(size) for sign in signs]

    def a_tokens(self, word: str) -> list[int]:
        text = f" {word}"
        if not word.isascii() and _FAR_SIGNS.search(word):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def vocabularies(rules: str, model: bytes) -> Vocabularies:
    return Vocabularies(rules, model)


def words_of(text: str) -> list[str]:
    """The text cut at every single space between two other characters."""
    return _CUT.split(text) if _UNEVEN.search(f" {text}") else text.split(" ")


class Aligned:
    """Texts, each as a row of words, and the groups and links of every distinct word.

    A text with a word that one of the vocabularies does not give back byte by
    byte has no tokens, like an empty one.
    """

    def __init__(self, texts: list[str], known: Vocabularies) -> None:
        number: defaultdict[str, int] = defaultdict(count().__next__)
        split = [words_of(t) if t else [] for t in texts]
        self.words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        self.sizes = np.array(list(map(len, split)), np.int64)
        words = list(number)
        a = list(map(known.a_tokens, words))
        b = known.pieces.encode(words, num_threads=1)
        spell = known.b_bytes.__getitem__
        exact = np.array([b"".join(map(spell, ids)) == b" " + w.encode() for w, ids in zip(words, b)], bool)
        if not exact.all():
            a, b = ([ids if good else [] for ids, good in zip(side, exact.tolist())] for side in (a, b))
            owner = np.repeat(np.arange(len(texts)), self.sizes)
            spoilt = np.zeros(len(texts), bool)
            spoilt[owner[~exact[self.words]]] = True
            self.words = self.words[~spoilt[owner]]
            self.sizes[spoilt] = 0
            self.spoilt = spoilt
        else:
            self.spoilt = np.zeros(len(texts), bool)
        self.n_a, self.n_b = (np.array(list(map(len, side)), np.int64) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))

        a_end, b_end = np.cumsum(known.a_size[a]), np.cumsum(known.b_size[b])
        # Between two ends of any kind lies the overlap of one token with one other.
        ends = np.union1d(a_end, b_end)
        linked_a, linked_b = a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)]
        borders = np.concatenate(([0], a_end))[np.cumsum(self.n_a)] if len(a) else np.zeros(len(words), np.int64)
        self.n_links = np.diff(np.searchsorted(ends, borders, "right"), prepend=0)
        self.links = pair_keys(linked_a, linked_b)

        common = np.intersect1d(a_end, b_end, assume_unique=True)
        self.n_groups = np.diff(np.searchsorted(common, borders, "right"), prepend=0)
        self._tokens = known, a, b, a_end, b_end, common

    @cached_property
    def groups(self) -> list[bytes]:
        """The groups of each distinct word, every one closed with a semicolon."""
        known, a, b, a_end, b_end, common = self._tokens
        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + (common[a_group] == a_end)
        written[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * (len(known.a_size) + b) + (common[b_group] == b_end)
        )
        tokens = list(map(known.written.__getitem__, written.tolist()))
        cuts = np.concatenate(([0], np.cumsum(self.n_a + self.n_b))).tolist()
        return [b"".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:])]

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Values of the distinct words added up for each text."""
        total = np.concatenate(([0], np.cumsum(values[self.words])))
        return total[self.starts + self.sizes] - total[self.starts]

    def group_texts(self) -> list[bytes]:
        """The groups of each text, every one closed with a semicolon."""
        words, find = self.words.tolist(), self.groups.__getitem__
        return [b"".join(map(find, words[a : a + n])) for a, n in zip(self.starts.tolist(), self.sizes.tolist())]

    def text_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct words with their links: the texts' numbers, the places of the links, and how
        often the text has the word."""
        held = np.repeat(np.arange(len(self.sizes)), self.sizes) * (len(self.n_links) + 1) + self.words
        held, times = np.unique(held, return_counts=True)
        text, word = held // (len(self.n_links) + 1), held % (len(self.n_links) + 1)
        first = np.cumsum(self.n_links) - self.n_links
        n = self.n_links[word]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(text, n), np.repeat(first[word], n) + inner, np.repeat(times, n)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One key per pair of tokens.  Its upper half is the token of A, scattered over all 32-bit numbers."""
    return (a.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) << np.uint64(32) | b.astype(np.uint64)


@dataclass
class Closed:
    """The closed groups of a range: their text, their numbers, and how often each pair is linked."""

    groups: bytes
    sizes: np.ndarray  # tokens of A and of B, groups, and 1 if a word is not given back
    keys: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, text: str | None, known: Vocabularies) -> Closed:
        if text is None:
            return cls(b"", np.zeros(4, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        found = Aligned([text], known)
        sizes = [found.summed(n)[0] for n in (found.n_a, found.n_b, found.n_groups)]
        used = np.bincount(found.words, minlength=len(found.n_links))
        keys, place = np.unique(found.links, return_inverse=True)
        times = np.bincount(place, np.repeat(used, found.n_links), len(keys)).astype(np.int64)
        return cls(found.group_texts()[0], np.array([*sizes, found.spoilt[0]], np.int64), keys[times > 0], times[times > 0])

    def __add__(self, other: Closed) -> Closed:
        keys, place = np.unique(np.concatenate((self.keys, other.keys)), return_inverse=True)
        times = np.bincount(place, np.concatenate((self.times, other.times)), len(keys)).astype(np.int64)
        return Closed(self.groups + other.groups, self.sizes + other.sizes, keys, times)


@dataclass
class Fragment:
    """A range of a text: ``head``, closed groups, ``tail``.  Without a place to cut, all is head and tail is None."""

    head: str
    closed: Closed
    tail: str | None

    @classmethod
    def of(cls, text: str, known: Vocabularies) -> Fragment:
        first = _CUT.search(text)
        if first is None:
            return cls(text, Closed.of(None, known), None)
        last = len(text) - 1 - _CUT.search(text[::-1]).start()
        inner = text[first.end() : last] if last > first.start() else None
        return cls(text[: first.start()], Closed.of(inner, known), text[last + 1 :])

    def join(self, other: Fragment, known: Vocabularies) -> Fragment:
        """The fragment of both ranges together."""
        if self.tail is None:
            return Fragment(self.head + other.head, other.closed, other.tail)
        if other.tail is None:
            return Fragment(self.head, self.closed, self.tail + other.head)
        middle = Closed.of(self.tail + other.head, known)
        return Fragment(self.head, self.closed + middle + other.closed, other.tail)

    def whole(self, known: Vocabularies) -> Closed:
        """All groups, if the range is a whole text."""
        return Closed.of(self.head, known) + self.closed + Closed.of(self.tail, known)


_FRAGMENT = "row long, part long, head string, tail string, groups binary, sizes binary, keys binary, times binary"


def _fragment_row(row: int, part: int, fragment: Fragment) -> dict:
    closed = fragment.closed
    return {
        "row": row, "part": part, "head": fragment.head, "tail": fragment.tail, "groups": closed.groups,
        "sizes": packed(closed.sizes), "keys": packed(closed.keys), "times": packed(closed.times),
    }


def _closed_of_row(row: dict) -> Closed:
    return Closed(row["groups"], unpacked(row["sizes"]), unpacked(row["keys"]).view(np.uint64), unpacked(row["times"]))


def long_texts(docs: DataFrame, rules: str, model: bytes) -> DataFrame:
    """The groups of very long texts (``row``, ``text``): one closed fragment per text, in ``_FRAGMENT``'s columns.

    Ranges of all texts are dealt over the tasks; then neighbours are joined,
    FAN_IN at a time, until one fragment per text is left.
    """
    longest = docs.agg(F.max(F.length("text"))).first()[0] or 0
    parts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / RANGE).cast("int"))
    ranges = docs.select("row", "text", F.explode(parts).alias("part"))
    ranges = ranges.select("row", "part", F.substring("text", F.col("part") * RANGE + 1, F.lit(RANGE)).alias("text"))
    schema = docs.sparkSession.createDataFrame([], _FRAGMENT).toArrow().schema

    def cut(batches):
        known = vocabularies(rules, model)
        for batch in batches:
            for r in batch.to_pylist():
                row = _fragment_row(r["row"], r["part"], Fragment.of(r["text"], known))
                yield pa.RecordBatch.from_pylist([row], schema)

    def joined(table: pa.Table) -> pa.Table:
        known = vocabularies(rules, model)
        fragments = [(r["part"], Fragment(r["head"], _closed_of_row(r), r["tail"])) for r in table.sort_by("part").to_pylist()]
        while len(fragments) > 1:
            pairs = zip(fragments[::2], fragments[1::2])
            rest = fragments[len(fragments) // 2 * 2 :]
            fragments = [(part, x.join(y, known)) for (part, x), (_, y) in pairs] + rest
        part, fragment = fragments[0]
        return pa.Table.from_pylist([_fragment_row(table["row"][0].as_py(), part // FAN_IN, fragment)], schema)

    def finished(batches):
        known = vocabularies(rules, model)
        for batch in batches:
            for r in batch.to_pylist():
                whole = Fragment(r["head"], _closed_of_row(r), r["tail"]).whole(known)
                yield pa.RecordBatch.from_pylist([_fragment_row(r["row"], 0, Fragment("", whole, None))], schema)

    fragments = ranges.repartition("row", "part").mapInArrow(cut, _FRAGMENT)
    left = -(-longest // RANGE)
    while left > 1:
        group = F.floor(F.col("part") / FAN_IN).alias("group")
        fragments = fragments.groupBy("row", group).applyInArrow(joined, _FRAGMENT)
        left = -(-left // FAN_IN)
    return fragments.mapInArrow(finished, _FRAGMENT)


def align_texts(docs: DataFrame, rules: str, model: bytes) -> DataFrame:
    """How the tokens of both vocabularies line up in every text: one row per document.

    ``rules`` is the content of a byte-level BPE file of the tokenizers library (A),
    ``model`` that of a sentencepiece file (B).  Both read the text with a space
    before it, and names of special tokens as plain text.  Columns: ``doc_id``;
    ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``n_links``, the pairs of tokens
    that overlap; ``count_sum``, the sum over all links of the number of documents
    that link the same two ids; ``n_best``, the links whose number is the highest of
    their id of A, ties included; and ``groups_sha256``, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the vocabularies does not give back
    byte by byte, have no tokens: all numbers are 0 and the digest is empty.  Rows
    that share an id or lack one stay rows of their own.
    """
    long = F.coalesce(F.length("text") > RANGE, F.lit(False))
    sizes = docs.agg(F.sum(F.octet_length("text")), F.count_if(long)).first()
    rows = docs.select("doc_id", "text").where(~long)
    summary = ("groups", "sizes", "keys", "times")
    if sizes[1]:
        # Ids may be missing or shared, so long documents are told apart by a number.
        numbered = staged(docs.select("doc_id", "text").where(long).withColumn("row", F.monotonically_increasing_id()))
        found = long_texts(numbered.select("row", "text"), rules, model).select("row", *summary)
        rows = rows.unionByName(staged(numbered.select("row", "doc_id").join(found, "row").drop("row")), allowMissingColumns=True)
    else:
        rows = rows.select("*", *[F.lit(None).cast("binary").alias(c) for c in summary])

    def summarize(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """The block's pairs, in how many of its documents each is linked, and per document all but the corpus counts."""
        found = Aligned(table["text"].to_pylist(), vocabularies(rules, model))
        long_rows = {i: r for i, r in enumerate(table.select(summary).to_pylist()) if r["sizes"] is not None}
        far = {i: _closed_of_row(r) for i, r in long_rows.items()}
        far = {i: c for i, c in far.items() if not c.sizes[3]}
        keys = np.unique(np.concatenate((found.links, *(c.keys for c in far.values()))))

        text, link, times = found.text_links()
        # Every pair of a document once, with the number of its links there.
        held, place = np.unique(text * len(keys) + np.searchsorted(keys, found.links)[link], return_inverse=True)
        held = [held, *(i * len(keys) + np.searchsorted(keys, c.keys) for i, c in far.items())]
        times = [np.bincount(place, times, len(held[0])).astype(np.int64), *(c.times for c in far.values())]
        held, times = np.concatenate(held), np.concatenate(times)
        order = np.argsort(held, kind="stable") if far else slice(None)
        owner, pair = np.divmod(held[order], max(1, len(keys)))

        numbers = np.array([found.summed(n) for n in (found.n_a, found.n_b, found.n_groups)])
        groups = found.group_texts()
        for i, closed in far.items():
            numbers[:, i] = closed.sizes[:3]
            groups[i] = closed.groups
        digests = [hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in groups]
        starts = pa.array(np.searchsorted(owner, np.arange(len(table) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(part)) for part in (pair.astype(np.int32), times[order])]
        columns = [table["doc_id"], *map(pa.array, numbers), pa.array(digests), *lists]
        kept = pa.table(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"])
        return keys, np.bincount(pair, minlength=len(keys)), kept

    def answer(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Twice the number of documents, plus one if it is the highest of the pair's id of A."""
        first = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(1 << 63)))
        most = np.maximum.reduceat(sums, first) if len(keys) else sums
        return 2 * sums + (sums == np.repeat(most, np.diff(first, append=len(keys))))

    def finish(kept: pa.Table, values: np.ndarray) -> pa.Table:
        pairs, links = (kept[c].combine_chunks() for c in ("pairs", "links"))
        own, times = values[pairs.flatten().to_numpy()], links.flatten().to_numpy()
        starts = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
        for name, part in (("n_links", times), ("n_best", times * (own & 1)), ("count_sum", times * (own >> 1))):
            kept = kept.append_column(name, pa.array(np.diff(np.concatenate(([0], np.cumsum(part)))[starts])))
        return kept.select(names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {' long, '.join(names[1:-1])} long, groups_sha256 string"
    return with_summaries(rows, sizes[0] or 0, summarize, answer, finish, shape)


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align two published vocabularies in all documents.

    Their files ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` are in the folder
    ``tokenizers``, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_texts(spark.read.parquet(f"{folder}/documents.parquet"), rules, model)
