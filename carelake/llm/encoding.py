"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The vocabulary is a ``tokenizers`` JSON file whose model is BPE with word ends.
Words are counted over all texts; the most frequent ones go into a lexicon with
their ids, which every executor memory-maps.  All other words are merged by the
vocabulary's rules, so ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from carelake.llm.lexicon import Lexicon, packed_lexicon
from carelake.llm.staging import shared_folder, staged
from carelake.llm.words import blocks, text_blocks

#: Words in the lexicon, and the longest one in bytes.
LEXICON_WORDS, LEXICON_BYTES = 50_000, 64
#: Distinct pieces of text that a task remembers at a time, and the longest one in characters.  Together they bound
#: its memory: text without spaces is one long piece, which is not worth remembering.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 48
#: Characters of text after which a task passes its word counts on.
COUNTED_CHARACTERS = 32 << 20

#: White space to Python, but ordinary signs to the vocabulary's split rule.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")
#: The first character without a meaning is U+0378.
_FAR_SIGNS = re.compile("[\u0378-\U0010ffff]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary entries."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def _unknown_signs() -> re.Pattern[str]:
    """Characters newer than this Python's Unicode tables."""
    unknown = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    starts = [c for c, before in zip(unknown, [-2, *unknown]) if c != before + 1]
    ends = [c for c, after in zip(unknown, [*unknown[1:], -2]) if after != c + 1]
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends)) + "]")


class Vocabulary:
    """The rules of one vocabulary file: how texts split into words, and words into tokens."""

    def __init__(self, content: str) -> None:
        rules = json.loads(content)
        model = rules["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        self.merges: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[a], ids[b]] = rank
            self.merged.append(ids[a + b])
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.library = Tokenizer.from_str(content).normalizer, Split(Regex(pattern), "removed", invert=True)
        self.names = {i: t for t, i in (ids | special).items()}

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens.

        Characters that this Python does not know are left to the tokenizers
        library's own tables, so that both agree on which are letters.
        """
        if text.isascii():
            text = text.lower()
            return [text] if text.isalpha() else self.words.findall(text)
        if _FAR_SIGNS.search(text) and _unknown_signs().search(text):
            normalizer, splitter = self.library
            return [word for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
        text = unicodedata.normalize("NFC", text)
        # A capital sigma becomes the same small letter everywhere, also at the end of a word.
        text = text.replace("Σ", "σ").lower()
        return [text] if text.isalpha() else self.words.findall(text)

    def pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text cut at special tokens, each piece with its id if it is one."""
        if self.special_split is None or "<" not in text and not any(s in text for s in self.special):
            yield text, None
        else:
            for piece in self.special_split.split(text):
                yield piece, self.special.get(piece)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: join the pair with the lowest rank, the leftmost first, until none is left."""
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        rank, merged, none = self.merges.get, self.merged, len(self.merged)
        if len(ids) <= 64:
            ids = [-1, *ids, -1]  # the borders pair with nothing
            ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
            while (best := min(ranks)) < none:
                i = ranks.index(best)
                ids[i] = joined = merged[best]
                del ids[i + 1], ranks[i]
                ranks[i - 1] = rank((ids[i - 1], joined), none)
                ranks[i] = rank((joined, ids[i + 1]), none)
            return ids[1:-1]
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        queue = [(found, i) for i, pair in enumerate(zip(ids, ids[1:])) if (found := rank(pair, none)) < none]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            j = after[i]
            if j < 0 or rank((ids[i], ids[j]), none) != best:
                continue
            ids[i], ids[j] = merged[best], -1
            after[i], after[j] = after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (found := rank((ids[left], ids[right]), none)) < none:
                    heapq.heappush(queue, (found, left))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def chunks(text: str) -> list[str]:
    """The text cut at white space, which no token ever crosses."""
    return _SPACES.split(text) if _SEPARATORS.search(text) else text.split()


class _Encoded(dict):
    """Chunks of text and their packed ids; a new chunk's words are looked up in the lexicon, else merged."""

    def __init__(self, rules: Vocabulary, lexicon: Lexicon | None) -> None:
        self.rules, self.lexicon, self.words = rules, lexicon, {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            data = word.encode()
            ids = self.lexicon.get(data) if self.lexicon else None
            if ids is None:
                ids = array("I", self.rules.merge(data)).tobytes()
            if len(word) <= REMEMBERED_LENGTH:
                self.words[word] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        special = self.rules.special_split
        if special is None or not special.search(chunk):
            words = self.rules.split(chunk)
            ids = self._word(words[0]) if len(words) == 1 else b"".join(map(self._word, words))
        else:
            ids = b"".join(
                b"".join(map(self._word, self.rules.split(piece))) if number is None else number.to_bytes(4, "little")
                for piece, number in self.rules.pieces(chunk)
            )
        if len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The packed token ids of a whole text."""
        if len(self) + len(self.words) > 2 * REMEMBERED:
            self.clear()
            self.words.clear()
        return b"".join(map(self.__getitem__, chunks(text)))


def word_counts(docs: DataFrame, rules: str) -> DataFrame:
    """How often each word of at most ``LEXICON_BYTES`` bytes occurs in all texts: ``word, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, read = vocabulary(rules), Counter(), 0

        def counted() -> pa.RecordBatch:
            counts: dict[str, int] = {}
            for chunk, n in held.items():
                if chunk.isascii() and chunk.isalpha():
                    word = chunk.lower()
                    counts[word] = counts.get(word, 0) + n
                    continue
                for piece, number in known.pieces(chunk):
                    for word in known.split(piece) if number is None else ():
                        counts[word] = counts.get(word, 0) + n
            held.clear()
            rows = [(w, n) for w, n in counts.items() if len(w.encode()) <= LEXICON_BYTES]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for value in batch.column("text"):
                text = value.as_py() or ""
                held.update(chunks(text))
                read += len(text)
                if len(held) > REMEMBERED or read > COUNTED_CHARACTERS:
                    yield counted()
                    read = 0
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def publish_lexicon(docs: DataFrame, rules: str) -> str:
    """Build the lexicon of the texts' most frequent words and hand it to all executors; returns its file name.

    The file lies on the cluster's shared storage, and Spark copies it to a node
    before the first task there that needs it.
    """
    spark = docs.sparkSession
    counts = staged(word_counts(docs, rules))
    # The least frequency that leaves few enough words: equally frequent words come in together or not at all.
    levels = counts.groupBy("n").agg(F.count("*").alias("words"))
    above = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = levels.select("n", above.alias("above")).where(F.col("above") <= LEXICON_WORDS).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= least).collect() if least else []
    known = vocabulary(rules)
    content = packed_lexicon({r.word.encode(): known.merge(r.word.encode()) for r in top})
    folder = shared_folder(spark)
    data = spark.createDataFrame([(bytearray(content),)], "value binary")
    data.select(F.col("value").cast("string")).coalesce(1).write.text(folder)
    path = spark.read.format("binaryFile").load(folder).select("path").first().path
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def decoded_text(packed: bytes, names: dict[int, str]) -> str:
    """The tokens that packed ids stand for, separated by spaces."""
    return " ".join(map(names.__getitem__, memoryview(packed).cast("I")))


def encode_texts(docs: DataFrame, tokenizer: str, keep: list[str], decode: bool = False) -> DataFrame:
    """The columns ``keep`` of every row and ``token_ids``: the whole text's ids, 4 bytes each, lowest byte first.

    ``tokenizer`` is the path of the vocabulary file where the job starts.  Null
    and empty texts have no ids.  Names of special tokens inside a text become
    those tokens.  With ``decode``, the column ``decoded`` holds what the ids decode to.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()
    name = publish_lexicon(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What it remembers goes when the task ends, as later jobs on this executor need the memory.
        encoded = _Encoded(vocabulary(rules), Lexicon(SparkFiles.get(name)))
        for batch, texts in text_blocks(batches):
            ids = [encoded.text(t.decode()) for t in texts]
            columns = [*(batch.column(c) for c in keep), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([decoded_text(i, encoded.rules.names) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [*keep, "token_ids", *(["decoded"] if decode else [])]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    shape = f"{fields}, token_ids binary" + ", decoded string" * decode
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, shape)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the tokens that ``token_ids`` stand for, separated by spaces; null ids give a null."""
    with open(tokenizer, encoding="utf-8") as file:
        rules = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = vocabulary(rules).names
        for batch in batches:
            packed = batch.column("token_ids").to_pylist()
            for start, end in blocks([p or b"" for p in packed]):
                texts = [
                    p if p is None else decoded_text(p, names) for p in packed[start:end]
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(c[start:end] for c in batch.columns), pa.array(texts, pa.string())], [*batch.schema.names, "decoded"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the ids and of the decoded text.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_texts(docs, tokenizer, ["doc_id"], decode=True).select(
        "doc_id",
        F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
