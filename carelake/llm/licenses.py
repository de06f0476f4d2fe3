"""License scan with marked-up templates.

A template is the wording of a notice or of a whole license.  ``<<optional>> ... <<end>>`` encloses
words that may be missing, ``<<any 12>>`` stands for up to 12 words of any
kind.  Everything else is mandatory and must match word for word, so a license with
conditions of its own is not taken for the one that it was made from.  All templates
compile to one automaton over words: subset construction gives a table from
(state, word) to the next state.

Texts are scanned in lock step: every position of a block of texts starts a run
of its own, and all runs advance together by one word, in numpy.  Runs that can
match no template any more are dropped, which leaves very few after two steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import license_texts
from carelake.llm.words import PUNCTUATION_BREAKS, hashed_words, text_blocks, word_hash


@dataclass(frozen=True)
class Template:
    """``phrase``: a few words that name a license but are no notice by themselves."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)
NOTICES = (
    Template("mit", "<<optional>> this <<any 3>> is <<end>> <<optional>> released <<end>> <<optional>> licensed <<end>> <<optional>> available <<end>> under the <<optional>> terms of the <<end>> mit license"),
    Template("mit", license_texts.MIT),
    Template("apache-2.0", "licensed under the apache license <<optional>> version <<end>> 2 0 <<optional>> the license <<end>>"),
    Template("gpl-3.0", "licensed under the <<optional>> terms of the <<end>> gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 3 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("gpl-2.0", "licensed under the <<optional>> terms of the <<end>> gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("gpl-3.0", "redistribute it and or modify it under the terms of the gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 3 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("gpl-2.0", "redistribute it and or modify it under the terms of the gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("cc-by-nc-4.0", "licensed under <<optional>> a creative commons <<end>> <<optional>> the <<end>> cc by nc 4 0 <<optional>> license <<end>>"),
    Template("cc-by-nc-4.0", "licensed under <<optional>> a <<end>> <<optional>> the <<end>> creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-4.0", "licensed under <<optional>> a <<end>> <<optional>> the <<end>> cc by 4 0 <<optional>> license <<end>>"),
    Template("cc-by-4.0", "licensed under <<optional>> a <<end>> <<optional>> the <<end>> creative commons attribution 4 0 international license"),
    Template("bsd-2-clause", license_texts.BSD_2_CLAUSE),
    Template("bsd-3-clause", license_texts.BSD_3_CLAUSE),
    Template("isc", license_texts.ISC),
    Template("lgpl-2.1", "licensed under the <<optional>> terms of the <<end>> gnu <<optional>> lesser <<end>> general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2 1 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("lgpl-2.1", "redistribute it and or modify it under the terms of the gnu <<optional>> lesser <<end>> general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2 1 <<optional>> of the license <<end>> <<optional>> or at your option any later version <<end>>"),
    Template("copyright", "copyright <<optional>> c <<end>> <<any 8>> all rights reserved"),
)
TEMPLATES = PHRASES + NOTICES

_PIECE = re.compile(r"<<\w+(?: \d+)?>>|[a-z0-9]+")


@dataclass(frozen=True)
class Automaton:
    """``table[state, word]`` is the next state; word 0 is any word not in ``vocabulary``; state 0 is dead, 1 the start."""

    vocabulary: np.ndarray
    table: np.ndarray
    ends: np.ndarray


@lru_cache(maxsize=4)
def automaton(templates: tuple[Template, ...]) -> Automaton:
    """Compile the templates; ``ends[state, t]`` tells whether template ``t`` is complete in that state."""
    steps: list[tuple[int, int]] = [(0, 0)]  # of each place: the word it takes (0: any, -1: none), and the place behind
    skips: list[list[int]] = [[]]
    words: dict[str, int] = {}
    final: dict[int, int] = {}

    def place() -> int:
        steps.append((-1, 0))
        skips.append([])
        return len(steps) - 1

    root = place()
    for number, template in enumerate(templates):
        at = place()
        skips[root].append(at)
        opened = []
        for piece in _PIECE.findall(template.text.lower()):
            if piece == "<<optional>>":
                opened.append(at)
            elif piece == "<<end>>":
                skips[opened.pop()].append(at)
            else:
                count = int(piece[6:-2]) if piece.startswith("<<any ") else 1
                fillers = []
                for _ in range(count):
                    behind = place()
                    steps[at] = (0 if piece.startswith("<<") else words.setdefault(piece, len(words) + 1), behind)
                    fillers.append(at)
                    at = behind
                if piece.startswith("<<"):
                    for filler in fillers:
                        skips[filler].append(at)
                after = place()
                skips[at].append(after)
                at = after
        final[at] = number

    def closure(places) -> frozenset[int]:
        found, todo = set(places), list(places)
        while todo:
            fresh = [p for p in skips[todo.pop()] if p not in found]
            found.update(fresh)
            todo += fresh
        return frozenset(found)

    start = closure([root])
    states, todo, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for current in todo:
        moves = [steps[p] for p in current if steps[p][0] >= 0]
        row = [0] * (len(words) + 1)
        for word in sorted({wanted for wanted, _ in moves}):
            reached = closure([to for wanted, to in moves if wanted in (0, word)])
            if reached not in states:
                states[reached] = len(states)
                todo.append(reached)
            if word:
                row[word] = states[reached]
            else:
                row = [states[reached]] * len(row)
        rows.append(row)
    ends = np.zeros((len(todo), len(templates)), bool)
    for i, current in enumerate(todo):
        for p in current & final.keys():
            ends[i, final[p]] = True
    hashes = np.array([word_hash(w) for w in words], np.uint64)
    order = np.argsort(hashes)
    return Automaton(hashes[order], np.array(rows, np.int32)[:, np.concatenate(([0], order + 1))], ends)


def matches(words: np.ndarray, counts: np.ndarray, templates: tuple[Template, ...]) -> np.ndarray:
    """Rows of (text, template, first word, number of words), the longest match per start and template."""
    machine = automaton(templates)
    place = np.minimum(np.searchsorted(machine.vocabulary, words), len(machine.vocabulary) - 1)
    symbols = np.where(machine.vocabulary[place] == words, place + 1, 0)
    stops = np.repeat(np.cumsum(counts), counts)
    start = np.flatnonzero(machine.table[1, symbols])
    state, length = np.ones(len(start), np.int32), 0
    longest: dict[tuple[int, int], int] = {}
    while len(start):
        state = machine.table[state, symbols[start + length]]
        length += 1
        for run, template in zip(*np.nonzero(machine.ends[state])):
            longest[int(start[run]), int(template)] = length
        alive = (state > 0) & (start + length < stops[start])
        start, state = start[alive], state[alive]
    found = np.array([(a, t, n) for (a, t), n in sorted(longest.items())], np.int64).reshape(-1, 3)
    text = np.searchsorted(np.cumsum(counts), found[:, 0], side="right")
    return np.column_stack((text, found[:, 1], found[:, 0] - (np.cumsum(counts) - counts)[text], found[:, 2]))


def closest(found: np.ndarray, templates: tuple[Template, ...]) -> np.ndarray:
    """The matches without those of notices that a longer notice covers from the same word on: "version 2" in "version 2.1"."""
    notice = np.array([not t.phrase for t in templates])[found[:, 1]]
    starts, group = np.unique(found[:, [0, 2]], axis=0, return_inverse=True)
    longest = np.zeros(len(starts), np.int64)
    np.maximum.at(longest, group.ravel()[notice], found[notice, 3])
    return found[~notice | (found[:, 3] == longest[group.ravel()])]


MATCH = "struct<label:string,phrase:boolean,start:long,length:long>"


def _scanned(templates: tuple[Template, ...], kept: list[str]):
    shape = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            words, counts = hashed_words(texts, PUNCTUATION_BREAKS)
            found: list[list[dict]] = [[] for _ in texts]
            for text, t, first, length in closest(matches(words, counts, templates), templates).tolist():
                found[text].append({"label": templates[t].label, "phrase": templates[t].phrase, "start": first, "length": length})
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(found, pa.list_(shape))],
                [*kept, "n_words", "licenses"],
            )

    return run


def find_licenses(docs: DataFrame, keep: list[str], templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """The columns ``keep`` of every row, its number of words, and every template match in ``text``.

    Words are runs of letters and digits (all characters beyond ASCII count as
    letters), ASCII letters in lower case.  ``start`` counts words from 0.  Of notices
    that begin at the same word, only the longest counts.  Null
    texts and texts without words have no match.
    """
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        _scanned(templates, keep), f"{fields}, n_words long, licenses array<{MATCH}>"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording of every document: phrase counts and places, labels, and a score.

    The score is 0 without any wording, 0.5 with phrases only, and rises to 1
    with the number of words that the longest notice matches.
    """
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    phrases = F.filter("licenses", lambda m: m["phrase"])
    notices = F.filter("licenses", lambda m: ~m["phrase"])
    longest = F.array_max(F.transform(notices, lambda m: m["length"]))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.when(longest.isNotNull(), 1 - F.lit(0.5) / longest)
        .when(F.size(phrases) > 0, F.lit(0.5))
        .otherwise(F.lit(0.0))
        .alias("score"),
    )
