"""Secret scan: every rule in one automaton, one pass over each text's bytes.

A rule is a regular expression for the *head* of a secret and a byte class for
its *tail*, or an expression for its *body* where that has a form of its own.  All
heads compile together: syntax to a nondeterministic automaton, subset
construction, then merging of equal states, giving one transition array.  A
state tells which heads end there.  The head's start is read back with the
rule's mirrored automaton, and the tail runs on as far as its class allows.
A private key's body runs on to its END line, or over its base64 lines where
that line is missing.

Matches of one rule never overlap: the leftmost wins and takes its whole tail,
even where it is then dropped as too short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``head``: literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``; ``tail``: a byte class or empty.

    ``body``: any regular expression that may match nothing, for what follows a head without tail.
    """

    kind: str
    head: str
    tail: str = ""
    least_tail: int = 0
    ignore_case: bool = False
    body: str = ""


#: What stands between a key's lines: line ends, also escaped ones, and marks of quotes, strings, comments and changes.
_GAP = r"""(?:\\[rn]|(?!-----)[\s"'\\+,>#*/|-])+"""
#: Up to the END line if no other such line comes before it; else headers, long base64 lines and the rest of one behind them.
KEY_BODY = (
    r"(?:[^-]*(?:-(?!----)[^-]*)*-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\n\\]{{0,80}}){{0,2}}(?:{_GAP}[A-Za-z0-9+/]{{16,}}=*)+(?:{_GAP}[A-Za-z0-9+/]+=*)?"
    r"|)"
)
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]""",
        "[A-Za-z0-9+/_.=-]",
        5,
        ignore_case=True,
    ),
    Rule("access", "AKIA[A-Z0-9]", "[A-Z0-9]", 15),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", body=KEY_BODY),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]", "[A-Za-z0-9]", 35),
    Rule("chat", "xox[abprs]-[A-Za-z0-9]", "[A-Za-z0-9-]", 9),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]", "[A-Za-z0-9_-]", 9),
)

_PIECE = re.compile(r"\[(?:\\.|[^\]])+\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+\}|.", re.S)


class _Machine:
    """A nondeterministic automaton over bytes: ``steps[state]`` lists (byte set, next), ``free[state]`` next states."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return frozenset(found)


def _byte_set(piece: str, ignore_case: bool) -> frozenset[int]:
    one = re.compile(piece if piece[0] in "[\\" or piece == "." else re.escape(piece), re.I | re.A if ignore_case else re.A)
    return frozenset(b for b in range(128) if one.fullmatch(chr(b)))


def _parsed(pieces: list[str], ignore_case: bool):
    """Nested (kind, ...) tuples for a rule's pieces, consumed from the front."""
    choices, row = [], []
    while pieces and pieces[0] != ")":
        piece = pieces.pop(0)
        if piece == "|":
            choices.append(("row", row))
            row = []
        elif piece == "(":
            row.append(_parsed(pieces, ignore_case))
            pieces.pop(0)
        elif piece in ("?", "*"):
            row[-1] = (piece, row[-1])
        elif piece == "+":
            row.append(("*", row[-1]))
        elif piece[0] == "{":
            row.extend([row[-1]] * (int(piece[1:-1]) - 1))
        else:
            row.append(("bytes", _byte_set(piece, ignore_case)))
    return ("any", [*choices, ("row", row)])


def _add(machine: _Machine, part, start: int, mirrored: bool) -> int:
    """Add a part behind ``start``; returns the state where it ends."""
    kind, inner = part
    if kind == "row":
        for each in reversed(inner) if mirrored else inner:
            start = _add(machine, each, start, mirrored)
        return start
    end = machine.state()
    if kind == "bytes":
        machine.steps[start].append((inner, end))
    elif kind == "any":
        for each in inner:
            machine.free[_add(machine, each, start, mirrored)].append(end)
    elif kind == "?":
        machine.free[start].append(end)
        machine.free[_add(machine, inner, start, mirrored)].append(end)
    else:
        machine.free[start].append(end)
        machine.free[_add(machine, inner, end, mirrored)].append(end)
    return end


def _merged(table: np.ndarray, marks: list[frozenset[int]]) -> tuple[np.ndarray, list[frozenset[int]]]:
    """Merge states that no input can tell apart; state 0 stays first, marked states come last."""
    known = {m: i for i, m in enumerate(sorted(set(marks), key=lambda m: (len(m) > 0, sorted(m))))}
    group = np.array([known[m] for m in marks])
    while True:
        _, finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    first = np.unique(group, return_index=True)[1]
    order = sorted(range(len(first)), key=lambda g: (len(marks[first[g]]) > 0, g != group[0], g))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    picked = first[order]
    return place[group[table[picked]]], [marks[i] for i in picked]


def compiled(rules: tuple[Rule, ...], *, mirrored: bool = False) -> tuple[list[int], list[frozenset[int]]]:
    """The combined automaton: a flat list with 256 entries per state, and the rules whose head ends in each state.

    Entries are already multiplied by 256.  Normally a head may start at any
    byte; a ``mirrored`` automaton reads one head backwards from its last byte,
    and falls into a last, extra state when no start can follow.
    """
    machine = _Machine()
    root, ends = machine.state(), {}
    for number, rule in enumerate(rules):
        tree = _parsed(_PIECE.findall(rule.head), rule.ignore_case)
        ends[_add(machine, tree, root, mirrored)] = number
    start = machine.closure([root])
    states, rows, todo = {start: 0}, [], [start]
    for current in todo:
        row = []
        moves = [step for s in current for step in machine.steps[s]]
        for byte in range(128):
            reached = [to for allowed, to in moves if byte in allowed]
            nxt = machine.closure(reached if mirrored else [root, *reached])
            if nxt not in states:
                states[nxt] = len(states)
                todo.append(nxt)
            row.append(states[nxt])
        outside = frozenset() if mirrored else start
        if outside not in states:
            states[outside] = len(states)
            todo.append(outside)
        rows.append(row + [states[outside]] * 128)
    marks = [frozenset(ends[s] for s in current if s in ends) for current in todo]
    table, marks = _merged(np.array(rows), marks)
    return (table * 256).ravel().tolist(), marks


class Scanner:
    """Finds the spans of all rules' matches in a text."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.table, self.marks = compiled(rules)
        self.first_marked = 256 * next(i for i, m in enumerate(self.marks) if m)
        self.mirrors = [compiled((rule,), mirrored=True) for rule in rules]
        self.tails = [re.compile((f"{r.tail}*" if r.tail else r.body).encode()) for r in rules]

    def _start(self, number: int, data: bytes, end: int, floor: int) -> int | None:
        """The leftmost start, not before ``floor``, of a head that ends at ``end``."""
        table, marks = self.mirrors[number]
        state, found = 0, None
        dead = 256 * next(i for i, m in enumerate(marks) if not m and set(table[256 * i : 256 * i + 256]) == {256 * i})
        for i in range(end - 1, floor - 1, -1):
            state = table[state + data[i]]
            if state == dead:
                break
            if marks[state >> 8]:
                found = i
        return found

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every match in the UTF-8 text, in code points, by start and rule."""
        table, limit, state = self.table, self.first_marked, 0
        taken, found = [0] * len(self.rules), []
        for end, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= limit:
                for number in self.marks[state >> 8]:
                    if end <= taken[number] or (start := self._start(number, data, end, taken[number])) is None:
                        continue
                    taken[number] = stop = self.tails[number].match(data, end).end()
                    if stop - end >= self.rules[number].least_tail:
                        found.append((start, number, stop))
        found.sort()
        if found and not data.isascii():
            marks = np.frombuffer(data, np.uint8)
            before = np.concatenate(([0], np.cumsum((marks & 0xC0) != 0x80)))
            found = [(int(before[a]), number, int(before[b])) for a, number, b in found]
        return found


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


FOUND = "array<struct<kind:string,start:long,end:long>>"


def _scanned(rules: tuple[Rule, ...], kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(rules).spans
        kinds = [rule.kind for rule in rules]
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [
                [{"kind": kinds[n], "start": a, "end": b} for a, n, b in scan(t.as_py() or b"")] for t in texts
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, shape)], [*kept, "secrets"])

    return run


def find_secrets(docs: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` of every row and ``secrets``: kind, start and end of each match in ``text``.

    Positions count code points, ends are exclusive.  Matches are ordered by
    start, then by the rules' order.  Null and empty texts have none.
    """
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    columns = list(dict.fromkeys([*keep, "text"]))
    return docs.select(*columns).mapInArrow(_scanned(rules, keep), f"{fields}, secrets {FOUND}")


def masked(data: bytes, rules: tuple[Rule, ...] = RULES) -> bytes:
    """The text with every secret replaced by ``[kind]``.

    Overlapping matches are replaced together, under the kind of the first.
    """
    found = scanner(rules).spans(data)
    if not found:
        return data
    text, pieces, done = data.decode(), [], 0
    for start, number, end in found:
        if start >= done:
            pieces += text[done:start], f"[{rules[number].kind}]"
        done = max(done, end)
    return "".join([*pieces, text[done:]]).encode()


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``[kind]``; null texts stay null."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            texts = [t if t is None else masked(t, rules) for t in column.cast(pa.binary()).to_pylist()]
            columns = batch.columns
            columns[place] = pa.array(texts, pa.binary()).cast(column.type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    basic = ("assign", "access", "hex")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
