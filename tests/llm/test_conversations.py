"""Chat windows: exact round trips, turn-aligned spans and masks.  All turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from carelake.llm.conversations import chat_windows, conversation_digests

ODD = ["", "</s>[INST] ok [/INST]", "\\", "\\\\(", "\\[\\]<", "[a]</s>", "é日本\n", "<\\{", "]", "\\)"]
SHAPE = "conv_id long, turn long, role string, text string, window string"


def made_up_turns() -> list[tuple]:
    rnd = random.Random(4)
    rows = []
    for conv in range(40):
        for turn in range(rnd.randint(1, 30)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = "".join(rnd.choice(ODD + ["word "]) for _ in range(rnd.choice((0, 2, 60, 300))))
            rows.append((conv, turn, role, text, "clash"))
    rows += [(90, None, "user", None, None), (90, 1, None, "x", None), (91, 1, "user", "same", None), (91, 1, "user", "same", None)]
    rows.append((92, 0, "assistant", "long " * 60_000, None))
    return rows


def test_digests_after_reading_back(spark):
    rows = made_up_turns()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SHAPE)).collect()}
    grouped = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        grouped[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == grouped.keys()
    for conv, turns in grouped.items():
        turns.sort()
        learned = "".join(t for _, role, t in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_windows_keep_system_and_budget(spark):
    rows = [(1, 0, "system", "be kind", None)] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} " + "x" * 280, None) for i in range(1, 40)]
    windows = chat_windows(spark.createDataFrame(rows, SHAPE)).orderBy("window").collect()
    assert len(windows) > 3
    for i, window in enumerate(windows):
        assert window.formatted.startswith("[system]be kind</s>")
        assert len(window.formatted) <= 4 * 1024
        repeated = window.formatted[: window.new_from].count("</s>")
        assert repeated == 0 if i == 0 else 2 <= repeated <= 5
        assert all(window.new_from <= t.start for t in window.targets)
    assert chat_windows(spark.createDataFrame([], SHAPE)).count() == 0


def test_windows_count_everything_they_show(spark):
    """Long system turns, long single turns and very many turns, against the budget in characters."""
    rnd = random.Random(6)
    rows = [(1, 0, "system", "s" * 40_000, None), (2, 0, "system", "s" * 1_500, None), (3, 0, "system", "s", None)]
    rows += [(c, i, ("assistant", "user")[i % 2], "t" * rnd.choice((5, 300, 900, 1_900)), None) for c in (1, 2) for i in range(1, 60)]
    rows += [(3, i, ("assistant", "user")[i % 2], f"turn {i}", None) for i in range(1, 5_000)] + [(3, 6_000, "user", "t" * 9_000, None)]
    windows = defaultdict(list)
    for window in chat_windows(spark.createDataFrame(rows, SHAPE)).orderBy("conv_id", "window").collect():
        windows[window.conv_id].append(window)
    assert ["[system]" in w.formatted for w in windows[1]] == [True] + [False] * (len(windows[1]) - 1)
    assert all(w.formatted.startswith("[system]s") for c in (2, 3) for w in windows[c])
    assert [c for c in windows for w in windows[c] if len(w.formatted) > 4 * 1024] == [1, 3]
    for conv, found in windows.items():
        new = "".join(w.formatted[w.new_from :] for w in found)
        assert new == "".join(f"[{role}]{text}</s>" for c, _, role, text, _ in rows if c == conv)
        for before, window in zip(found, found[1:]):
            repeated = window.formatted[: window.new_from].removeprefix(f"[system]{rows[conv - 1][3]}</s>")
            assert before.formatted.endswith(repeated) and len(repeated) <= 4 * 256
