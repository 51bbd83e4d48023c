"""The prefix trie against a plain walk over all beginnings of all conversations."""

import hashlib
import random
import re

from placekit.llm.prefix_trie import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                 sum(len(p) == len(path) + 1 for p in below),
                 sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in members) for p in below),
                 sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(trie):
    got = [tuple(r) for r in trie.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_a_plain_walk(spark):
    chance = random.Random(3)
    # Made-up turns of few different texts, so that beginnings repeat; some conversations go over several bands.
    long = [("user", f"word{chance.randrange(2)} and more") for _ in range(70)]
    conversations = {c: [(chance.choice(["user", "bot"]), chance.choice(["yes", "a b c", ""]))
                         for _ in range(chance.randrange(6))] for c in range(120)}
    conversations |= {200 + c: long[:20 + c] + [("bot", f"end {c % 3}")] for c in range(0, 50, 5)}
    conversations[5000] = list(conversations[210])
    rows = [(c, 3 * n - 40, role or None, text or None, "x") for c, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(turns.repartition(5), ids)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                            "ends_sha256"]
    assert rows_of(trie) == plain_trie(conversations)


def test_long_conversations_span_blocks_of_turns(spark):
    # Made-up turns; the second conversation leaves the first one after 2,500 turns.
    rows = [(c, None if n == 0 else 10 * n, "user", f"t{n}" if n < 2500 or c == 1 else f"other {n}")
            for c in (1, 2) for n in range(2600)]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.depth): r for r in trie.collect()}
    assert len(got) == 1 + 2600 + 100
    assert (got[1, 0].n_leaves, got[1, 0].saved_tokens, got[1, 2500].n_children) == (2, 2500, 2)
    assert (got[2, 2501].parent_conv_id, got[2, 2501].n_convs, got[1, 2400].saved_tokens) == (1, 1, 101)


def test_ties_missing_values_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up turns: repeated and missing turn numbers, a repeated row and a row without a conversation.
    rows = [(1, 2, "b", "late"), (1, None, None, None), (1, 1, "b", "x"), (1, 1, "a", "y"), (2, 0, "", ""),
            (3, 1, "u", "hi"), (3, 1, "u", "hi"), (None, 1, "u", "lost")]
    expected = {1: [("", ""), ("a", "y"), ("b", "x"), ("b", "late")], 2: [("", "")], 3: [("u", "hi"), ("u", "hi")]}
    assert rows_of(prefix_trie(spark.createDataFrame(rows, schema))) == plain_trie(expected)
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
