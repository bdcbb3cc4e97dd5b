"""The trie of rebuilt conversations, compared with one that puts their texts together.  All turns are made up."""

import hashlib
import random
import re
import zlib

import pytest

from cepdim.llm import prefix_trie as trie
from cepdim.llm.jobs import share_conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, piece int"


def plain_trie(rows):
    held = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            held.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    held = {c: [turn[2:] for turn in sorted(turns)] for c, turns in held.items()}
    rebuilt = {}
    for c, turns in held.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(held.get(c - c % 20, [])[:h] + turns[h:])
    members = {}
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[child] for child in children.get(node, [])]
        sums[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), *sums[node],
         hashlib.sha256(",".join(str(c) for c in m if rebuilt[c] == node).encode()).hexdigest())
        for node, m in members.items()
    )


def few_words(seed, count, longest=7, words=3):
    pick = random.Random(seed)
    return [
        (c, turn, pick.choice(["user", "tool", None]), pick.choice([None, "a  b", "a b\n", "c", "d é f", ""][: words + 2]))
        for c in range(count)
        for turn in range(pick.randrange(longest))
    ]


@pytest.mark.parametrize("rows", [
    few_words(1, 150),
    few_words(2, 30, words=4) + [(c, turn, "user", "same") for c in range(100, 180) for turn in range(3)],
    # One conversation holds most turns.
    few_words(3, 10) + [(41, t, "user", f"w {t % 5}") for t in range(700)] + [(42, t, "user", f"w {t % 5}") for t in range(650)],
    # Repeated rows and turns, no turn, no id, and a base without turns of its own.
    [(5, None, "x", "1"), (5, 2, "b", "2"), (5, 2, "a", "3"), (5, 2, "a", "3"), (None, 1, "a", "b"), (25, 1, "u", None)] * 2,
    [],
], ids=["random", "copies", "long", "odd", "none"])
def test_nodes_equal_those_of_a_plain_trie(spark, scratch, rows, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 100)
    table = [(*row, "x", 1) for row in rows]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{scratch}/conversations.parquet")
    got = share_conversation_prefixes(spark, scratch).collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in got) == plain_trie(rows)


def test_products_do_not_depend_on_where_a_conversation_is_cut():
    pick = random.Random(4)
    digits = [[pick.randrange(trie.PRIME) for _ in range(3)] for _ in range(50)]

    def product(turns):
        return len(turns), tuple(
            sum(t[lane] * pow(x, i, trie.PRIME) for i, t in enumerate(turns, 1)) % trie.PRIME
            for lane, x in enumerate(trie.PLACES))

    lasts = [(piece, 9, *product(digits[a:b])) for piece, (a, b) in enumerate([(0, 7), (7, 20), (20, 50)])]
    flat = [(piece, conv, n, *sums) for piece, conv, n, sums in lasts]
    (_, _, count, *values), = trie._products_before([(p, *rest) for p, *rest in flat] + [(3, 10, 1, 1, 1, 1)])[2:]
    assert (count, tuple(values[::2])) == product(digits)
