"""Rows for the tests of this folder.  All texts are made up."""

import random

# Null, empty, blank, without letters, in other scripts, and one very long word.
ODD_TEXTS = [None, "", " \n\t ", "?! 12", "привет 你好 \U0001f600", "x" * 100_000]


def documents(spark, texts):
    """Texts numbered from 1, with more columns named like those that operators use inside."""
    rows = [(i, text, f"b{i}", i, False) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, part long, kept boolean")


def passage(seed, n_words, vocabulary=5000):
    """Random words."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n_words))


def smallest_reachable(nodes, links):
    """For every node the smallest one that it reaches over ``links``."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root
