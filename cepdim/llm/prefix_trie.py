"""The trie of all beginnings of conversations that are put together from others.

A rebuilt conversation begins with the first turns of another one, its base, and goes on with its own.
Its texts are never put together.  Every turn is a short reference, a digest of its role and text,
and every beginning of a stored conversation has a fingerprint: the product of its turns in a monoid
of pairs (turns, polynomial), where (m, a) * (n, b) = (m + n, a + x^m * b) modulo a prime.  The
fingerprint of a rebuilt beginning follows from that of the base's first turns and those
of its own conversation.  Beginnings form a node if their fingerprints, their lengths and the references
of their last turns agree.

No conversation or node is gathered in one task: conversations are cut where the sorted
turns are, and the products of the pieces are multiplied afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cepdim.operators.hot_keys import look_up
from cepdim.session import materialize

PRIME = 2**31 - 1
# A polynomial is evaluated at three places, which gives fingerprints of 93 bits.
PLACES = (1_103_515_245, 1_664_525_013, 1_566_083_941)
LANES = ["a0", "a1", "a2"]
# Characters of a text that decide the order of turns with the same number and role.
ORDER_CHARS = 100
# Nodes of one conversation that are added up by one window.
BLOCK = 10_000


def prefix_trie(turns: DataFrame, base_id: Column, head: Column, max_head: int) -> DataFrame:
    """One row for every distinct beginning of the rebuilt conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns count in the
    order of ``turn``, null first; on ties by role, the first ``ORDER_CHARS`` characters of the text, and digest.
    Null roles and texts are empty, and rows without a ``conv_id`` belong to no conversation.
    ``base_id`` and ``head``, expressions of ``conv_id``, say which other conversation each one begins with and how
    many of its turns are taken, at most ``max_head``.  All are taken if there are fewer, none if it does not
    exist; the own turns follow after leaving out as many as ``head``.

    Per node: ``conv_id``, the smallest of its members, which are the conversations that begin with it;
    ``depth``, its turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children
    in its subtree; ``saved_tokens``, the words of all repeated turns in its subtree; ``ends_sha256``, a digest of
    the ids of members that end here, in order and joined by commas.  An empty table has no nodes.
    """
    turns = _with_products(turns)
    convs = materialize(_rebuilt(turns, base_id, head, max_head), "rebuilt-conversations")
    members = materialize(_members(turns, convs), "trie-members")
    return _nodes(members, convs)


def _with_products(turns: DataFrame) -> DataFrame:
    """(conv_id, i, a0, a1, a2, ref, words) for every turn: its number from 1 and the product up to it."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    short = materialize(
        turns.where("conv_id is not null").select(
            "conv_id",
            "turn",
            role.alias("role"),
            F.substring(text, 1, ORDER_CHARS).alias("start"),
            F.substring(digest, 1, 16).alias("ref"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ),
        "turns",
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "start", "ref", "row"]
    pieces = materialize(
        short.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("piece"), "conv_id", "ref", "words")
        .mapInArrow(_multiply, "piece int, conv_id long, i long, a0 long, a1 long, a2 long, ref binary, words long"),
        "turn-products",
    )
    # One row for each task of the sort.
    lasts = pieces.groupBy("piece").agg(F.max(F.struct("conv_id", "i", *LANES)).alias("last")).select("piece", "last.*")
    before = pieces.sparkSession.createDataFrame(
        _products_before(lasts.collect()), "piece int, conv_id long, i_before long, " + ", ".join(
            f"{lane}_before long, {lane}_power long" for lane in LANES)
    )
    joined = pieces.join(F.broadcast(before), ["piece", "conv_id"], "left")
    return joined.select(
        "conv_id",
        (F.col("i") + F.coalesce("i_before", F.lit(0))).alias("i"),
        *[
            F.coalesce((F.col(f"{lane}_before") + F.col(f"{lane}_power") * F.col(lane)) % PRIME, lane).alias(lane)
            for lane in LANES
        ],
        "ref",
        "words",
    )


def _multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of every conversation in a task, and multiply them up to each one."""
    last, count, sums = None, 0, [0] * len(PLACES)
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column(1).to_numpy()
        starts = np.flatnonzero(np.r_[convs[0] != last, convs[1:] != convs[:-1]])
        at = np.arange(len(convs))
        begin = np.zeros(len(convs), np.int64)
        begin[starts] = starts
        begin = np.maximum.accumulate(begin)
        carried = np.cumsum(np.isin(at, starts)) == 0  # still in the conversation of the batch before
        i = at - begin + 1 + np.where(carried, count, 0)
        digits = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4").reshape(len(convs), -1)
        lanes = []
        for lane, x in enumerate(PLACES):
            terms = digits[:, lane].astype(np.int64) % PRIME * _powers(x, i) % PRIME
            total = np.cumsum(terms)
            before = np.where(begin > 0, total[begin - 1], 0)
            lanes.append((total - before + np.where(carried, sums[lane], 0)) % PRIME)
            sums[lane] = int(lanes[-1][-1])
        last, count = convs[-1], int(i[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(i), *map(pa.array, lanes), batch.column(2), batch.column(3)],
            names=["piece", "conv_id", "i", *LANES, "ref", "words"],
        )


def _powers(x: int, exponents: np.ndarray) -> np.ndarray:
    """``x`` to the power of each exponent modulo the prime."""
    result, base, left = np.ones(len(exponents), np.int64), x % PRIME, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * base % PRIME, result)
        base, left = base * base % PRIME, left >> 1
    return result


def _products_before(lasts: list) -> list[tuple]:
    """For each piece whose first conversation may have begun earlier: what to multiply it with from the left."""
    out, conv_id, i, sums = [], None, 0, (0,) * len(PLACES)
    for piece, last_conv, last_i, *last_sums in sorted(lasts):
        powers = [pow(x, i, PRIME) for x in PLACES]
        if conv_id is not None:
            out.append((piece, conv_id, i, *[v for pair in zip(sums, powers) for v in pair]))
        if last_conv == conv_id:
            i, sums = i + last_i, tuple((a + p * b) % PRIME for a, p, b in zip(sums, powers, last_sums))
        else:
            conv_id, i, sums = last_conv, last_i, tuple(last_sums)
    return out


def _rebuilt(turns: DataFrame, base_id: Column, head: Column, max_head: int) -> DataFrame:
    """Per conversation: its length, its first turns from the base, and how its own products continue them."""
    first = F.when(F.col("i") <= max_head, F.struct("i", *LANES, "ref", "words"))
    known = turns.groupBy("conv_id").agg(F.max("i").alias("n"), F.sort_array(F.collect_list(first)).alias("first"))
    known = materialize(known, "first-turns")
    taken = F.slice("base_first", 1, F.least("head", F.size("base_first")))
    plan = (
        known.withColumn("base_id", base_id)
        .withColumn("head", head.cast("int"))
        .join(known.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base_first")), "base_id", "left")
        .withColumn("taken", F.coalesce(taken, F.slice("first", 1, 0)))
        .withColumn("own", F.get("first", F.least("head", F.size("first")) - 1))
        .withColumn("last", F.get("taken", F.size("taken") - 1))
        .withColumn("shift", F.col("head") - F.size("taken"))
    )
    # An own turn moves up by ``shift`` places, which divides its term by that power of x.
    scales = {
        lane: F.get(F.array(*[F.lit(pow(x, -s, PRIME)).cast("long") for s in range(max_head + 1)]), F.col("shift"))
        for lane, x in zip(LANES, PLACES)
    }
    return plan.select(
        "conv_id",
        "head",
        "shift",
        "taken",
        (F.size("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("length"),
        *[scale.alias(f"{lane}_scale") for lane, scale in scales.items()],
        *[
            F.pmod(
                F.coalesce(F.col(f"last.{lane}"), F.lit(0)) - F.coalesce(F.col(f"own.{lane}"), F.lit(0)) * scale % PRIME,
                F.lit(PRIME),
            ).alias(f"{lane}_head")
            for lane, scale in scales.items()
        ],
    )


def _members(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """(conv_id, length, depth, node, words) for every beginning of every rebuilt conversation."""

    def node(depth: Column, lanes: list[Column], ref: Column) -> Column:
        return F.concat_ws(":", depth, *lanes, F.base64(ref)).alias("node")

    root = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit("0").alias("node"), F.lit(0).cast("long").alias("words"))
    heads = convs.select("conv_id", "length", F.explode("taken").alias("t")).select(
        "conv_id", "length", F.col("t.i").alias("depth"),
        node(F.col("t.i"), [F.col(f"t.{lane}") for lane in LANES], F.col("t.ref")), "t.words",
    )
    depth = F.col("i") - F.col("shift")
    lanes = [(F.col(f"{lane}_head") + F.col(lane) * F.col(f"{lane}_scale")) % PRIME for lane in LANES]
    tails = look_up(turns, convs.drop("taken"), "conv_id").where(F.col("i") > F.col("head")).select(
        "conv_id", "length", depth.alias("depth"), node(depth, lanes, F.col("ref")), "words"
    )
    return root.unionByName(heads).unionByName(tails)


def _nodes(members: DataFrame, convs: DataFrame) -> DataFrame:
    nodes = materialize(
        members.groupBy("node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            (F.max("length") == F.col("depth")).alias("leaf"),
            F.max("words").alias("words"),
        )
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")),
        "trie-nodes",
    )
    # The nodes with the same smallest member are the end of its path, from ``top`` down.  A subtree is made of
    # the whole ends of its other members and that of its smallest one from the node on.
    ends = materialize(
        nodes.groupBy("conv_id").agg(
            F.min("depth").alias("top"), F.sum("saved").alias("end_saved"), F.max("leaf").cast("long").alias("end_leaves")
        ),
        "trie-paths",
    )
    subtrees = (
        look_up(members.select("conv_id", "node", "depth"), ends, "conv_id")
        .groupBy("node")
        .agg(
            F.coalesce(F.sum("end_saved"), F.lit(0)).alias("all_saved"),
            F.sum("end_leaves").alias("n_leaves"),
            F.count(F.when(F.col("top") == F.col("depth") + 1, 1)).alias("branches"),
        )
    )
    # A path begins below a node of another member, which is looked up once for each path.
    above = members.join(
        ends.where("top > 0").select("conv_id", (F.col("top") - 1).alias("depth")), ["conv_id", "depth"]
    ).select("conv_id", "node")
    parents = look_up(above, nodes.select("node", F.col("conv_id").alias("parent")), "node").select("conv_id", "parent")
    return (
        _saved_above(nodes)
        .join(subtrees, "node")
        .join(_ids_that_end(members), "node", "left")
        .join(ends.select("conv_id", "top").join(parents, "conv_id", "left"), "conv_id")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
            "n_convs",
            (F.col("branches") + F.col("continues").cast("long")).alias("n_children"),
            "n_leaves",
            (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _saved_above(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the words saved by those of the same path above each one, and whether the path goes on."""
    nodes = nodes.withColumn("block", F.floor(F.col("depth") / BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("conv_id", "block").agg(F.sum("saved").alias("sum"), F.max("depth").alias("deepest"))
    blocks = blocks.select(
        "conv_id",
        "block",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
        F.max("deepest").over(Window.partitionBy("conv_id")).alias("bottom"),
    )
    return (
        nodes.withColumn("within", F.coalesce(F.sum("saved").over(inside), F.lit(0)))
        .join(blocks, ["conv_id", "block"])
        .select(
            "node", "conv_id", "depth", "n_convs",
            (F.col("within") + F.col("before")).alias("saved_above"),
            (F.col("bottom") > F.col("depth")).alias("continues"),
        )
    )


def _ids_that_end(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) for nodes where members end.

    Tasks join their sorted ids to longer texts first, so that the digest of a node with very many
    ids only has to run over these.
    """
    ended = members.where("depth = length").select("node", "conv_id")
    texts = (
        ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(_join_ids, "node string, first long, ids string")
    )
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _digest_ids, "node string, ends_sha256 string"
    )


def _runs(nodes: list[str]) -> Iterator[tuple[int, int]]:
    starts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
    return zip(starts, [*starts[1:], len(nodes)])


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in _runs(nodes)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.string()))],
            names=["node", "first", "ids"],
        )


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def rows(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in found], pa.string()) for i in range(2)], names=["node", "ends_sha256"]
        )

    for batch in batches:
        found = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                found.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield rows(found)
    if node is not None:
        yield rows([(node, digest.hexdigest())])
