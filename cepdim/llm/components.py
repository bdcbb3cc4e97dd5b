"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps that keep the components and shorten all paths: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Few steps are needed even for long chains.  Both are
    aggregations and joins, so a node with very many neighbours is never
    gathered in one place.  Every step is stored in the shared work folder, and the
    loop ends when a step changes nothing.  Edges may be repeated, point either
    way, join a node to itself or hold nulls, which link nothing.
    """
    edges = materialize(_oriented(edges.select("a", "b")), "edges")
    before = None
    while (now := _fingerprint(edges)) != before and now[0]:
        before = now
        edges = materialize(_hand_over_smaller(_hand_over_larger(edges)), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum("b")
    ).first()
    return tuple(row)


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return _oriented(
        both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    )


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return _oriented(moved.unionByName(smallest.select("a", F.col("root").alias("b"))))
