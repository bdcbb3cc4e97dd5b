"""The main text of web pages, without what their host repeats around it.

Markup names many parts of a page, but not all.  What lies outside of the article is judged by
the other pages of the host: the words there, page after page, are one long text, and its sorted
suffixes show which passages occur on several pages.  Suffixes that share their first
``PASSAGE`` words form one interval of that order, so a table with a row for each suffix,
grouped by these words, finds every repeated passage however large the host is, and no task holds a
host.  Blocks that lie mostly in such passages are boilerplate; unique ones stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.llm.markup import ARTICLE, NAMED, OUTSIDE, text_blocks_of
from cepdim.llm.words import mix, text_blocks, word_hashes
from cepdim.operators.hot_keys import look_up
from cepdim.session import materialize

# Words that a passage needs to count as repeated.
PASSAGE = 5
# Pages with repeated passages, and these, that are sent to every task.  More are joined by a shuffle.
FEW_PAGES, FEW_PLACES = 100_000, 5_000_000


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with ``text``, the article as blocks joined by line feeds.

    ``pages`` needs ``page_id``, ``url`` and ``html``, of which the result has the first two; other columns are
    ignored.  The page is read whole; without text, ``text`` is empty.

    Blocks of the article always stay, also where other pages quote or copy them.  Blocks that the
    markup names as a menu, header, footer, sidebar, form, advert, notice or comment go.  Any other
    block goes if at least half of its words lie in passages that another page of the host repeats outside of its
    article.  A passage has ``PASSAGE`` or more words, or fewer if both pages end with it.  The same page stored
    twice is no other page.  If nothing of a page is left by that, it copies another page, and these blocks stay.
    """
    pages = pages.select("page_id", "url", "html").withColumn("page", _page())
    outside = materialize(
        pages.select("page", _host().alias("host"), "html").mapInArrow(
            _outside, "page long, passages array<long>, unnamed array<int>"
        ),
        "text-outside-articles",
    )
    repeats = materialize(_repeated_places(outside), "repeated-passages")
    pages_of, places = repeats.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("places")), F.lit(0))).first()
    if pages_of <= FEW_PAGES and places <= FEW_PLACES:
        judged = pages.join(F.broadcast(repeats), "page", "left")
    else:
        judged = look_up(pages, repeats, "page")
    return judged.select("page_id", "url", "html", "places").mapInArrow(
        _texts, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"
    )


def _host() -> Column:
    return F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)))


def _page() -> Column:
    """The same for pages of a host with the same content."""
    return F.xxhash64(_host(), F.coalesce("html", F.lit("")))


def _outside(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of a page outside of its article, the hash of the passage that starts there.

    ``unnamed`` lists the places of passages with words of a block that the markup does not name.
    """
    for part, texts in text_blocks(batches, text="html"):
        passages, unnamed = [], []
        for host, html in zip(part.column(1).to_pylist(), texts):
            places, words = _stream(text_blocks_of((html or b"").decode()))
            passages.append(_passages(words, host))
            touched = np.convolve(places == OUTSIDE, np.ones(PASSAGE, int))[PASSAGE - 1 :] if len(places) else places
            unnamed.append(np.flatnonzero(touched).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(passages, pa.list_(pa.int64())), pa.array(unnamed, pa.list_(pa.int32()))],
            names=["page", "passages", "unnamed"],
        )


def _stream(blocks: list[tuple[int, str]]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all blocks outside of the article, and where each one lies."""
    words = [(place, word) for place, text in blocks if place != ARTICLE for word in text.encode().split()]
    return np.array([place for place, _ in words], int), [word for _, word in words]


def _passages(words: list[bytes], host: int) -> np.ndarray:
    """A hash of the host and the ``PASSAGE`` words from each word on, fewer at the end of the page."""
    total = np.full(len(words), np.int64(host).view(np.uint64))
    hashes = np.r_[word_hashes(words), np.zeros(PASSAGE - 1, np.uint64)]
    for i in range(PASSAGE):
        total = mix(total + hashes[i : i + len(words)])
    return total.view(np.int64)


def _repeated_places(outside: DataFrame) -> DataFrame:
    """(page, places): where passages start that another page of the host has as well."""
    # Of the pages with a passage the first and the last are enough; every task combines its own before the shuffle.
    repeated = (
        outside.select("page", F.explode("passages").alias("passage"))
        .groupBy("passage")
        .agg(F.min("page").alias("one"), F.max("page").alias("other"))
        .where("one <> other")
        .select("passage", F.lit(True).alias("repeated"))
    )
    unnamed = outside.where(F.size("unnamed") > 0).select("page", "passages", F.explode("unnamed").alias("place"))
    starts = unnamed.select("page", "place", F.get("passages", F.col("place")).alias("passage"))
    return look_up(starts, repeated, "passage").where("repeated").groupBy("page").agg(F.collect_set("place").alias("places"))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, text="html"):
        found = [
            main_text(text_blocks_of((html or b"").decode()), places or [])
            for html, places in zip(texts, part.column(3).to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"]
        )


def main_text(blocks: list[tuple[int, str]], repeated: list[int]) -> str:
    """The blocks that stay, where repeated passages start at these words outside of the article."""
    places, _ = _stream(blocks)
    covered = np.zeros(len(places) + PASSAGE, bool)
    for i in range(PASSAGE):
        covered[np.array(repeated, int) + i] = True
    unique, at = [], 0
    for place, text in blocks:
        if place != ARTICLE:
            size = len(text.encode().split())
            unique.append(2 * covered[at : at + size].sum() < size)
            at += size
        else:
            unique.append(True)
    kept = [text for (place, text), alone in zip(blocks, unique) if place != NAMED and alone]
    return "\n".join(kept or [text for place, text in blocks if place != NAMED])
