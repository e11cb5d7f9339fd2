"""Passages that repeat across documents, found by MinHash banding of paragraphs.

A paragraph is a line of at least ``SHINGLE`` words, compared as a whole with other lines. Line breaks
don't help to find a passage that was pasted into the middle of other text. So a paragraph is also
a run of ``PARAGRAPH`` words that starts wherever the words themselves say so:
at the shingle with the least hash among ``SPACING`` neighbours. Two texts that share
``PARAGRAPH + SPACING - 1`` words in a row (51) share at least one such run. Paragraphs with an equal MinHash in one of the bands are verified by exact Jaccard similarity of their shingles,
and connected ones form a group that stays only in its first document. From there each is followed
in both directions, word by word, to where its text and that of the first document differ; a
similar line counts to its end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcdc.llm.tables import beside_small, briefly_written, free_name, stored, written
from riskcdc.operators.graph import linked_components

SHINGLE = 5
PARAGRAPH = 28
SPACING = 24
SIMILARITY = 0.8
RECALL = 0.95
#: Paragraphs that are compared with others at once.
BLOCK = 256

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tune_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 1) -> int:
    """Bands of ``rows`` MinHashes needed to find that share of the pairs at the given similarity.

    Unrelated paragraphs have hardly a shingle of five words in common, so one row per band is
    selective enough and needs the fewest bands.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * _ODD
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, of=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = of(x[:-step], x[step:])
        have += step
    return x


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of every ``SHINGLE`` words in a row."""
    digest = xxhash.xxh64_intdigest
    one = np.array([digest(w) for w in words], np.uint64)
    count, total = len(words) - SHINGLE + 1, np.uint64(0)
    for i in range(SHINGLE):
        total = total * _ODD + one[i : count + i]
    return _mixed(total)


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text in lower case, and how many stand in each line."""
    words, sizes = [], []
    for line in (text or "").encode("utf-8", "replace").translate(_LOWER).splitlines():
        words += (found := line.split())
        sizes.append(len(found))
    return words, np.array(sizes, np.int64)


def _lines(shingles: np.ndarray, sizes: np.ndarray, bands: int) -> list[np.ndarray]:
    """First word, number of words, content hash and MinHashes of the lines that have a shingle."""
    starts = np.cumsum(sizes) - sizes
    starts, sizes = starts[sizes >= SHINGLE], sizes[sizes >= SHINGLE]
    counts = sizes - SHINGLE + 1
    first = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(first, counts)
    inside = _mixed(shingles[np.repeat(starts, counts) + place], -1)  # lines never meet runs under a key
    content = _mixed(np.add.reduceat(_mixed(inside + place.astype(np.uint64)), first))
    return [starts, sizes, content, *(np.minimum.reduceat(_mixed(inside, b + 1), first) for b in range(bands))]


def paragraphs_of(text: str | None, bands: int, block: int = 1 << 18) -> list[np.ndarray]:
    """First word, size, content hash and ``bands`` MinHashes of a whole text's paragraphs, as arrays.

    The size is the number of words of a line, and 0 for a run of ``PARAGRAPH`` words. Runs of
    very long texts are taken in overlapping blocks.
    """
    words, sizes = split_words(text)
    if len(words) < SHINGLE:
        return [np.zeros(0, np.uint64)] * (bands + 3)
    whole, found = shingle_hashes(words), []
    inside = PARAGRAPH - SHINGLE + 1
    for offset in range(0, max(len(words) - PARAGRAPH + 1, 0), block):
        shingles = whole[offset : offset + block + SPACING + inside - 2]
        starts = len(shingles) - inside + 1
        order, width = shingles[:starts], min(SPACING, starts)
        least = _sliding(order, width)
        ends = np.zeros(width - 1, np.uint64)  # a start is chosen if it is the least of any of its windows
        at = np.flatnonzero(_sliding(np.concatenate([ends, least, ends]), width, np.maximum) == order)
        content = np.zeros(len(at), np.uint64)
        for i in [*range(0, PARAGRAPH - SHINGLE, SHINGLE), PARAGRAPH - SHINGLE]:
            content = _mixed(content + shingles[at + i])
        found.append([at + offset, np.zeros(len(at), np.int64), content, *(_sliding(_mixed(shingles, b + 1), inside)[at] for b in range(bands))])
    if found:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        once = np.unique(columns[0], return_index=True)[1]
        found = [[c[once] for c in columns]]
    if (sizes >= SHINGLE).any():
        found.append(_lines(whole, sizes, bands))
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.uint64)] * (bands + 3)


def mark_paragraphs(docs: DataFrame, text_col: str, id_col: str, bands: int) -> DataFrame:
    """The different paragraphs of each text: ``id``, ``content``, ``size``, ``keys`` (MinHashes) and ``starts``.

    A paragraph that comes again and again in one text is one row with several starts.
    """

    def lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = np.array(batch.column(0).to_pylist(), np.int64), batch.column(1)
            for i in range(0, len(ids), 500):
                rows = []
                for text in texts[i : i + 500]:
                    start, size, content, *keys = paragraphs_of(text.as_py(), bands)
                    different, first, times = np.unique(content, return_index=True, return_counts=True)
                    order = np.argsort(content, kind="stable")
                    rows.append((different, size[first].astype(np.int32), times, start[order].astype(np.int32), np.column_stack(keys)[first].reshape(-1)))
                content, size, times, start, keys = (np.concatenate(c) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids[i : i + 500], [len(r[0]) for r in rows])), pa.array(content.view(np.int64)), pa.array(size),
                        lists(keys.view(np.int64), np.full(len(content), bands)), lists(start, times),
                    ],
                    names=["id", "content", "size", "keys", "starts"],
                )

    known = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id is not null")
    return known.mapInArrow(mark, "id long, content long, size int, keys array<long>, starts array<int>")


def _shingles(wanted: DataFrame, docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """The shingles of single paragraphs as packed 32-bit hashes. ``wanted``: ``content``, ``size``, ``id``, ``start``."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for text, at, size in zip(texts, starts, sizes, strict=True):
            shingles = shingle_hashes(split_words(text.as_py())[0]).astype(np.uint32)
            out.append([shingles[i : i + (n or PARAGRAPH) - SHINGLE + 1].tobytes() for i, n in zip(at.as_py(), size.as_py(), strict=True)])
        return pa.array(out, pa.list_(pa.binary()))

    by_doc = stored(wanted.groupBy("id").agg(F.collect_list(F.struct("start", "content", "size")).alias("p")))
    texts = docs.select(docs[id_col].cast("long").alias("of"), docs[text_col].alias("text")).where("text is not null")
    # Only the texts that hold such a paragraph are shuffled.
    texts = beside_small(texts, by_doc.select("id"), [("of", "id")], "left_semi")
    cuts = by_doc.join(texts, F.col("id") == F.col("of")).select("p", cut(F.col("text"), F.col("p.start"), F.col("p.size")).alias("s"))
    return cuts.select(F.explode(F.arrays_zip("p", "s")).alias("z")).select(F.col("z.p.content").alias("content"), F.col("z.p.size").alias("size"), F.col("z.s").alias("shingles"))


def _similar(blocks: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between similar contents of each block, as few as connect them all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for block in batch.column(0).to_pylist():
                if len(block) == 2:  # by far the most
                    one, two = (set(np.frombuffer(v["shingles"], np.uint32).tolist()) for v in block)
                    common = len(one & two)
                    if common >= similarity * (len(one) + len(two) - common) - 1e-4:
                        links.append((block[0]["content"], block[1]["content"]))
                    continue
                names = np.array([v["content"] for v in block])
                shingles = np.frombuffer(b"".join(v["shingles"] for v in block), np.uint32)
                row = np.repeat(np.arange(len(names)), [len(v["shingles"]) // 4 for v in block])
                flat, column = np.unique(shingles, return_inverse=True)
                order = np.argsort(column, kind="stable")
                row, column = row[order], column[order]
                common, width = np.zeros((len(names), len(names)), np.float32), 1 << 13
                for low in range(0, len(flat), width):  # long lines have many shingles
                    a, b = np.searchsorted(column, [low, low + width])
                    has = np.zeros((len(names), min(width, len(flat) - low)), np.float32)
                    has[row[a:b], column[a:b] - low] = 1
                    common += has @ has.T
                sizes = common.diagonal().copy()
                a, b = np.nonzero(common >= similarity * (sizes[:, None] + sizes - common) - 1e-4)
                if len(a) == len(names):
                    continue  # each is like itself only
                label, before = np.arange(len(names)), None
                while before is None or (label != before).any():
                    before = label.copy()
                    np.minimum.at(label, a, label[b])
                    label = label[label]
                moved = np.flatnonzero(label != np.arange(len(names)))
                links += zip(names[moved].tolist(), names[label[moved]].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long")


def _parts(contents: DataFrame) -> DataFrame:
    """``key`` and ``content`` where several contents meet, with the number of ``parts`` to deal them out to."""
    sizes = contents.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("n")).where("n > 1")
    return contents.join(sizes, F.col("key") == F.col("of")).select("key", "content", F.ceil(F.col("n") / BLOCK).alias("parts"))


def _signatures(shingles: DataFrame, similarity: float) -> DataFrame:
    """Finer keys of paragraphs, of which similar ones share at least one: ``key``, ``content``.

    Shingles are dealt out to groups by their hash, and the sum of a group is a key. Two
    paragraphs of the given similarity differ in fewer shingles than there are groups, so in one
    group they agree. Groups without shingles say nothing and have no key; that they are the only
    ones that agree happens to less than one in a thousand of the least similar pairs. Lines
    differ in length, so each gets the groups of two classes of lengths; similar ones share a class.
    """
    apart = 2 * (1 - similarity) / (1 + similarity)

    @F.arrow_udf("array<long>")
    def sums(packed: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for x, size in zip(packed, sizes, strict=True):
            mixed = _mixed(np.unique(np.frombuffer(x.as_py(), np.uint32)).astype(np.uint64))
            counts = [int((PARAGRAPH - SHINGLE + 1) * apart) + 1]
            if size.as_py() and similarity < 1:
                level = int(math.log(len(mixed)) / -math.log(similarity) + 1e-9)
                counts = [int(similarity ** -(k + 1) * apart) + 1 for k in (level, level + 1)]
            keys = []
            for groups in dict.fromkeys(counts):
                group = mixed % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                own, first = np.unique(group[order], return_index=True)
                keys.append(_mixed(np.add.reduceat(mixed[order], first) + _mixed(own + np.uint64(groups << 32))))
            out.append(np.concatenate(keys).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return shingles.select(F.explode(sums(F.col("shingles"), F.col("size"))).alias("key"), F.col("c").alias("content"))


def _blocks(varied: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Contents that must be compared, as arrays. ``varied``: ``key``, ``content``, ``parts``.

    Under most keys a few contents meet, which are one block. A common phrase puts many unlike
    paragraphs under one key; those get finer keys. What is still crowded then is dealt out
    to ``parts``, and every two parts are a block, so no task holds all of them.
    """
    item = F.struct("content", "shingles")

    def small(contents: DataFrame) -> DataFrame:
        joined = contents.where("parts = 1").join(shingles, F.col("content") == F.col("c"))
        return joined.groupBy("key").agg(F.collect_list(item).alias("block")).select("block")

    crowded = stored(varied.where("parts > 1").select(F.col("content").alias("of")).distinct())
    finer = stored(_parts(_signatures(beside_small(shingles, crowded, [("c", "of")], "left_semi"), similarity)))
    part = F.pmod(F.xxhash64("content"), "parts")
    many = finer.where("parts > 1").join(shingles, F.col("content") == F.col("c")).groupBy("key", part.alias("part"))
    many = stored(many.agg(F.collect_list(item).alias("left")))
    others = many.select(F.col("key").alias("k"), F.col("part").alias("p"), F.col("left").alias("right"))
    pairs = many.join(others, (F.col("key") == F.col("k")) & (F.col("part") <= F.col("p")))
    pairs = pairs.select(F.when(F.col("part") == F.col("p"), F.col("left")).otherwise(F.concat("left", "right")))
    return small(varied).union(small(finer)).union(pairs)


def _equal(one: list[bytes], two: list[bytes], i: int, j: int, step: int) -> int:
    """How many words in a row are equal from ``one[i]`` and ``two[j]`` on, forwards or backwards.

    Compares runs that double in length while they are equal and shrink towards the first difference.
    """
    most = min(len(one) - i, len(two) - j) if step > 0 else min(i, j) + 1
    n, size, growing = 0, 8, True
    while n < most:
        size = min(size, most - n)
        a, b = (i + n, j + n) if step > 0 else (i - n - size + 1, j - n - size + 1)
        if one[a : a + size] == two[b : b + size]:
            n += size
            size = 2 * size if growing else max(size // 2, 1)
        elif size == 1:
            break
        else:
            size, growing = size // 2, False
    return n


def _common(one: list[bytes], two: list[bytes]) -> tuple[int, int] | None:
    """Where two paragraphs have their first shingle in common."""
    if one[:SHINGLE] == two[:SHINGLE]:
        return 0, 0
    places = {tuple(two[k : k + SHINGLE]): k for k in reversed(range(len(two) - SHINGLE + 1))}
    return next(((k, places[x]) for k in range(len(one) - SHINGLE + 1) if (x := tuple(one[k : k + SHINGLE])) in places), None)


def whole_spans(words: list[bytes], first: list[bytes], places: list[tuple[int, int, int]], firsts: dict[int, list[tuple[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """What a text shares with the first text of its groups, to the words where they differ.

    ``places``: start, size and group of each paragraph of ``words``; ``firsts``: starts and sizes in
    ``first`` by group. Returns first word and end in both texts, and the group. Similar lines are
    returned whole, and so is a run that is only linked to the first text by others and has no
    shingle in common with it.
    """
    spans, reach = [], {}
    for start, size, group in sorted(places):
        end = start + (size or PARAGRAPH)
        part = words[start:end]
        for at, other in firsts[group]:
            if reach.get(at - start, 0) >= end:
                continue  # inside a span that is known
            i, j, to = start, at, at + (other or PARAGRAPH)
            if part != first[at:to]:
                common = _common(part, first[at:to])
                if size or common is None:
                    spans.append((start, end, at, to, group))
                if common is None:
                    continue
                i, j = start + common[0], at + common[1]
            if reach.get(j - i, 0) > i:
                continue
            back, on = _equal(words, first, i - 1, j - 1, -1), _equal(words, first, i, j, 1)
            reach[j - i] = i + on
            spans.append((i - back, i + on, j - back, j + on, group))
    return spans


def _whole_spans(found: DataFrame, docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Spans of repeated passages to their real ends, in the copies and in the first documents.

    ``found``: ``id``, ``first_id``, ``group_id``, ``size`` and ``start`` of every repeated paragraph. Each text meets
    the first text of its groups in a join, whose crowded keys adaptive execution splits.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, firsts = (None, None), [], {}
        for batch in batches:
            out = []
            for one, text, starts, sizes, groups, first_id, first_text, *own in zip(*batch.columns, strict=True):
                one, of = one.as_py(), first_id.as_py()
                if known[0] != of or not first_text.equals(known[1]):  # rows of one first text mostly follow each other
                    known, first, firsts = (of, first_text), split_words(first_text.as_py())[0], {}
                    for at, size, group in zip(*(x.as_py() for x in own), strict=True):
                        firsts.setdefault(group, []).append((at, size))
                places = list(zip(starts.as_py(), sizes.as_py(), groups.as_py(), strict=True))
                for start, end, at, to, group in whole_spans(split_words(text.as_py())[0], first, places, firsts):
                    out += [(one, True, start, end, group, of), (of, False, at, to, group, of)]
            columns = zip(*dict.fromkeys(out), strict=True) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([("id", pa.int64()), ("removed", pa.bool_()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("group_id", pa.int64()), ("first_id", pa.int64())])
    place = F.collect_list(F.struct("start", "size", "group_id"))
    copies = stored(found.where("id != first_id").groupBy("id", "first_id").agg(place.alias("p")))
    firsts = stored(found.where("id = first_id").groupBy(F.col("id").alias("f")).agg(place.alias("q")))
    texts = docs.select(docs[id_col].cast("long").alias("of"), docs[text_col].alias("text")).where("text is not null")
    first_texts = beside_small(texts, firsts.select("f"), [("of", "f")], "left_semi").withColumnsRenamed({"of": "first_of", "text": "first_text"})
    texts = beside_small(texts, copies.select("id").distinct(), [("of", "id")], "left_semi")
    firsts = firsts.join(first_texts, F.col("f") == F.col("first_of"))
    pairs = copies.join(texts, F.col("id") == F.col("of")).join(firsts, F.col("first_id") == F.col("f"))
    pairs = pairs.select("id", "text", "p.start", "p.size", "p.group_id", "first_id", "first_text", *[F.col(f"q.{c}").alias(f"first_{c}") for c in ("start", "size", "group_id")])
    return pairs.mapInArrow(extend, "id long, removed boolean, first_word int, end_word int, group_id long, first_id long")


@contextmanager
def _met_paragraphs(docs: DataFrame, text_col: str, id_col: str, bands: int) -> Iterator[DataFrame]:
    """The paragraphs that share a MinHash (``key``) with one of another document: ``id``, ``content``, ``size``, ``starts``.

    Most keys occur in one document only and go no further.
    """
    with ExitStack() as kept:
        with briefly_written(mark_paragraphs(docs, text_col, id_col, bands), "paragraphs") as marks:
            keyed = marks.select("id", "content", "size", "starts", F.explode("keys").alias("key"))
            shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
            with briefly_written(shared.select(F.col("key").alias("shared_key")), "shared-keys") as shared:
                met = keyed.join(shared, F.col("key") == F.col("shared_key"), "left_semi")
                met = kept.enter_context(briefly_written(met, "met-paragraphs"))
        yield met


def _similar_contents(met: DataFrame, docs: DataFrame, text_col: str, id_col: str, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the contents that are similar to another one."""
    # Keys under which different contents meet: compare these, block by block.
    varied = stored(_parts(met.select("key", "content").distinct()))
    where = met.join(varied.select(F.col("content").alias("c")).distinct(), F.col("content") == F.col("c"), "left_semi")
    where = where.groupBy("content").agg(F.min(F.struct("id", F.col("starts")[0].alias("start"), "size")).alias("at")).select("content", "at.*")
    with briefly_written(_shingles(where, docs, text_col, id_col), "shingles") as shingles:
        return linked_components(_similar(_blocks(varied, shingles.withColumnRenamed("content", "c"), similarity), similarity))


def _classes(met: DataFrame, components: DataFrame) -> DataFrame:
    """``group_id`` and ``first_id`` of the contents (``c``) whose group stands in several documents."""
    grouped = stored(
        met.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .join(components, F.col("content") == F.col("node"), "left")
        .select("content", "low", "high", F.coalesce("component", "content").alias("group_id"))
    )
    groups = grouped.groupBy("group_id").agg(F.min("low").alias("first_id"), F.max("high").alias("last_id")).where("first_id < last_id")
    return stored(grouped.join(groups, "group_id").select(F.col("content").alias("c"), "group_id", "first_id"))


def repeated_passages(docs: DataFrame, text_col="text", id_col="doc_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Passages that stand in more than one document, one row per passage and document.

    Returns ``id``, ``first_word`` and ``end_word`` (numbers of words, the end exclusive),
    ``group_id``, ``first_id`` (the least id with a passage of this group) and ``removed``, true in
    all documents but that one. Texts without repeated passage have no row, neither have texts
    of fewer words than a shingle, NULL ones included. Rows with equal ids count as one
    document and rows without id are left out. Other columns of ``docs`` are ignored; an empty
    table gives an empty result.
    """
    with _met_paragraphs(docs, text_col, id_col, tune_bands(similarity, recall)) as met:
        spots = met.select("id", "content", "size", "starts").distinct()
        classes = _classes(met, _similar_contents(met, docs, text_col, id_col, similarity))
        found = spots.join(classes, F.col("content") == F.col("c"))
        found = written(found.select("id", "first_id", "group_id", "size", F.explode("starts").alias("start")), "places")
    spans = written(_whole_spans(found, docs, text_col, id_col), "spans")

    # Of spans with the same first word the longest counts. Those that touch are one passage.
    spans = spans.groupBy("id", "removed", "first_word").agg(F.max("end_word").alias("end_word"), F.min("group_id").alias("group_id"), F.min("first_id").alias("first_id"))
    before = Window.partitionBy("id", "removed").orderBy("first_word")
    new = F.coalesce(F.col("first_word") > F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (
        spans.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(before))
        .groupBy("id", "removed", "passage")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
            F.min_by("group_id", "first_word").alias("group_id"), F.min("first_id").alias("first_id"),
        )
        .select("id", "first_word", "end_word", "group_id", "first_id", "removed")
    )


def cut_passages(docs: DataFrame, passages: DataFrame, text_col="text", id_col="doc_id") -> DataFrame:
    """``docs`` without the words of removed passages; all columns and rows stay."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, removed in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text is not None and removed:
                ends = [m.end() for m in _WORD.finditer(text)]
                keep, at = [], 0
                for first, end in sorted((s["first_word"], s["end_word"]) for s in removed):
                    keep.append(text[at : max(at, ends[first - 1] if first else 0)])
                    at = max(at, ends[end - 1])
                text = "".join([*keep, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    spans, of = free_name(docs, "spans"), free_name(docs, "of")
    by_doc = passages.where("removed").groupBy(F.col("id").alias(of)).agg(F.collect_list(F.struct("first_word", "end_word")).alias(spans))
    joined = docs.join(by_doc, docs[id_col] == by_doc[of], "left")
    return joined.withColumn(text_col, cut(F.col(f"`{text_col}`"), F.col(spans))).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat passages of others."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})
