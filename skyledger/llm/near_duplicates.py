"""Groups of near-duplicate documents by the Jaccard similarity of word n-grams.

All n-grams follow one global order: rare ones first, then by hash. The order
is cut into fragments; a pair's overlap is counted fragment by fragment and
summed, so no task ever holds two whole sets of every pair.

Candidates come from the head of that order: two sets that are similar enough
must share one of the few first n-grams of each. Sets that are equal count as
one from the start. Of the rest, each set is first compared with one hub that
it shares n-grams with, which joins most copies into groups. After that only
groups are compared with each other, block by block in memory, where their
common n-grams leave room for a similar pair. So a group of thousands of copies
never turns into a row per pair, while every link between groups is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.sizing import bounded_broadcast
from .words import id_and_bytes, mixed, read_documents, run_hashes, slices, stored, word_hashes

WORDS = 5
PERCENT = 80
# Counters for the frequency of n-grams; they only shape the order, so sharing one does no harm.
COUNTERS = 1 << 22
COUNTER_BLOCKS = 64
# How many sets of a group, and how many of its visitors, one task compares.
BLOCK_SETS = 500
# How many groups, each counted once per n-gram it shares, one task compares with as many others.
BLOCK_GROUPS = 100_000
# The order's four highest bits hold how frequent an n-gram is; the next three cut the rare ones into fragments.
CLASS_BITS, FRAGMENT_SHIFT, FRAGMENTS = 60, 57, 8


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of `words` lower-case words; a shorter text is one run."""
    hashes = word_hashes(text.lower().split())
    run = min(words, len(hashes))
    return np.unique(run_hashes(hashes, run) + np.uint64(words - run)) if run else hashes


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's id and size, and per task the counters of all n-grams seen."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            seen += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            n = len(sets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["doc_id", "n_shingles", "set_id", "block", "counts"])
        if seen.any():
            parts = np.minimum(seen, 65535).astype(np.uint16).reshape(COUNTER_BLOCKS, -1)
            none = pa.nulls(COUNTER_BLOCKS, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(COUNTER_BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", "n_shingles", "set_id", "block", "counts"])

    return id_and_bytes(docs).mapInArrow(read, "doc_id long, n_shingles long, set_id long, block int, counts binary")


def _frequency_classes(counts: DataFrame) -> np.ndarray:
    """0 for counters at the usual level of their block, up to 15 for those far above it."""

    def classify(block: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_BLOCKS, np.int64)
        for part in block.column("counts"):
            total += np.frombuffer(part.as_buffer(), np.uint16)
        usual = np.median(total)
        excess = (total - usual) / (4 * np.sqrt(usual) + 2)
        classes = np.clip(np.ceil(np.log2(np.maximum(excess, 1))) + (excess > 1), 0, 15).astype(np.uint8)
        return pa.table({"block": block.column("block")[:1], "classes": pa.array([classes.tobytes()], pa.binary())})

    classes = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.uint8)
    for row in counts.groupBy("block").applyInArrow(classify, "block int, classes binary").toLocalIterator():
        classes[row.block] = np.frombuffer(row.classes, np.uint8)
    return classes.ravel()


def _ranks(sets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Places of n-grams in the global order, ascending."""
    frequent = classes[(sets % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    return np.sort((frequent << np.uint64(CLASS_BITS)) | (mixed(sets) >> np.uint64(64 - CLASS_BITS)))


def _heads(docs: DataFrame, classes, words: int, percent: int) -> DataFrame:
    """(gram, set_id): the first n-grams of each set, one of which any similar set must share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, ids = [np.empty(0, np.uint64)], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, words)
                n = len(found)
                grams.append(_ranks(found, classes.value)[: n - -(-percent * n // 100) + 1])
                ids.append(xxhash.xxh3_64_intdigest(found.tobytes()))
            each = np.repeat(np.array(ids, np.uint64), [len(g) for g in grams[1:]])
            yield pa.RecordBatch.from_arrays([pa.array((np.concatenate(grams) >> np.uint64(16)).view(np.int64)), pa.array(each.view(np.int64))], ["gram", "set_id"])

    return id_and_bytes(docs).mapInArrow(read, "gram long, set_id long")


def _only_shared(heads: DataFrame) -> DataFrame:
    """Distinct rows of `heads` whose n-gram occurs in two or more sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition is held as two columns that are put in order one at a time, which halves the memory it takes.
        table = pa.Table.from_batches(batches, pa.schema([("gram", pa.int64()), ("set_id", pa.int64())]))
        columns = [table.column(c).to_numpy() for c in ("gram", "set_id")]
        del table
        order = np.lexsort((columns[1], columns[0]))
        for i in (0, 1):
            columns[i] = columns[i][order]
        del order
        gram, ids = columns
        del columns
        same = gram[1:] == gram[:-1]
        new = np.append(True, ~same | (ids[1:] != ids[:-1]))[: len(gram)]
        gram, ids = gram[new], ids[new]
        same = gram[1:] == gram[:-1]
        shared = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(gram) else gram
        for at in range(0, len(shared), 100_000):
            part = shared[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(gram[part]), pa.array(ids[part])], ["gram", "set_id"])

    return heads.repartition("gram").mapInArrow(keep, heads.schema)


def _fragments(docs: DataFrame, sets: DataFrame, firsts: DataFrame, classes, words: int) -> DataFrame:
    """`sets` (set_id, any others; no set twice) with size, fragment and grams, stored: one row per set and fragment."""
    wanted = sets.join(firsts.select("doc_id", "set_id", "repeated"), "set_id")
    carried = [f for f in wanted.schema if f.name != "doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row, (set_id, text) in enumerate(zip(batch.column("set_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                found = shingles(text, words)
                if np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64) != set_id:
                    continue  # another row with this doc_id
                ranks = _ranks(found, classes.value)
                where = np.minimum(ranks >> np.uint64(FRAGMENT_SHIFT), np.uint64(FRAGMENTS))
                cuts = np.searchsorted(where, np.arange(FRAGMENTS + 2, dtype=np.uint64))
                rows += [(row, len(ranks), f, ranks[a:b].view(np.int64)) for f, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            row, *made = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name).take(row) for f in carried), *made], [*(f.name for f in carried), "size", "fragment", "grams"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried) + ", size long, fragment int, grams array<long>"
    found = stored(id_and_bytes(docs).join(bounded_broadcast(wanted), "doc_id").mapInArrow(cut, schema), "fragments")
    # Rows that repeat both doc_id and text each give the same fragments, which must count once.
    once = found.filter("repeated").dropDuplicates(["set_id", "fragment"])
    return found.filter("NOT repeated").union(once).drop("repeated")


def _linked(docs: DataFrame, hubs: DataFrame, firsts: DataFrame, classes, words: int, percent: int) -> DataFrame:
    """(a, b): each set of `hubs` (set_id, hub) that is similar to its hub: partial overlaps by fragment, summed per pair."""
    hubs = stored(hubs, "hubs")
    central = hubs.select(F.col("hub").alias("set_id")).distinct().withColumn("central", F.lit(True))
    fragments = _fragments(docs, hubs.join(central, "set_id", "full"), firsts, classes, words)
    own = fragments.filter("central").select(F.col("set_id").alias("hub"), "fragment", F.col("size").alias("hub_size"), F.col("grams").alias("hub_grams"))
    partial = fragments.filter("hub IS NOT NULL").join(own, ["hub", "fragment"]).select("set_id", "hub", "size", "hub_size", F.size(F.array_intersect("grams", "hub_grams")).alias("overlap"))
    total = partial.groupBy("set_id", "hub", "size", "hub_size").agg(F.sum("overlap").alias("overlap"))
    return total.filter(100 * F.col("overlap") >= percent * (F.col("size") + F.col("hub_size") - F.col("overlap"))).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))


def _near_hubs(shared: DataFrame, percent: int) -> DataFrame:
    """(set_id, hub): each set with the one hub of similar size it shares the most first n-grams with.

    The hub of an n-gram is the set with the most shared n-grams among those
    that hold it: the likeliest origin of the others. Sets with little in
    common with their hub are left to the comparison across groups.
    """
    degree = shared.groupBy("set_id").agg(F.count("*").alias("degree"))
    hubs = shared.join(degree, "set_id").groupBy("gram").agg(F.max(F.struct("degree", "set_id", "size")).alias("hub"))
    alike = 100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size")
    common = shared.join(hubs, "gram").filter(alike & (F.col("set_id") != F.col("hub.set_id"))).groupBy("set_id", "size", F.col("hub.set_id").alias("hub")).agg(F.count("*").alias("common"))
    best = common.filter("40 * common >= size").groupBy("set_id").agg(F.max(F.struct("common", "hub")).alias("best"))
    return best.select("set_id", "best.hub")


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before in any of `columns`."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.append(True, changed))[: len(columns[0])]


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """(a, b, low, high, common): groups that meet in n-grams and may be near, with how many they share, in parts to be summed.

    N-grams that come from one text are counted together: those whose widest
    group is the same form a family. Two groups that meet in a family become a
    row only if the n-grams they hold elsewhere could still make up for what
    they lack in it, so a text that thousands quote doesn't turn into a row per
    pair. The groups of a large family are cut into blocks, and every two
    blocks meet in a cell of their own, which any task can take.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in b.columns], 1) for b in batches]
        rows = np.concatenate([np.empty((0, 9), np.int64), *parts])
        if not len(rows):
            return
        # By family, row, column and gram, then by ascending size: the groups that one can be similar to follow it without a gap.
        rows = rows[np.lexsort([rows[:, c] for c in (5, 6, 3, 2, 1, 0)])]
        _, row, column, _, block, group, low, high, grams = rows.T
        changed = rows[1:, :4] != rows[:-1, :4]
        cell, run = (np.cumsum(np.append(False, changed[:, :n].any(1))) for n in (3, 4))
        span = int(low.max()) + 1
        partners = np.searchsorted(run * span + low, run * span + np.minimum(100 * high // percent, span - 1), side="right") - np.arange(len(rows)) - 1

        # All rows that a group has in a cell are taken at once, so that what it shares with others there is fully counted.
        by_group = np.lexsort((group, cell))
        first = _starts(cell[by_group], group[by_group])
        held = np.diff(np.append(first, len(rows)))
        elsewhere = np.empty(len(rows), np.int64)
        elsewhere[by_group] = grams[by_group] - np.repeat(held, held)
        made, start = np.cumsum(np.add.reduceat(partners[by_group], first)), 0
        while start < len(first):
            stop = max(start + 1, int(np.searchsorted(made, (made[start - 1] if start else 0) + 500_000, side="right")))
            at = by_group[first[start] : first[stop - 1] + held[stop - 1]]
            start = stop
            n = partners[at]
            a = np.repeat(at, n)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            meet = (row[a] == column[a]) | (block[a] != block[b])  # groups of one block meet in its own cell only
            a, b = a[meet], b[meet]
            order = np.lexsort((group[b], group[a], cell[a]))
            a, b = a[order], b[order]
            new = _starts(cell[a], group[a], group[b])
            common = np.diff(np.append(new, len(a)))
            a, b = a[new], b[new]
            least_size, most = np.minimum(low[a], low[b]), np.maximum(high[a], high[b])
            possible = common + np.minimum(elsewhere[a], elsewhere[b]) - (-percent * most // 100) >= -(-percent * (least_size + most) // (100 + percent))
            columns = (np.minimum(group[a], group[b]), np.maximum(group[a], group[b]), least_size, most, common)
            yield pa.RecordBatch.from_arrays([pa.array(c[possible]) for c in columns], ["a", "b", "low", "high", "common"])

    sizes = members.groupBy("component").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.countDistinct("gram").alias("grams"))
    groups = stored(members.select("gram", "component").distinct().join(sizes, "component"), "groups-by-gram")
    families = groups.groupBy("gram").agg(F.max(F.struct("grams", "component")).alias("widest"), F.count("*").alias("n")).select("gram", F.col("widest.component").alias("family"), "n")
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_GROUPS).alias("blocks"))
    cells = groups.join(families.join(blocks, "family"), "gram").withColumn("block", F.pmod(F.xxhash64("component"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "gram", "block", "component", "low", "high", "grams"
    )
    return cells.repartition("family", "row", "column").mapInArrow(pair, "a long, b long, low long, high long, common long")


def _near_groups(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): groups that may still hold a similar pair.

    `members` has (gram, set_id, size, component). Of two similar sets, the one
    whose first n-grams end earlier has all common ones up to that end among
    them. So what two groups have in common there, plus the rest of the larger
    set, bounds every overlap between them.
    """
    rest = F.ceil(F.lit(percent) * F.col("high") / 100)
    least = F.ceil(F.lit(percent) * (F.col("low") + F.col("high")) / (100 + percent))
    return _meetings(members, percent).groupBy("a", "b", "low", "high").agg(F.sum("common").alias("common")).filter(F.col("common") + rest >= least).select("a", "b")


def _links_across(docs: DataFrame, members: DataFrame, firsts: DataFrame, classes, words: int, percent: int) -> DataFrame:
    """Links (a, b) between different groups: at least one for every two groups that have any.

    The larger of two groups is host, the other visits it. A host's sets and
    its visitors are both cut into blocks, and each block of one meets each
    block of the other in a task of its own, which counts overlaps in memory
    and returns one link per visitor. So tasks stay bounded and no pair of sets
    becomes a row.
    """
    pairs = stored(_near_groups(members, percent), "near-groups")
    sets = members.select("component", "set_id").distinct()
    count = sets.groupBy("component").agg(F.count("*").alias("n"))
    side = lambda name: count.select(F.col("component").alias(name), F.col("n").alias(f"n_{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    a_hosts = F.col("n_a") >= F.col("n_b")
    visits = stored(sized.select(F.when(a_hosts, F.col("a")).otherwise(F.col("b")).alias("host"), F.when(a_hosts, F.col("b")).otherwise(F.col("a")).alias("component"), F.greatest("n_a", "n_b").alias("n_host"), F.least("n_a", "n_b").alias("n")), "visits")
    blocks = lambda n: F.ceil(n / BLOCK_SETS).cast("int")
    hosts = visits.groupBy("host").agg(blocks(F.max("n_host")).alias("rows"), blocks(F.sum("n")).alias("columns"))

    wanted = visits.select(F.explode(F.array("host", "component")).alias("component")).distinct()
    wanted = sets.join(wanted, "component").select("set_id").distinct()
    fragments = _fragments(docs, wanted, firsts, classes, words)
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    home = sets.withColumnRenamed("component", "host").join(hosts, "host").select("host", "set_id", F.lit(0).alias("visitor"), own("rows").alias("row"), every("columns").alias("column"))
    guests = visits.select("host", "component").join(sets, "component").join(hosts, "host").select("host", "set_id", F.lit(1).alias("visitor"), own("columns").alias("column"), every("rows").alias("row"))

    def meet(block: pa.Table) -> pa.Table:
        visitor = block.column("visitor").to_numpy() == 1
        ids, size = block.column("set_id").to_numpy(), block.column("size").to_numpy()
        grams = block.column("grams").combine_chunks()
        length = np.diff(grams.offsets.to_numpy())
        begin = np.cumsum(length) - length
        values, owner = grams.flatten().to_numpy(), np.repeat(np.arange(len(ids)), length)
        hosts, host_of = np.unique(ids[~visitor], return_inverse=True)
        number = np.zeros(len(ids), np.int64)
        number[~visitor] = host_of
        host_size = np.zeros(len(hosts), np.int64)
        host_size[host_of] = size[~visitor]
        at_home = ~visitor[owner]
        order = np.argsort(values[at_home], kind="stable")
        keys, holders = values[at_home][order], number[owner[at_home]][order]
        found = []
        for guest in np.unique(ids[visitor]).tolist():
            mine = np.flatnonzero(visitor & (ids == guest))
            own = np.concatenate([values[begin[i] : begin[i] + length[i]] for i in mine])
            start, stop = np.searchsorted(keys, own, side="left"), np.searchsorted(keys, own, side="right")
            n = stop - start
            hits = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
            overlap = np.bincount(holders[hits], minlength=len(hosts))
            similar = np.flatnonzero(100 * overlap >= percent * (size[mine[0]] + host_size - overlap))
            if len(similar):
                found.append((guest, int(hosts[similar[0]])))
        return pa.table({"a": pa.array([min(f) for f in found], pa.int64()), "b": pa.array([max(f) for f in found], pa.int64())})

    grid = home.unionByName(guests).join(fragments.select("set_id", "size", "grams"), "set_id")
    return grid.groupBy("host", "row", "column").applyInArrow(meet, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per row of `docs`.

    Two documents link when their sets of `words`-word runs overlap by at
    least `percent` of their union; component_id is the smallest doc_id that
    links reach. Null and empty texts have no runs and link with nothing. Rows
    without a doc_id have no component and link nothing; rows that share a
    doc_id count as linked. Other columns of `docs` are ignored.
    """
    found = stored(_sets(docs, words), "shingle-sets")
    rows = found.filter("block IS NULL").select("doc_id", "n_shingles", "set_id")
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(found.filter("block IS NOT NULL")))
    # Tables that several later steps read are stored, as each step would otherwise shuffle them anew.
    firsts = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), (F.count("*") > 1).alias("repeated"))
    firsts = stored(firsts, "distinct-sets")
    heads = _heads(docs.filter("doc_id IS NOT NULL"), classes, words, percent)
    shared = stored(_only_shared(heads).join(firsts.select("set_id", "size"), "set_id"), "shared-grams")

    links = stored(_linked(docs, _near_hubs(shared, percent), firsts, classes, words, percent), "links")
    groups = connected_components(links.toDF("src", "dst")).toDF("set_id", "component")
    members = stored(shared.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "grouped-grams")
    apart = members.groupBy("gram").agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first != last").select("gram")
    members = stored(members.join(apart, "gram"), "groups-that-meet")
    more = stored(_links_across(docs, members, firsts, classes, words, percent), "links-across")

    first = firsts.select(F.col("set_id").alias("a"), F.col("doc_id").alias("src")), firsts.select(F.col("set_id").alias("b"), F.col("doc_id").alias("dst"))
    edges = links.union(more).join(first[0], "a").join(first[1], "b").select("src", "dst")
    components = connected_components(edges).toDF("first_id", "component_id")
    return (
        rows.join(firsts.select("set_id", F.col("doc_id").alias("first_id")), "set_id", "left")
        .join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id", "doc_id")).alias("component_id"))
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`docs` without the near duplicates of a document with a smaller doc_id. Rows without a doc_id stay."""
    copies = near_duplicate_groups(docs, words, percent).filter("component_id != doc_id").select("doc_id")
    return docs.join(bounded_broadcast(stored(copies, "near-copies")), "doc_id", "left_anti").select(docs.columns)
