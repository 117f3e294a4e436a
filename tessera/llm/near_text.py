"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Two collections of short band hashes are computed per document. Every pair of one hash from each forms the key
of a table, so m + m hashes give m x m tables. Documents that share a key are candidates. m follows from the similarity
asked for, so that next to no pair is missed. Hashes that only one document has are left out before keys are formed.

Copies share one entry, so candidates have different shingle sets. Comparing all members of a bucket
would cost the square of its size. Instead each member is compared with its buckets' leader, the member
that shares most buckets with others. That joins nearly all of a group, since copies resemble what they were made
from more than each other. What remains are members of one bucket in different components. For these, a bound
on the overlap, from counts of shingles by hash range, rules out most pairs before whole sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import mixed, shingle_sets, text_slices
from tessera.llm.groups import named_groups
from tessera.llm.storage import discard, row_number, stored
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

#: Minhashes per band hash, and the largest share of pairs, just similar enough, that may have no key in common.
BAND_ROWS, MISSED = 3, 0.0005

#: Hash ranges in which shingles are counted.
RANGES = 256

#: Members of a bucket that one task compares with as many others.
BLOCK = 1000


def band_count(percent: int) -> int:
    """Hashes per collection, so that at most ``MISSED`` of the pairs with this similarity share none in one of the two."""
    agree = min(percent, 99) / 100
    return math.ceil(math.log(MISSED / 2) / math.log1p(-agree ** BAND_ROWS))


def _band_hashes(shingles: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """2 x ``bands`` hashes per document; documents without shingles get zeros."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**63, (2 * bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.diff(bounds) > 0
    hashes = np.zeros((len(full), 2 * bands), np.uint64)
    for band in range(2 * bands):
        for factor in factors[band] if full.any() else ():
            least = np.minimum.reduceat(shingles * factor, bounds[:-1][full])
            hashes[full, band] = mixed(hashes[full, band] + least)
    return hashes


def _digests(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """128 bits per shingle set."""
    sums = np.zeros((n, 2), np.uint64)
    for k, salt in enumerate((0x5BD1E995, 0x27D4EB2F)):
        totals = np.concatenate([[0], np.cumsum(mixed(shingles ^ np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
        sums[:, k] = totals[ends[1:]] - totals[ends[:-1]]
    return sums


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def fingerprints(rows: DataFrame, percent: int) -> DataFrame:
    """(row, n, digest, bands, ranges) of the texts in (row, text)."""
    m = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            n, sizes = part.num_rows, np.diff(bounds)
            owner = np.repeat(np.arange(n), sizes)
            counts = np.bincount(owner * RANGES + (shingles >> np.uint64(56)).astype(np.int64), minlength=n * RANGES)
            bands = pa.FixedSizeListArray.from_arrays(
                pa.array(_band_hashes(shingles, bounds, m).astype(np.int64).ravel()), 2 * m).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(sizes), _fixed_binary(_digests(shingles, owner, n)), bands,
                 _fixed_binary(np.minimum(counts, 255).astype(np.uint8).reshape(n, RANGES))],
                names=["row", "n", "digest", "bands", "ranges"])

    return rows.mapInArrow(run, "row long, n long, digest binary, bands array<long>, ranges binary")


def whole_sets(rows: DataFrame) -> DataFrame:
    """(row, shingles) of the texts in (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, bounds = shingle_sets(part["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([part["row"], lists], names=["row", "shingles"])

    return rows.mapInArrow(run, "row long, shingles array<long>")


def similar_enough(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets are similar enough."""
    common = F.size(F.array_intersect("a", "b")).cast("long")
    return (pairs.join(sets.select(F.col("row").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("row").alias("v"), F.col("shingles").alias("b")), "v")
            .where(similar_enough(common, F.size("a"), F.size("b"), percent)).select("u", "v"))


def shared_buckets(unique: DataFrame, percent: int) -> DataFrame:
    """(key, size, times, row, n, table): the tables' buckets with two members or more, stored.

    Near copies share most tables, so many buckets have the same members. The one in the first table stands for all
    of them, and ``times`` says how many they are.
    """
    m = band_count(percent)
    hashes = unique.select("row", "n", F.posexplode("bands").alias("band", "hash"))
    common = hashes.groupBy("band", "hash").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    kept = (hashes.join(stored(common, "common_hashes"), ["band", "hash"]).groupBy("row", "n")
            .agg(F.collect_list(F.struct("band", "hash")).alias("bands")))
    side = lambda first: F.filter("bands", lambda x: (x["band"] < m) if first else (x["band"] >= m))
    keys = F.flatten(F.transform(side(True), lambda x: F.transform(side(False), lambda y: F.struct(
        (x["band"] * m + y["band"] - m).alias("table"), F.xxhash64(x["hash"], y["hash"], x["band"], y["band"]).alias("key")))))
    entries = stored(kept.select("row", "n", F.explode(keys).alias("k")).select("row", "n", "k.table", "k.key"), "keys")
    members = [F.bit_xor(F.xxhash64("row", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2)]
    shared = entries.groupBy("key").agg(F.count("*").alias("size"), F.min("table").alias("table"), *members).where("size > 1")
    distinct = (shared.groupBy("size", "members_1", "members_2")
                .agg(F.min(F.struct("table", "key")).alias("first"), F.count("*").alias("times")))
    buckets = stored(entries.join(stored(distinct.select("first.key", "size", "times"), "bucket_sizes"), "key"), "buckets")
    discard(entries)
    return buckets


def leader_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Distinct (u, v) of members and their buckets' leaders whose sizes allow the similarity."""
    scored = buckets.join(buckets.groupBy("row").agg(F.sum(F.col("size") * F.col("times")).alias("score")), "row")
    leaders = (scored.groupBy("key").agg(F.max(F.struct("score", "row", "n")).alias("leader"))
               .select("key", F.col("leader.row").alias("leader"), F.col("leader.n").alias("m")))
    return (buckets.join(leaders, "key").where((F.col("row") != F.col("leader")) & _sizes_allow("n", "m", percent))
            .select(F.least("row", "leader").alias("u"), F.greatest("row", "leader").alias("v")).distinct())


def _sizes_allow(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def remaining_pairs(buckets: DataFrame, components: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Distinct (u, v) that share a bucket but no component, unless their shingle counts rule the pair out."""
    labelled = buckets.join(components.withColumnRenamed("node", "row"), "row")
    divided = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = labelled.join(divided.select("key"), "key").join(prints.select("row", "ranges", "bands"), "row")
    # Small buckets are gathered to a few thousand members; large ones are cut, and each pair of cuts is a group.
    gathered = buckets.count() // (5 * BLOCK) + 1
    m = band_count(percent)
    cuts = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("row"), cuts)
    whole = F.struct(F.pmod(F.xxhash64("key"), F.lit(gathered)).alias("group"), F.lit(0).alias("i"), F.lit(0).alias("j"))
    paired = F.transform(F.sequence(F.lit(0), (cuts - 1).cast("int")), lambda other: F.struct(
        F.col("key").alias("group"), F.least(own, other).cast("int").alias("i"),
        F.greatest(own, other).cast("int").alias("j")))
    parts = F.when(cuts == 1, F.array(whole)).otherwise(paired)

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ("key", "row", "n", "component", "table", "own", "i", "j")}
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, 2, m)
        ranges = np.frombuffer(b"".join(table["ranges"].to_pylist()), np.uint8).reshape(-1, RANGES)
        beyond = columns["n"] - ranges.sum(axis=1, dtype=np.int64)  # counted up to 255 only
        order = np.argsort(columns["key"], kind="stable")
        keys = columns["key"][order]
        found = []
        for bucket in np.split(order, np.flatnonzero(keys[1:] != keys[:-1]) + 1):
            for start in range(0, len(bucket), 256):
                x, y = np.meshgrid(bucket[start:start + 256], bucket, indexing="ij")
                x, y = x.ravel(), y.ravel()
                row, n, component, own = (columns[c] for c in ("row", "n", "component", "own"))
                crossed = (columns["i"][x] == columns["j"][x]) | (own[x] != own[y])
                open_ = ((row[x] < row[y]) & (component[x] != component[y]) & crossed
                         & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])))
                x, y = x[open_], y[open_]
                for k in range(0, len(x), 1 << 14):
                    p, q = x[k:k + (1 << 14)], y[k:k + (1 << 14)]
                    # Only the first table that a pair shares counts; no earlier one has a bucket with the same members.
                    first_bands = (bands[p] == bands[q]).argmax(axis=2)
                    here = first_bands @ np.array([m, 1]) == columns["table"][p]
                    p, q = p[here], q[here]
                    most = np.minimum(ranges[p], ranges[q]).sum(axis=1, dtype=np.int64) + np.minimum(beyond[p], beyond[q])
                    likely = 100 * most >= percent * (n[p] + n[q] - most)
                    found.append(np.stack([row[p][likely], row[q][likely]], axis=1))
        pairs = np.unique(np.concatenate(found or [np.empty((0, 2), np.int64)]), axis=0)
        return pa.table({"u": pairs[:, 0], "v": pairs[:, 1]})

    blocks = members.select("key", "table", "row", "n", "component", "ranges", "bands",
                            own.cast("int").alias("own"), F.explode(parts).alias("p"))
    return (blocks.select("*", "p.group", "p.i", "p.j").drop("p").groupBy("group", "i", "j")
            .applyInArrow(compare, "u long, v long").distinct())


def linked_groups(unique: DataFrame, prints: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(node, group) of the distinct shingle sets that share a bucket with others."""
    buckets = shared_buckets(unique, percent)
    nodes = stored(buckets.select("row").distinct(), "candidates")
    sets = stored(whole_sets(texts.join(nodes, "row", "left_semi")), "sets")
    links = stored(confirmed(leader_pairs(buckets, percent), sets, percent), "leader_links")
    groups = stored(connected_components(nodes.withColumnRenamed("row", "node"), links), "groups")

    more = stored(confirmed(remaining_pairs(buckets, groups, prints, percent), sets, percent), "more_links")
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
    bridges = more.join(side("u"), "u").join(side("v"), "v").select(F.col("u_group").alias("u"), F.col("v_group").alias("v"))
    merged = connected_components(groups.select(F.col("component").alias("node")), bridges)
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("group"))
    named = stored(groups.join(merged, "component").select("node", "group"), "components")
    discard(buckets, nodes, sets, links, groups, more)
    return named


def _grouped(docs: DataFrame, percent: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(row, doc) and (row, n_shingles, component_id, kept)."""
    columns = F.struct(*[docs[c] for c in docs.columns])
    rows = stored(docs.select(row_number().alias("row"), columns.alias("doc")), "documents")
    texts = rows.select("row", F.col("doc")[text_col].alias("text"))
    prints = stored(fingerprints(texts, percent), "fingerprints")
    copies = prints.where("n > 0").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("k"))
    copied = stored(copies.where("k > 1").drop("k"), "copied")
    named = prints.join(copied, "digest", "left").withColumn("node", F.coalesce("first", "row"))

    groups = linked_groups(named.where("n > 0 and node = row"), prints, texts, percent)
    members = (named.join(groups, "node", "left")
               .select("row", F.col("n").alias("n_shingles"), F.coalesce("group", "node").alias("group"))
               .join(rows.select("row", F.col("doc")[id_col].alias("id")), "row"))
    labelled = named_groups(members).drop("id")
    discard(prints, copied, groups)
    return rows, labelled


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, n_shingles, component_id, kept): every row of ``docs``, as a struct, with its group.

    Documents are linked if their sets of 5-word shingles have ``percent`` % of their union in common. A group is what
    links connect; ``component_id`` is its smallest id (null only if all are), and ``kept`` is true for one row of it.
    Texts that are null or without words are alone. Repeated rows are copies of each other. No rows give no rows.
    """
    rows, labelled = _grouped(docs, percent, id_col, text_col)
    return rows.join(labelled, "row").drop("row")


def without_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row kept of each group that ``near_duplicates`` finds."""
    rows, labelled = _grouped(docs, percent, id_col, text_col)
    dropped = stored(labelled.where(~F.col("kept")).select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85, with the one document kept of each."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), percent=85)
    return found.select("doc.doc_id", "n_shingles", "component_id", "kept")
