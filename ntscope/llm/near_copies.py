"""Groups of documents whose sets of word shingles are similar, by exact Jaccard similarity.

The join is a token-group matrix: similar documents are put into groups, each
group's tokens are united, and a document is compared with the members of a
group only if enough of its tokens are in the union. In Spark terms:

1. Documents with equal shingle sets become one set. Shingles that many sets
   of a batch share are counted as common ones.
2. Two sets that are similar enough share one of the first few shingles of
   either, in any order that all sets agree on. With common shingles last,
   few sets share one. These first shingles, dealt to buckets by hash, give
   the matrix's rows of interest.
3. The set whose first shingles are shared most is the leader of those it
   shares one with; verified links to leaders make the groups.
4. Each set queries the larger groups with which it shares a first shingle.
   Large groups are cut into parts with a token union each, so no task holds
   a whole group, and members of one group are never compared with each other.
   Sets whose sizes, or too few common first shingles, rule a link out do not query.

No link is lost: common shingles and leaders only decide how much is compared.
Shingles are compared by 64-bit hashes, and sets told apart by two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ntscope.llm import text_keys
from ntscope.llm.word_hash import NON_SPACE, Chunk, byte_values, chunks, gram_hashes, mix, words
from ntscope.operators.graph import component_labels

#: A shingle in this many sets of one chunk of text counts as common.
COMMON_SETS = 3
#: Most common shingles that are put last; the most frequent ones. Others only cost time.
COMMON = 200_000
#: First shingles per bucket, about 16 MB.
BUCKET = 1_000_000
#: One in so many shingles is looked at beyond the first few that a link must share one of.
#: Linked sets then share at least about this part of theirs, which rules out chance hits.
MORE = 16
#: Members, and queries, per part of a group.
PART = 500
CHUNK_BYTES = 2 << 20
#: Seed of the second hash of a set.
SECOND = 0x5DEECE66D
#: A first shingle, and whether it comes early in its set, as saved in one number.
GRAM = "shiftright(marked_gram, 1) AS gram"
EARLY = "marked_gram % 2 = 1 AS early"


def set_hashes(starts: np.ndarray, gram: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each row's set of shingles; another one for another seed."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram ^ np.uint64(seed)))])
    return mix(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def distinct_shingles(chunk: Chunk, size: int, values: np.ndarray, clashes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row starts, and the sorted distinct shingles of each row; a key for each row's set.

    The key is the first hash of the set, or the second if the first is among `clashes`.
    """
    row, gram = gram_hashes(words(chunk, NON_SPACE, values), size)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    row, gram = row[new], gram[new]
    starts = np.searchsorted(row, np.arange(chunk.rows + 1))
    key = set_hashes(starts, gram)
    if clashes:
        key = np.where(np.isin(key, clashes), set_hashes(starts, gram, SECOND), key)
    return starts, gram, key


def describe_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Both hashes of each text's set, and its size; a chunk's common shingles go with its first row."""
    values = byte_values(fold_case=True)
    for batch in batches:
        keys, others, sizes, common = [], [], [], []
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            starts, gram, key = distinct_shingles(chunk, size, values, [])
            keys.append(key)
            others.append(set_hashes(starts, gram, SECOND))
            sizes.append(np.diff(starts))
            _, first = np.unique(key, return_index=True)
            once = np.zeros(chunk.rows, bool)
            once[first] = True
            shared, times = np.unique(gram[np.repeat(once, np.diff(starts))], return_counts=True)
            often = times >= COMMON_SETS
            common += [list(zip(shared[often].view(np.int64).tolist(), times[often].tolist(), strict=True)), *[None] * (chunk.rows - 1)]
        kind = pa.list_(pa.struct([("gram", pa.int64()), ("sets", pa.int64())]))
        rows = [[{"gram": g, "sets": n} for g, n in c] if c else None for c in common]
        first, second, n = (pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (keys, others, sizes))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), first, second, n, pa.array(rows, kind)], names=["id", "text_key", "first", "second", "n", "common"])


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles that a set of this size shares with any set it links to."""
    return -(-percent * size // 100)


def first_shingle_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int, common: Broadcast, buckets: int, clashes: list[int]) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, packed per bucket as shingle hashes and set keys.

    A hash's lowest bit tells whether the shingle comes early in its set (see `group_links`).
    """
    values, (grams, rank) = byte_values(fold_case=True), common.value
    for batch in batches:
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            starts, gram, key = distinct_shingles(chunk, size, values, clashes)
            if not len(gram):
                continue
            n = np.diff(starts)
            row = np.repeat(np.arange(chunk.rows), n)
            place = gram >> np.uint64(1)
            if len(grams):
                at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                place = np.where(grams[at] == gram, np.uint64(1 << 63) + rank[at], place)
            order = np.lexsort((place, row))
            place = np.arange(len(row)) - starts[row] - (n // MORE)[row]
            first = place <= (n - least_overlap(n, percent))[row]
            gram, owner, early = gram[order][first], key[row][first], ((100 + percent) * place <= (100 - percent) * n[row])[first]
            bucket = (mix(gram) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, gram, owner, early = bucket[order], gram[order], owner[order], early[order]
            cut = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(cut[1:], len(bucket))
            # Half a hash will do: a bucket's load does not grow with the corpus, and chance hits are compared in full later.
            gram = gram.astype(np.uint32) & ~np.uint32(1) | early
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cut]), pa.array([gram[a:b].tobytes() for a, b in zip(cut, ends, strict=True)], pa.binary()), pa.array([owner[a:b].tobytes() for a, b in zip(cut, ends, strict=True)], pa.binary())],
                names=["bucket", "grams", "set_keys"],
            )


def shared_in_bucket(bucket: pa.Table) -> pa.Table:
    """Each shingle of a bucket that several sets have, with these sets; the lowest bit still says whether it comes early."""
    gram = np.frombuffer(b"".join(bucket.column("grams").to_pylist()), np.uint32).astype(np.int64) + (bucket.column("bucket")[0].as_py() << 32)
    owner = np.frombuffer(b"".join(bucket.column("set_keys").to_pylist()), np.int64)
    order = np.lexsort((-gram, owner, gram >> 1))
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] >> 1 != gram[:-1] >> 1) | (owner[1:] != owner[:-1])
    gram, owner = gram[new], owner[new]
    again = gram[1:] >> 1 == gram[:-1] >> 1
    shared = np.append(again, False) | np.append(False, again)
    return pa.table({"marked_gram": gram[shared], "set_key": owner[shared]})


def shingle_batches(batches: Iterator[pa.RecordBatch], size: int, clashes: list[int]) -> Iterator[pa.RecordBatch]:
    values = byte_values(fold_case=True)
    for batch in batches:
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            starts, gram, key = distinct_shingles(chunk, size, values, clashes)
            grams = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(gram.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(key), grams], names=["set_key", "grams"])


def links_with_part(part: pa.Table, percent: int) -> pa.Table:
    """Links between a part of a group and the sets that query it."""
    keys, queries = part.column("set_key").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False)
    grams = [x.values.to_numpy() for x in part.column("grams")]
    members = [g for g, q in zip(grams, queries, strict=True) if not q]
    found_a, found_b = [], []
    if members:
        member_keys, sizes = keys[~queries], np.array([len(g) for g in members])
        tokens, starts = np.concatenate(members), np.cumsum(sizes) - sizes
        order = np.argsort(tokens, kind="stable")
        in_order, owner = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
        for at in np.flatnonzero(queries):
            query = grams[at]
            low, high = np.searchsorted(in_order, query, "left"), np.searchsorted(in_order, query, "right")
            # The union bound: no member can share more than the group's tokens together do.
            if 100 * (high > low).sum() < percent * max(len(query), sizes.min()):
                continue
            hits = high - low
            places = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
            both = np.bincount(owner[places], minlength=len(members))
            linked = 100 * both >= percent * (len(query) + sizes - both)
            found_a.append(np.full(linked.sum(), keys[at]))
            found_b.append(member_keys[linked])
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
    return pa.table({"a": a, "b": b})


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of `docs`: id, n_shingles and component_id.

    Words are parted by white space and compared without regard to the case of
    A-Z; a text of fewer than `size` words is one shingle. Two texts link if
    100 * common shingles >= `percent` * all their shingles, and component_id
    is the smallest id reachable over links. A text without words, or null, is
    linked with nothing and has its own id. Repeated rows are in one component.
    """
    text_key = text_keys.text_keys(docs, F.col(f"`{text_col}`"))
    return components(docs, id_col, text_col, text_key, size, percent).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def components(docs: DataFrame, id_col: str, text_col: str, text_key: Callable[[Column], Column], size: int = 5, percent: int = 75) -> DataFrame:
    """(id, text_key, n, component_id) per row of `docs`, as `near_copy_groups` describes them."""
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).withColumn("text_key", text_key(F.col("text")))
    described = texts.mapInArrow(
        partial(describe_batches, size=size), f"id {id_type}, text_key bigint, first bigint, second bigint, n bigint, common array<struct<gram: bigint, sets: bigint>>"
    ).checkpoint()
    clashes = text_keys.clashing(described)
    described = described.withColumn("set_key", text_keys.either(F.col("first"), F.col("second"), clashes))
    often = described.select(F.explode("common").alias("c")).groupBy("c.gram").agg(F.sum("c.sets").alias("sets")).orderBy(F.desc("sets"), "gram").limit(COMMON).toPandas()
    grams = often["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    common = spark.sparkContext.broadcast((grams[order], (len(grams) - order).astype(np.uint64)))

    total = described.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total * (100 - percent) // 100 // BUCKET
    shared = (
        texts.select("text")
        .mapInArrow(partial(first_shingle_batches, size=size, percent=percent, common=common, buckets=buckets, clashes=clashes), "bucket bigint, grams binary, set_keys binary")
        .groupBy("bucket").applyInArrow(lambda bucket: shared_in_bucket(bucket), "marked_gram bigint, set_key bigint")
        .checkpoint()
    )
    sets = described.filter("n > 0").groupBy("set_key").agg(F.first("n").alias("n"), F.min("text_key").alias("text_key"))
    enough = F.col("shared") >= F.floor(F.col("n") * percent / (100 * MORE)) - 2
    central = shared.groupBy("set_key").agg(F.count("*").alias("shared")).join(sets, "set_key").filter(enough).select(
        "set_key", "text_key", "n", (F.col("shared") / F.col("n")).alias("share")
    ).checkpoint()
    wanted = texts.join(central.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text")).select("text")
    shingles = wanted.mapInArrow(partial(shingle_batches, size=size, clashes=clashes), "set_key bigint, grams array<bigint>").checkpoint()

    links = leader_links(shared.selectExpr(GRAM, "set_key"), central, shingles, percent).checkpoint()
    links = links.unionByName(group_links(shared, grouped(central, links), shingles, percent))

    labels = component_labels(links).withColumnRenamed("id", "set_key")
    members = described.select("id", "text_key", "n", "set_key").join(labels, "set_key", "left").withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "set_key"))).checkpoint()
    smallest = members.filter("n > 0").groupBy("component").agg(F.min("id").alias("component_id")).checkpoint()
    return members.join(smallest, "component", "left").select("id", "text_key", "n", F.coalesce("component_id", "id").alias("component_id"))


def can_link(hits: Column, n: Column, least: Column, most: Column, percent: int) -> Column:
    """Whether a set of size n may link to one of size `least` to `most` with which it shares `hits` first shingles.

    Of two linked sets, take the one whose first shingles end earlier in the
    common order. The other has all those that they share up to there among its
    own, so all but `hits` of them are lost to the overlap, which must still be
    percent / (100 + percent) of both sizes. Two are taken off for rounding.
    """
    lost = lambda own, other: F.floor(percent * (own + other) / (100 + percent)) - F.ceil(percent * own / 100) + F.floor(own / MORE) - 1
    near_size = (100 * n >= percent * least) & (100 * most >= percent * n)
    return near_size & (hits >= F.least(lost(n, least), lost(most, n)))


def leader_links(shared: DataFrame, central: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links of sets to the leaders of their first shingles."""
    rows = shared.join(central, "set_key")
    leaders = rows.groupBy("gram").agg(F.max(F.struct("share", "set_key", "n")).alias("leader")).select("gram", F.col("leader.set_key").alias("group"), F.col("leader.n").alias("leader_n")).checkpoint()
    hits = rows.join(leaders, "gram").filter(F.col("set_key") != F.col("group")).groupBy("set_key", "n", "group", "leader_n").agg(F.count("*").alias("hits"))
    size = F.col("leader_n")
    pairs = hits.filter(can_link(F.col("hits"), F.col("n"), size, size, percent)).select("set_key", "group").checkpoint()
    return links_with_groups(pairs, pairs.select("group").distinct().select(F.col("group").alias("set_key"), "group"), shingles, percent)


def grouped(central: DataFrame, links: DataFrame) -> DataFrame:
    """Every set with its group so far and that group's sizes."""
    labels = component_labels(links).withColumnRenamed("id", "set_key")
    groups = central.join(labels, "set_key", "left").select("set_key", "n", F.coalesce("component", "set_key").alias("group")).checkpoint()
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"), F.min("n").alias("least"), F.max("n").alias("most"))
    return groups.join(sizes, "group").checkpoint()


def group_links(shared: DataFrame, groups: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between different groups: each set queries the larger ones it shares a first shingle with.

    Linked sets of sizes n and m differ in at most (100 - percent) / (100 + percent)
    of n + m shingles, so the first that they share come early in one of the two:
    after at most that part of its size. Only shingles that do are counted, and
    the many sets that share just the common end of their first shingles never meet.
    """
    matrix = shared.join(groups, "set_key").checkpoint().selectExpr(GRAM, EARLY, "set_key", "n", "group", "members", "least", "most")
    united = matrix.groupBy("gram", "group", "members", "least", "most").agg(F.max("early").alias("early"))
    united = united.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("group", "members", "least", "most", "early"))).checkpoint()
    larger = (F.col("other_members") > F.col("members")) | (F.col("other_members") == F.col("members")) & (F.col("other_group") > F.col("group"))
    meet = lambda sets, others: sets.join(others, "gram").filter(larger).select("set_key", "n", "other_group", "other_least", "other_most")
    met = meet(matrix.filter("early"), united).unionByName(meet(matrix.filter("not early"), united.filter("other_early")))
    hits = met.groupBy("set_key", "n", "other_group", "other_least", "other_most").agg(F.count("*").alias("hits"))
    smaller = F.least(F.col("n"), F.greatest(F.col("other_least"), F.floor(F.col("n") * percent / 100)))
    near_size = (100 * F.col("n") >= percent * F.col("other_least")) & (100 * F.col("other_most") >= percent * F.col("n"))
    queries = hits.filter(near_size & (F.col("hits") >= F.floor(smaller / MORE))).select("set_key", F.col("other_group").alias("group")).checkpoint()
    return links_with_groups(queries, groups.select("set_key", "group"), shingles, percent)


def links_with_groups(queries: DataFrame, members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between sets and the members of the groups they query, each a (set_key, group) table.

    Queries and members of a group are both dealt into parts of about `PART`,
    and every pair of parts is one task's work.
    """
    parts = lambda rows, name: rows.groupBy("group").agg(F.ceil(F.count("*") / PART).alias(name))
    sizes = parts(queries, "rows").join(parts(members, "columns"), "group").checkpoint()
    own = lambda name: F.pmod(F.xxhash64("set_key"), F.col(name))
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = queries.join(sizes, "group").select("set_key", "group", own("rows").alias("row"), each("columns").alias("column"), F.lit(True).alias("is_query"))
    held = members.join(sizes, "group").select("set_key", "group", each("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("is_query"))
    return (
        asked.unionByName(held).join(shingles, "set_key")
        .groupBy("group", "row", "column").applyInArrow(lambda part: links_with_part(part, percent), "a bigint, b bigint")
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` whose id is the smallest of their component.

    Rows are dropped by id and text, so of several texts under one id only near
    copies go. Rows that repeat a kept one stay, and so do those without an id.
    """
    text_key = text_keys.text_keys(docs, F.col(f"`{text_col}`"))
    near = components(docs, id_col, text_col, text_key, **options)
    dropped = near.filter("id != component_id").select(F.col("id").alias("_id"), "text_key").distinct().checkpoint()
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("dropped._id")) & (text_key(F.col(f"docs.`{text_col}`")) == F.col("dropped.text_key"))
    return docs.alias("docs").join(dropped.alias("dropped"), same, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
