"""Shards of nearly equal bytes that hold documents with similar metadata.

A k-d tree divides the documents: a node with several shards is cut at the weighted median of
the metadata dimension in which its documents lie furthest apart, until every leaf is one shard.
Equal texts count as one document with the smallest metadata among them, so that they share a
shard. All nodes of a level are cut together. The place of a cut is narrowed down by histograms
of fixed size, in which Spark adds up bytes; the driver only sees the one bar that holds each cut.

A text whose copies hold more than a shard's bytes is dealt into slices by id, which fill as few
shards as they can. Texts and slices above `HEAVY` of a shard cannot be balanced by cuts. They are
given out first, the largest to the emptiest shard, and the tree fills what room is left. There
are fewer than `shards / HEAVY` of them, and `shards * SLICES` slices, at any size of the input.

Null texts count as empty, null metadata as smallest. Repeated rows are placed one by one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ntscope.llm.exact_dedup import text_or_empty
from ntscope.operators.numbering import number_rows

#: Bytes that a record takes besides its text.
RECORD = 16
#: Share of a shard above which a text is placed by itself.
HEAVY = 0.02
SLICES = 1024
#: A position in a dimension has 20 bits for the value and 32 that tell equal values apart.
VALUE_BITS, TIE_BITS = 20, 32
BAR_BITS = 13
#: A cut is exact enough if the bar around it holds less than this share of a shard.
EXACT = 0.002


@dataclass
class Node:
    """Shards that still share one part of the space, or the cut that parts them."""

    shards: list[int]
    dimension: int | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> Iterable[Node]:
        return [self] if self.left is None else [*self.left.leaves(), *self.right.leaves()]

    def route(self, leaf) -> Column:
        """An expression that leads each row to `leaf(node)`."""
        if self.left is None:
            return F.lit(leaf(self))
        return F.when(F.col(f"p{self.dimension}") < self.cut, self.left.route(leaf)).otherwise(self.right.route(leaf))


def as_number(docs: DataFrame, name: str) -> Column:
    """A dimension as numbers: logarithms of numeric columns, a hash of others, which have no order."""
    column = F.col(f"`{name}`")
    if isinstance(docs.schema[name].dataType, NumericType):
        return F.coalesce(F.log1p(F.greatest(F.nanvl(column.cast("double"), F.lit(0.0)), F.lit(0.0))), F.lit(-1.0))
    return F.coalesce(F.crc32(column.cast("string")).cast("double"), F.lit(-1.0))


def positions(groups: DataFrame, count: int) -> DataFrame:
    """Add p0, p1, ...: each value's place in its dimension's range, ties told apart by the text."""
    ends = groups.agg(*(f(f"m{i}").alias(f"{f.__name__}{i}") for i in range(count) for f in (F.min, F.max))).first()
    tie = F.xxhash64("digest").bitwiseAND((1 << TIE_BITS) - 1)
    for i in range(count):
        low = ends[f"min{i}"] or 0.0
        width = (ends[f"max{i}"] or 0.0) - low or 1.0
        value = F.floor((F.col(f"m{i}") - low) / width * ((1 << VALUE_BITS) - 1))
        groups = groups.withColumn(f"p{i}", F.shiftleft(value, TIE_BITS) + tie)
    return groups


def place_heavy(heavy: list[Row], room: list[float]) -> dict[tuple[bytes, int], int]:
    """A shard for each heavy text or slice, taking its bytes from `room`.

    The slices of one text fill the emptiest shard before they go on to the next.
    """
    placed, parts = {}, {}
    for row in heavy:
        parts.setdefault(bytes(row.digest), []).append(row)
    for digest, slices in sorted(parts.items(), key=lambda p: (-sum(r.bytes for r in p[1]), p[0])):
        shard = max(range(len(room)), key=room.__getitem__)
        for row in sorted(slices, key=lambda r: r.slice):
            if len(slices) > 1 and room[shard] < row.bytes:
                shard = max(range(len(room)), key=room.__getitem__)
            placed[digest, row.slice] = shard
            room[shard] -= row.bytes
    return placed


def by_node(values: list[float], kind: str) -> Column:
    """The value of each row's node."""
    return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("node") + 1)


def cut_level(light: DataFrame, nodes: list[Node], root: Node, room: list[float], dimensions: int, exact: float) -> None:
    """Cut every node that holds several shards in two, by the room of their shards."""
    number = {id(n): i for i, n in enumerate(nodes)}
    rows = light.withColumn("node", root.route(lambda n: number.get(id(n), -1))).where("node >= 0")
    spread = [(F.max(f"p{i}") - F.min(f"p{i}")).alias(f"w{i}") for i in range(dimensions)]
    found = {r.node: r for r in rows.groupBy("node").agg(F.sum("bytes").alias("bytes"), *spread).collect()}
    top = VALUE_BITS + TIE_BITS
    low, wanted = [0] * len(nodes), [0.0] * len(nodes)
    for i, node in enumerate(nodes):
        half = len(node.shards) // 2
        node.left, node.right = Node(node.shards[:half]), Node(node.shards[half:])
        row = found.get(i)
        node.dimension = max(range(dimensions), key=lambda d: row[f"w{d}"]) if row else 0
        all_room = sum(room[s] for s in node.shards)
        share = sum(room[s] for s in node.left.shards) / all_room if all_room > 0 else 0.5
        wanted[i] = row.bytes * share if row else 0.0
    open_nodes = set(found)
    bits = top
    while open_nodes and bits > 0:
        bits = max(bits - BAR_BITS, 0)
        # The widest dimension of each node, cut down to the bar found before.
        place = F.element_at(F.array(*(f"p{i}" for i in range(dimensions))), by_node([n.dimension + 1 for n in nodes], "int"))
        start = by_node([low[i] if i in open_nodes else 1 << 62 for i in range(len(nodes))], "bigint")
        bar = F.shiftright(F.col("place") - F.col("start"), bits)
        bars = (
            rows.select("node", "bytes", place.alias("place"), start.alias("start"))
            .where((F.col("place") >= F.col("start")) & (bar < 1 << BAR_BITS))
            .groupBy("node", bar.alias("bar")).agg(F.sum("bytes").alias("bytes"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bar"))
        crossed = bars.withColumn("upto", upto).where(F.col("upto") >= by_node(wanted, "double")).groupBy("node").agg(F.min(F.struct("bar", "upto", "bytes")).alias("at"))
        at = {r.node: r["at"] for r in crossed.collect()}
        for i in list(open_nodes):
            if i not in at:
                # Nothing lies beyond the wanted bytes: all rows go left.
                low[i] += 1 << min(bits + BAR_BITS, top)
                open_nodes.discard(i)
                continue
            before = at[i].upto - at[i].bytes
            low[i] += at[i].bar << bits
            wanted[i] -= before
            if at[i].bytes <= exact or bits == 0:
                # Cut on the nearer side of the bar.
                low[i] += (1 << bits) if wanted[i] > at[i].bytes / 2 else 0
                open_nodes.discard(i)
    for i, node in enumerate(nodes):
        node.cut = low[i]


def shard_documents(
    docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, size, text_crc32, shard and slot, its place among the shard's documents by id."""
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + RECORD).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest"), *(as_number(docs, d).alias(f"m{i}") for i, d in enumerate(dimensions)),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    target = max(total / shards, 1)
    metadata = [f"m{i}" for i in range(len(dimensions))]
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), *(F.min(m).alias(m) for m in metadata)).checkpoint()
    crowds = F.broadcast(groups.where(F.col("bytes") > target).select("digest", F.lit(SLICES).alias("slices")))
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.coalesce("slices", F.lit(1))).cast("int")
    slices = rows.join(crowds, "digest").groupBy("digest", part.alias("slice")).agg(F.sum("size").alias("bytes"))
    heavy = groups.where(F.col("bytes").between(target * HEAVY, target)).select("digest", F.lit(0).alias("slice"), "bytes").union(slices)
    room = [target] * shards
    placed = place_heavy(heavy.collect(), room)

    light = positions(groups.where(F.col("bytes") < target * HEAVY), len(dimensions)).checkpoint()
    root = Node(list(range(shards)))
    while nodes := [n for n in root.leaves() if len(n.shards) > 1]:
        cut_level(light, nodes, root, [max(r, 0.0) for r in room], len(dimensions), target * EXACT)
    found = light.select("digest", F.lit(0).alias("slice"), root.route(lambda n: n.shards[0]).alias("shard"))
    given = docs.sparkSession.createDataFrame([(bytearray(d), s, to) for (d, s), to in placed.items()], "digest binary, slice int, shard int")
    where = found.union(given).checkpoint()
    members = rows.join(crowds, "digest", "left").select("id", "size", "text_crc32", "digest", part.alias("slice"))
    sharded = members.join(where, ["digest", "slice"]).select("id", "size", "text_crc32", "shard")
    numbered = number_rows(sharded, [F.asc("shard"), F.asc("id"), F.asc("text_crc32"), F.asc("size")], "slot", 0)
    first = numbered.groupBy("shard").agg(F.min("slot").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot")
    )
