"""Similarity join of texts on the Jaccard coefficient of their word n-grams, by chosen paths.

Texts with equal n-gram sets are joined first and count as one. Each remaining set is reduced to
a signature of min-hash tokens, of which two sets share about as many as their coefficient says.
From a common root, every node of a tree samples one or two tokens, and sets that share a sampled
token go on to the same child. Similar sets stay together along some path while others part soon.
Small nodes are compared by brute force, larger ones are split further. All this is done for as
many trees as the wanted recall takes. Large groups of near copies, which would fill nodes of every
tree with the same pairs, are taken out as blocks and compared once. What is reported is checked on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import text as words_of
from panelkit.llm.components import connected_components
from panelkit.llm.scratch import Scratch

WIDTH, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Min-hash tokens of a signature, levels that every path has, and levels that it can have.
TOKENS, FIRST_LEVELS, MOST_LEVELS = 64, 3, 6
#: Sets in a node that are compared by one task; a larger node is compared in tiles of this size.
NODE_SIZE = 256
#: Tables of ids and nodes with at most this many rows are sent to all tasks; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def path_survival(similarity: float, levels: int) -> float:
    """The chance that two sets this similar share a node at the given level of a tree.

    A node has one child with a chance of 3/4 and two otherwise; each keeps the pair together
    with a chance of `similarity`.
    """
    chance = 1.0
    for _ in range(levels):
        stay = similarity * chance
        chance = 0.75 * stay + 0.25 * (1 - (1 - stay) ** 2)
    return chance


def missed(trees: int, similarity: float, levels: int = MOST_LEVELS) -> float:
    """The chance that a pair this similar shares no node at the given level of any tree.

    All trees sample the same signatures, so a pair that shares few tokens by chance is less likely
    to meet in any of them. The chance is therefore averaged over the number of shared tokens. What
    the roots sample is the same for all pairs, so it is counted and not estimated.
    """
    rows, chosen = sampled(words_of.seeds(trees, 4), TOKENS)
    times = np.bincount(np.unique(np.stack([rows, chosen]), axis=1)[1])
    times, total = times[times > 0], 0.0
    for k in range(TOKENS + 1):
        share = k / TOKENS
        apart = np.prod(1 - share + share * (1 - path_survival(share, levels - 1)) ** times)
        total += comb(TOKENS, k) * similarity**k * (1 - similarity) ** (TOKENS - k) * float(apart)
    return total


def trees_for(recall: float, similarity: float, levels: int = MOST_LEVELS) -> int:
    """Trees after which a pair at the threshold was together in some node with chance `recall`."""
    trees = 1
    while missed(trees, similarity, levels) > 1 - recall:
        trees += 1
    return trees


def sampled(nodes: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the one or two tokens that each node samples, with the node's row."""
    second = np.flatnonzero(words_of.mix64(nodes ^ np.uint64(0xA5A5)) >> 62 == 0)
    rows = np.concatenate([np.arange(len(nodes)), second])
    turn = np.concatenate([np.zeros(len(nodes), np.uint64), np.ones(len(second), np.uint64)])
    return rows, (words_of.mix64(nodes[rows] + turn) % np.uint64(n_tokens)).astype(np.int64)


def children(nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes that sets (rows of `tokens`) go to from their nodes, and each child's row.

    What a node samples depends on the node alone, so all of its sets use the same tokens.
    """
    rows, chosen = sampled(nodes, tokens.shape[1])
    value = tokens[rows, chosen].astype(np.uint64)
    return words_of.mix64(nodes[rows] ^ words_of.mix64((value << 8) + chosen.astype(np.uint64) + np.uint64(1))), rows


def signatures(sets: list[np.ndarray], n_tokens: int = TOKENS) -> np.ndarray:
    """Min-hash tokens of sets of 64-bit hashes, one row per set."""
    factors = words_of.seeds(n_tokens, 3) | np.uint64(1)
    out = np.zeros((len(sets), n_tokens), np.uint32)
    for row, held in enumerate(sets):
        best = np.full(n_tokens, np.uint64(2**64 - 1))
        for first in range(0, len(held), 512):
            np.minimum(best, (held[first:first + 512, None] * factors).min(axis=0), out=best)
        out[row] = best >> 32
    return out


def _gram_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The first row and the sorted n-gram sets of each block of texts."""
    for first, _, data, offsets in words_of.blocks(column):
        starts, ends, bounds = words_of.find_words(data, offsets)
        grams, text = words_of.hash_windows(words_of.hash_words(data, starts, ends), bounds, width)
        cuts = np.searchsorted(text, np.arange(len(offsets)))
        yield first, [np.unique(grams[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """(id, grams, sum_a, sum_b, tokens): a set's size and sums tell equal sets from others."""
    schema = docs.select("id").schema.add("grams", "integer").add("sum_a", "long").add("sum_b", "long") \
        .add("tokens", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _gram_sets(batch.column(1), width):
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                        for f in (words_of.mix64, lambda s: words_of.mix64(s ^ np.uint64(0x5EED)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int32()),
                     *(pa.array(s) for s in sums), pa.array([row.tobytes() for row in signatures(sets)], pa.binary())],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def _descend(rows: DataFrame, trees: int, levels: int) -> DataFrame:
    """(node, id, tokens) after more levels, from `node` or, if there is none, from the roots.

    From the roots, tokens are left out, and a set that reaches a node on two paths counts once.
    """
    from_roots = "node" not in rows.columns
    rows = rows.select("id", "tokens", *([] if from_roots else ["node"]))
    schema = rows.select("id").schema.add("node", "long").add("tokens", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                tokens = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint32).reshape(part.num_rows, -1)
                at = np.arange(part.num_rows)
                if from_roots:
                    nodes = np.repeat(words_of.seeds(trees, 4), part.num_rows)
                    at = np.tile(at, trees)
                else:
                    nodes = part.column(2).to_numpy().view(np.uint64)
                for _ in range(levels):
                    nodes, rows_of = children(nodes, tokens[at])
                    at = at[rows_of]
                if from_roots:
                    once = np.unique(words_of.mix64(nodes) + at.astype(np.uint64), return_index=True)[1]
                    nodes, at = nodes[once], at[once]
                held = part.column(1).take(pa.array(at)) if not from_roots else pa.nulls(len(at), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at)), pa.array(nodes.view(np.int64)), held], names=schema.names)

    return rows.mapInArrow(run, schema)


def _sent(table: DataFrame) -> DataFrame:
    """The table, sent to all tasks if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _blocks(paths: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, block): sets of large nodes that share half of their tokens with the node's first set, the block.

    A large group of near copies fills many nodes of every tree with much the same sets. As a block, its
    pairs are compared once.
    """
    large = paths.filter(F.col("size") > NODE_SIZE)
    hubs = large.groupBy("node").agg(F.min("id").alias("block"))
    pairs = large.select("node", "id").join(_sent(hubs), "node").select("id", "block").distinct()
    pairs = pairs.join(sets.select("id", "tokens"), "id").join(
        sets.select(F.col("id").alias("block"), F.col("tokens").alias("others")), "block")
    schema = pairs.select("id", "block").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, others = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, TOKENS)
                           for c in ("tokens", "others"))
            near = pa.array(2 * (own == others).sum(axis=1) >= TOKENS)
            yield batch.select(schema.names).filter(near)

    return pairs.mapInArrow(run, schema).groupBy("id").agg(F.min("block").alias("block"))


def _nodes_to_compare(sets: DataFrame, scratch: Scratch, trees: int) -> DataFrame:
    """(node, id, size): the sets of every node that is to be compared by brute force."""
    roots = _descend(sets, trees, FIRST_LEVELS).select("node", "id")
    sizes = roots.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    sizes = scratch.save(sizes, "sizes")
    paths = scratch.save(roots.join(_sent(sizes), "node"), f"paths-{FIRST_LEVELS}")
    blocks = scratch.save(_blocks(paths, sets), "blocks")
    whole = blocks.groupBy("block").agg(F.count("*").alias("size")).filter("size > 1")
    found = [blocks.join(_sent(whole), "block").select(F.xxhash64("block").alias("node"), "id", "size")]
    blocks = _sent(blocks)
    for level in range(FIRST_LEVELS, MOST_LEVELS + 1):
        both = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members_{k}") for k in (0, 1)]
        nodes = paths.groupBy("node").agg(F.count("*").alias("size"), *both).filter("size > 1")
        inside = paths.join(blocks, "id").groupBy("node", "block").agg(F.count("*").alias("size"))
        # The pairs of a node that lies within a block are compared there.
        nodes = scratch.save(nodes.join(inside, ["node", "size"], "left_anti"), f"nodes-{level}")
        ready = nodes if level == MOST_LEVELS else nodes.filter(F.col("size") <= NODE_SIZE)
        # Many nodes hold the same sets; one of each kind is enough.
        kinds = ready.groupBy("size", "members_0", "members_1").agg(F.min("node").alias("node"))
        found.append(paths.select("node", "id").join(_sent(kinds.select("node", "size")), "node")
                     .select("node", "id", "size"))
        large = nodes.filter(F.col("size") > NODE_SIZE).select("node")
        if level == MOST_LEVELS or large.isEmpty():
            break
        open_paths = paths.select("node", "id").join(_sent(large), "node").join(sets.select("id", "tokens"), "id")
        paths = scratch.save(_descend(open_paths, trees, 1).select("node", "id").distinct(), f"paths-{level + 1}")
    return reduce(DataFrame.unionAll, found)


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, grams) of the wanted texts."""
    schema = docs.select("id").schema.add("grams", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _gram_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=schema.names)

    return docs.join(_sent(ids), "id", "left_semi").select("id", "text").mapInArrow(run, schema)


def common_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a left and a right set."""
    out = np.zeros((len(left), len(right)), np.float32)
    values = np.concatenate([*left, *right])
    member = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, member = values[order], member[order]
    new = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1 if len(values) else new
    column, member = np.unique(column[several], return_inverse=True)[1], member[several]
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(left) + len(right), 4096), np.float32)
        held[member[a:b], column[a:b] - first] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out


def _compare(table: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with a link inside a tile, the number of texts each links to, and a row it hangs on."""
    node, side = table["node"][0].as_py(), table["side"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
    copies = table["copies"].to_numpy()
    left = np.flatnonzero(side != 2)
    right = np.flatnonzero(side != 1)
    size = np.array([len(s) for s in sets], np.float64)
    shared = common_grams([sets[k] for k in left], [sets[k] for k in right]).astype(np.float64)
    linked = shared * (1 + similarity) >= similarity * (size[left][:, None] + size[right]) - 1e-6
    linked &= left[:, None] != right
    # A pair that meets in several nodes counts in the smallest one.
    nodes = table["nodes"].combine_chunks()
    other, row = nodes.flatten().to_numpy(), np.repeat(np.arange(len(sets)), nodes.value_lengths().to_numpy())
    earlier = other < node
    order = np.argsort(other[earlier], kind="stable")
    other, row = other[earlier][order], row[earlier][order]
    at = np.full(len(sets), -1)
    at_right = at.copy()
    at[left], at_right[right] = np.arange(len(left)), np.arange(len(right))
    for rows in np.split(row, np.flatnonzero(other[1:] != other[:-1]) + 1) if len(row) and linked.any() else []:
        if len(rows) > 1:
            a, b = at[rows], at_right[rows]
            linked[np.ix_(a[a >= 0], b[b >= 0])] = False
    count = np.zeros(len(sets), np.int64)
    np.add.at(count, left, linked @ copies[right])
    if side[0]:
        np.add.at(count, right, linked.T @ copies[left])
    # Spread the smallest row of each linked group over the group.
    label = np.arange(len(sets))
    while linked.any():
        near = np.where(linked, label[right], len(sets)).min(axis=1)
        new = label.copy()
        np.minimum.at(new, left, near)
        np.minimum.at(new, right, np.where(linked, new[left][:, None], len(sets)).min(axis=0))
        if (new == label).all():
            break
        label = new
    has = np.flatnonzero(count)
    return has, count[has], label[has]


def _links(members: DataFrame, similarity: float) -> DataFrame:
    """(id, links, hub): for each tile, the linked texts with a text of the same group."""
    schema = members.select("id").schema.add("links", "long").add(
        "hub", members.schema["id"].dataType)
    parts = F.ceil(F.col("at.size") / NODE_SIZE).cast("int")
    part = F.pmod(F.xxhash64("id", F.lit(9)), F.col("parts")).cast("int")
    rows = members.select("id", "copies", "grams", F.transform("found", lambda x: x["node"]).alias("nodes"),
                          F.explode("found").alias("at")).withColumn("parts", parts).withColumn("part", part)
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("with"), 0).when(F.col("part") < F.col("with"), 1).otherwise(2)
    rows = rows.select("id", "copies", "grams", "nodes", F.col("at.node").alias("node"), side.alias("side"),
                       F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
    rows = rows.repartition("node", "i", "j").sortWithinPartitions("node", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in words_of.sorted_groups(batches, ["node", "i", "j"]):
            if table.num_rows > 1:
                row, links, hub = _compare(table, similarity)
                if len(row):
                    ids = table["id"].combine_chunks()
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(links), ids.take(pa.array(hub))],
                                                     names=schema.names)

    return rows.mapInArrow(run, schema)


def join_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                     similarity: float = SIMILARITY, recall: float = RECALL, scratch: Scratch | None = None) -> DataFrame:
    """One row per text: the id, class_id, copy_of and n_links.

    Texts link when their sets of `width`-word runs have a Jaccard coefficient of at least
    `similarity`. class_id is the smallest id of all texts that links connect, copy_of that of the
    texts with the same set, and n_links the number of other texts that the text links to. A text
    with fewer words counts as one run. Null texts and texts without a word link to nothing.
    Rows that repeat an id count as texts of their own. Links between equal sets are all found,
    others with a chance of at least `recall` each. The result rests on tables of `scratch`.
    """
    scratch = scratch or Scratch(docs.sparkSession, "near-copies")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = scratch.save(_signed(source, width), "signed")
    key = ["grams", "sum_a", "sum_b"]
    classes = signed.filter("grams > 0").groupBy(*key).agg(
        F.min("id").alias("copy_of"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
    classes = scratch.save(classes, "classes")
    sets = classes.select(F.col("copy_of").alias("id"), "tokens", "copies")
    found = scratch.save(_nodes_to_compare(sets, scratch, trees_for(recall, similarity)), "found")
    # The tokens, a large part of these tables, have served their purpose.
    signed = scratch.save(signed.drop("tokens"), "signed-keys")
    classes = scratch.save(classes.drop("tokens"), "class-keys")
    sets = classes.select(F.col("copy_of").alias("id"), "copies")
    scratch.drop("signed", "classes", *(name for name in scratch.made if name.startswith(("paths-", "nodes-", "sizes", "blocks"))))
    members = found.groupBy("id").agg(F.collect_list(F.struct("node", "size")).alias("found")) \
        .join(sets.select("id", "copies"), "id")
    full = _full_sets(source, found.select("id").distinct(), width).dropDuplicates(["id"])
    links = scratch.save(_links(members.join(full, "id"), similarity), "links")
    scratch.drop("found")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    per_set = links.groupBy("id").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumnRenamed("id", "copy_of")
    per_set = classes.select(*key, "copy_of", "copies").join(per_set, "copy_of", "left")
    return signed.select("id", *key).join(per_set, key, "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "copy_of", "id").alias("class_id"),
        F.coalesce("copy_of", "id").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among the documents, with each document's number of links."""
    return join_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
