"""Near duplicates: Jaccard similarity of five-word shingles, found by a MinHash LSH forest.

Each text has a MinHash value sequence for each of several trees. The sequences of a tree, in order,
are a prefix trie. A text starts with its whole sequence in every tree and shortens the prefix where
that brings the fewest more texts for the recall it adds, until a similar text is found as surely as
wanted; texts below the prefixes it ends with are its candidates. The shingles of all
candidates are compared exactly: those of few texts pair by pair, those of large families block by
block, where only counts and connections leave a task and not every pair. Texts that verified links
connect form a class; equal texts are one node, so copies add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import marked, numbered, read_documents, slices, unnumbered, without_ids, working_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.9975
MOST_PAIRED = 16  # texts with a common prefix that are compared pair by pair
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
COLUMNS = 4096
SEED = 11
KNOWN_WORDS = 150_000


def even_prefix(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that finds texts of this similarity often enough if all trees use the same."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def prefix_lengths(sizes: np.ndarray, shortest: int, similarity: float = SIMILARITY, recall: float = RECALL) -> np.ndarray:
    """The prefix length with which each text is matched in each tree.

    ``sizes`` (text, tree, length from ``shortest`` on) tells how many texts share a text's prefix.
    """
    missed = np.log1p(-(similarity ** np.arange(shortest, shortest + sizes.shape[2])))
    price = (sizes[:, :, :-1] - sizes[:, :, 1:]) / np.diff(missed)
    price = np.concatenate([np.full((*sizes.shape[:2], 1), np.inf), price], 2)
    at = np.full(sizes.shape[:2], sizes.shape[2] - 1)
    while len(unsure := np.flatnonzero((missed[at].sum(1) > np.log(1 - recall)) & at.any(1))):
        step = np.take_along_axis(price[unsure], at[unsure][:, :, None], 2)[:, :, 0]
        at[unsure, step.argmin(1)] -= 1
    return at + shortest


class WordHashes(dict):
    """64-bit hashes of words, forgotten when there are many."""

    def __missing__(self, word: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def shingles(text: str | None, known: WordHashes) -> np.ndarray:
    """Distinct hashed runs of five words, lower-cased; shorter texts are one run, empty ones none."""
    words = np.array([known[w] for w in (text or "").lower().split()], np.uint64)
    if len(words) == 0:
        return words
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    key = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        key = (key ^ words[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return np.unique(key)


def signatures(docs: DataFrame, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """_row, doc_id, digest of the text and, for texts with words, its MinHash values as big-endian bytes."""
    rng = np.random.default_rng(SEED)
    factor = rng.integers(0, 1 << 32, (trees * depth, 1), np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, (trees * depth, 1), np.uint32)

    def least(text: str | None, known: WordHashes) -> bytes | None:
        own = (shingles(text, known) >> np.uint64(32)).astype(np.uint32)
        if len(own) == 0:
            return None
        parts = [(own[i : i + 2048] * factor + shift).min(1) for i in range(0, len(own), 2048)]
        return np.min(parts, 0).astype(">u4").tobytes()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in slices(batches):
            signed = pa.array([least(t, known) for t in part.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("_row", "doc_id", "digest")), signed], ["_row", "doc_id", "digest", "signature"]
            )

    keyed = docs.select("_row", F.col("doc_id").cast("long"), text_digest().alias("digest"), "text")
    return keyed.mapInArrow(sign, "_row bigint, doc_id bigint, digest binary, signature binary")


def text_digest():
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def matched_nodes(signed: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """The trie nodes with which texts are matched, with all texts below them.

    Returns digest, node, size (texts below the node) and least (the smallest digest of these).
    """
    shortest = max(1, even_prefix(similarity, trees=trees, depth=depth) - 1)
    signed = working_table(
        signed.filter("signature is not null").groupBy("digest").agg(F.first("signature").alias("signature")), "signed-texts"
    )
    leaves = (
        signed.select("digest", "signature", F.explode(F.expr(f"sequence(0, {trees - 1})")).alias("tree"))
        .select("digest", "tree", F.expr(f"substring(signature, tree * {4 * depth} + 1, {4 * depth})").alias("label"))
        .withColumn("top", F.expr(f"xxhash64(tree, substring(label, 1, {4 * shortest}))"))
    )
    # most texts are alone below their shortest prefix, and need no place in the trie
    tops = working_table(leaves.groupBy("top").count().filter("count > 1").select("top"), "trie-tops")
    held = marked(leaves, tops, "top").filter("_marked").join(tops, "top", "left_semi")
    # in order, texts below a node lie together, and are counted before they are shuffled
    tries = working_table(held.select("digest", "tree", "label").orderBy("tree", "label", "digest"), "tries")
    nodes = tries.select("digest", "tree", "label", F.explode(F.expr(f"sequence({shortest}, {depth})")).alias("length")).select(
        "digest", "tree", "length", F.expr("xxhash64(tree, substring(label, 1, 4 * length))").alias("node")
    )
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("digest").alias("least")).filter("size > 1")
    nodes = working_table(nodes.join(sizes, "node"), "trie-nodes")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own")
            text = np.repeat(np.arange(batch.num_rows), own.value_lengths().to_numpy())
            tree, length, size, node = (own.flatten().field(c).to_numpy() for c in ("tree", "length", "size", "node"))
            sizes = np.ones((batch.num_rows, trees, depth - shortest + 1))
            sizes[text, tree, length - shortest] = size
            taken = prefix_lengths(sizes, shortest, similarity)[text, tree] == length
            yield pa.RecordBatch.from_arrays([pa.array(node[taken])], ["node"])

    # a text has at most one node for each tree and length
    by_text = nodes.groupBy("digest").agg(F.collect_list(F.struct("tree", "length", "size", "node")).alias("own"))
    chosen = working_table(by_text.select("own").mapInArrow(choose, "node bigint").distinct(), "trie-chosen")
    return nodes.join(chosen, "node", "left_semi").select("digest", "node", "size", "least")


def candidates(signed: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """All pairs of different texts of which one is matched with the other in some tree.

    Returns pairs (a, b) of digests, and families (digest, family): texts that large groups with a
    common prefix connect. Every two texts of a family are candidates and not among the pairs.
    """
    shared = working_table(matched_nodes(signed, similarity), "leaves-shared")

    large = shared.filter(F.col("size") > MOST_PAIRED).select(F.col("digest").alias("a"), F.col("least").alias("b"))
    joined = connect(large.filter("a <> b"))
    families = working_table(
        joined.select("node", "root").unionByName(joined.select(F.col("root").alias("node"), "root").distinct()).toDF("digest", "family"),
        "families",
    )
    pairs = (
        shared.filter(F.col("size") <= MOST_PAIRED)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("digest")).alias("own"))
        .select(F.explode(F.expr("flatten(transform(own, (a, i) -> transform(slice(own, i + 2, size(own)), b -> struct(a, b))))")).alias("pair"))
        .select(F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
        .distinct()
    )
    pairs = pairs.join(families.toDF("a", "family_a"), "a", "left").join(families.toDF("b", "family_b"), "b", "left")
    return pairs.filter("family_a is null or family_b is null or family_a <> family_b").select("a", "b"), families


def common_shingles(texts: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``rows`` has in common with each of ``columns``."""
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, number, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    shared = count > 1
    place = (np.cumsum(shared) - 1)[number]
    at = np.flatnonzero(shared[number])
    at = at[np.argsort(place[at], kind="stable")]
    text, place = text[at], place[at]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        start, end = np.searchsorted(place, [first, first + COLUMNS])
        held = np.zeros((len(texts), COLUMNS), np.float32)
        held[text[start:end], place[start:end] - first] = 1
        common += held[rows] @ held[columns].T
    return common


def connected(alike: np.ndarray) -> np.ndarray:
    """The first member of each text's component, by a symmetric matrix of links."""
    root = np.full(len(alike), -1)
    for i in range(len(alike)):
        edge = np.array([i]) if root[i] < 0 else np.array([], int)
        root[edge] = i
        while len(edge):
            edge = np.flatnonzero(alike[edge].any(0) & (root < 0))
            root[edge] = i
    return root


def family_links(docs: DataFrame, families: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Compare every two texts of each family: digest, a root that links connect it with, and links.

    A family is dealt into blocks, and every two blocks meet in a group of their own, so its texts
    are spread over tasks. A text comes once for each block in which it has links.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in slices(batches):
            own = [shingles(t, known) for t in part.column("text").to_pylist()]
            columns = [part.column("digest"), part.column("family"), pa.array(map(len, own), pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "family", "n", "shingles"])

    texts = working_table(
        different_texts(docs, families.select("digest")).join(families, "digest").mapInArrow(cut, "digest binary, family binary, n bigint, shingles binary"),
        "family-texts",
    )
    blocks = texts.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    met = (
        texts.join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "digest", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        block, digests = group.column("block").to_numpy(), group.column("digest").to_pylist()
        own = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        rows, columns = np.flatnonzero(block == group.column("one")[0].as_py()), np.flatnonzero(block == group.column("two")[0].as_py())
        size, common = np.array([len(x) for x in own]), common_shingles(own, rows, columns)
        alike = np.zeros((len(own), len(own)), bool)
        alike[np.ix_(rows, columns)] = common >= similarity * (size[rows][:, None] + size[columns] - common)
        alike |= alike.T
        np.fill_diagonal(alike, False)
        links = alike.sum(1)
        found = [(digests[i], digests[r], n) for i, (r, n) in enumerate(zip(connected(alike).tolist(), links.tolist())) if n]
        kinds = {"digest": pa.binary(), "root": pa.binary(), "links": pa.int64()}
        return pa.table({c: pa.array([x[i] for x in found], k) for i, (c, k) in enumerate(kinds.items())})

    groups = ["family", "one", "two"]
    # a fixed number of partitions: the groups are small in bytes but take long
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks, *groups).groupBy(*groups).applyInArrow(compare, "digest binary, root binary, links bigint")


def different_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """digest and text of each different text of ``docs`` whose digest is in ``wanted``."""
    return (
        marked(docs.select(text_digest().alias("digest"), "text"), wanted, "digest")
        .filter("_marked")
        .join(wanted, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.first("text").alias("text"))
    )


def verify(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of text digests whose texts' shingles are at least this similar."""
    wanted = working_table(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "near-wanted")
    texts = working_table(different_texts(docs, wanted), "near-texts")
    both = pairs.join(texts.select(F.col("digest").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("digest").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in slices(batches, "text_a"):
            alike = []
            for a, b in zip(part.column("text_a").to_pylist(), part.column("text_b").to_pylist()):
                one, other = shingles(a, known), shingles(b, known)
                common = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(common >= similarity * (len(one) + len(other) - common))
            yield part.select(["a", "b"]).filter(pa.array(alike))

    return both.mapInArrow(compare, "a binary, b binary")


def connect(links: DataFrame) -> DataFrame:
    """The smallest node connected with each node of ``links`` (a, b): columns node and root.

    Alternates two steps that hang each node's neighbours onto the smallest of them, which makes
    every component a star after about as many turns as its size has binary digits.
    """
    edges = working_table(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.filter("root > node").join(nearest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = working_table(larger.distinct(), "links")
        nearest = edges.groupBy("node").agg(F.min("root").alias("least"))
        smaller = edges.join(nearest, "node").select(
            F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
        )
        edges = working_table(smaller.filter("node <> root").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if now == state:
            return edges
        state = now


def near_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of the class; null if it has none), class_size
    (rows) and links (different texts found to be similar to this one). Equal texts share
    a class, also empty ones; a text without words is similar to no other. A null text counts as
    empty. Other columns of ``docs`` are ignored.
    """
    return _row_classes(docs.withColumn("_row", F.monotonically_increasing_id()), similarity).drop("_row", "kept")


def _row_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """:func:`near_classes` of rows numbered by ``_row``, with that number and whether the row stays.

    One row of each class stays: the first of those with the smallest doc_id.
    """
    signed = working_table(signatures(docs), "signatures")
    pairs, families = candidates(signed, similarity)
    links = working_table(verify(docs, working_table(pairs, "pairs"), similarity), "near-links")
    within = working_table(family_links(docs, families, similarity), "family-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("digest"), F.lit(1).cast("long").alias("links"))
    degree = ends.unionByName(within.select("digest", "links")).groupBy("digest").agg(F.sum("links").alias("links"))
    joined = links.unionByName(within.filter("digest <> root").select(F.col("digest").alias("a"), F.col("root").alias("b")))
    roots = connect(joined).withColumnRenamed("node", "digest")
    texts = (
        signed.groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("least"), F.count("*").alias("copies"))
        .join(roots, "digest", "left")
        .join(degree, "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    texts = working_table(texts, "near-texts")
    classes = texts.groupBy("root").agg(F.min("least").alias("first"), F.sum("copies").alias("class_size"))
    known = texts.join(classes, "root").select("digest", "first", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("_row", "doc_id", "digest").join(known, "digest").select(
        "_row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "links", (F.col("_row") == F.col("first._row")).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, all columns unchanged.

    Rows are told apart by a number of their own, so they may share doc_id or have none.
    """
    rows = numbered(docs, "near-rows")
    dropped = working_table(_row_classes(rows).filter(~F.col("kept")).select(F.col("_row").alias("_dropped")), "near-dropped")
    return unnumbered(without_ids(rows, dropped, "_row"), docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_classes(read_documents(spark, folder))
