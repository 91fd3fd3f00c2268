"""Near-duplicate texts: a set similarity join on word shingles that groups equal prefixes.

Two sets whose Jaccard similarity reaches the threshold share a shingle among the first few of
each, in any common order; with rare shingles first, few others do.  The join goes in steps:

1. One pass counts shingles in a table of fixed size, which gives the order.
2. A second pass writes, for each text, its set's size, a hash of the set (the class of the text)
   and the prefix.  Texts with equal prefixes and sizes form a group, and only groups are listed
   under the shingles of their prefix.
3. Lists of several groups are expanded to their classes.  In each list every class is compared
   with one leader, which already connects most copies of a text, however many there are.
4. Classes that share a list but are not connected yet are compared in pairs.  The smaller set of a
   pair is sought only under the first of its shingles that leave enough behind them for a set of its
   own size, and pairs within the largest component of a list are left out before the join.

So neither copies nor pages of one template are paired all with all, and yet no link that would
connect two texts is lost.
"""

import hashlib
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import sized, temporary_name, written
from lakeprep.llm.components import connected_components

ship_with_functions(sys.modules[__name__])

SHINGLE_WORDS = 5
MIN_PERCENT = 80

COUNTERS = 1 << 22
COUNTER_CHUNK = 1 << 12
LEADER_ROUNDS = 2

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
BASE = 0x100000001B3
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, or of all words if there are fewer.

    Words are runs without ASCII white space; A to Z count as a to z.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)))])
    words = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])
    run = min(size, len(words))
    out = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        out = mixed(out * MIX + words[i : len(words) - run + 1 + i])
    return np.unique(out)


def hash_of(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def prefix_length(size: int, percent: int) -> int:
    """So many shingles of a set, if missing in another, put the two below ``percent``."""
    return size - -(-percent * size // 100) + 1


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def shingle_ranks(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Logarithm of the number of texts with the shingles of each counter: a table of fixed size,
    summed by chunks over all tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, waiting = np.zeros(COUNTERS, np.uint32), [], 0

        def add() -> None:
            total[:] += np.bincount(np.concatenate(held), minlength=COUNTERS).astype(np.uint32)

        for batch in batches:
            for content in batch.column(0):
                found = (shingles(content.as_py(), size) % np.uint64(COUNTERS)).astype(np.int64)
                held.append(found)
                waiting += len(found)
                if waiting > COUNTERS // 4:
                    add()
                    held, waiting = [], 0
        if held:
            add()
        chunks = total.reshape(-1, COUNTER_CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"chunk": used, "counts": [zlib.compress(chunks[i].tobytes(), 1) for i in used]})

    def add_up(chunk: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(COUNTER_CHUNK, np.uint64), None
        for batch in chunk:
            for number, packed in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total += np.frombuffer(zlib.decompress(packed), np.uint32)
        ranks = np.ceil(np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": [number], "ranks": [ranks.tobytes()]})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "chunk long, counts binary")
    ranks = np.zeros((COUNTERS // COUNTER_CHUNK, COUNTER_CHUNK), np.uint8)
    for row in counted.groupBy("chunk").applyInArrow(add_up, "chunk long, ranks binary").collect():
        ranks[row["chunk"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.reshape(-1)


def signer(ranks: np.ndarray, size: int, percent: int) -> Callable:
    """Column function: size of a text's set, its class, its group and its prefix."""
    kind = pa.struct([("n", pa.int64()), ("class", pa.int64()), ("group", pa.int64()), ("prefix", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,class:long,group:long,prefix:array<long>>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingles(text.as_py(), size)
            rank = ranks[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
            ordered = np.sort(rank << np.uint64(58) | found >> np.uint64(6))
            prefix = ordered[: prefix_length(len(found), percent)] if len(found) else ordered
            group = hash_of(prefix.tobytes() + len(found).to_bytes(8, "little"))
            rows.append((len(found), hash_of(found.tobytes()), group, prefix.view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    return sign


def has_class(size: int) -> Callable:
    """Column function: whether a text is of a class."""

    @F.arrow_udf("boolean")
    def check(texts: pa.Array, classes: pa.Array) -> pa.Array:
        return pa.array([hash_of(shingles(t.as_py(), size).tobytes()) == c.as_py() for t, c in zip(texts, classes, strict=True)], pa.bool_())

    return check


def least_common(n: Column, other: Column, percent: int) -> Column:
    """Fewest common shingles of similar sets with ``n`` and ``other`` shingles."""
    return F.ceil((percent * (n + other)).cast("decimal(20,0)") / (100 + percent))


def class_lists(signed: DataFrame) -> DataFrame:
    """Classes by shared prefix shingle, for shingles of several classes, each with its size and the
    place of the shingle in its prefix: (shingle, place, class, n)."""
    classes = written(signed.where("n > 0").groupBy("class", "group").agg(F.first("n").alias("n")), "classes")
    groups = signed.where("n > 0").groupBy("group").agg(F.first("prefix").alias("prefix"))
    listed = written(groups.select("group", F.posexplode("prefix").alias("place", "shingle")), "group-lists")
    shared = listed.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    several = listed.join(shared.select("shingle").hint("merge"), "shingle", "left_semi")
    # Classes of one group share all its shingles; the group itself lists them.
    alone = classes.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    within = alone.select("group", F.lit(0).alias("place"), F.col("group").alias("shingle"))
    return written(several.unionByName(within).join(classes, "group").select("shingle", "place", "class", "n"), "class-lists")


class Verifier:
    """Compares pairs of classes: first their prefixes, then the shingles of a text of each."""

    def __init__(self, docs: DataFrame, signed: DataFrame, lists: DataFrame, size: int, percent: int):
        self.docs, self.size, self.percent = docs, size, percent
        listed = sized(written(lists.select("class").distinct(), "listed-classes"), 16)
        classes = signed.join(listed, "class", "left_semi").groupBy("class")
        self.classes = written(classes.agg(F.min("doc_id").alias("holder"), F.first("n").alias("n"), F.first("prefix").alias("prefix")), "class-prefixes")

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Pairs that share enough of their prefixes.  Behind the prefix that ends first at most the
        rest of its set can be common, so what is missing must lie in both prefixes."""

        def of(name: str) -> DataFrame:
            return self.classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("prefix").alias(f"prefix_{name}"))

        rest = F.greatest(F.col("n_a") - F.size("prefix_a"), F.col("n_b") - F.size("prefix_b"))
        enough = F.size(F.array_intersect("prefix_a", "prefix_b")) >= least_common(F.col("n_a"), F.col("n_b"), self.percent) - rest
        return written(pairs.join(of("a"), "a").join(of("b"), "b").where(enough).select("a", "b"), "plausible-pairs")

    def texts(self, classes: DataFrame) -> DataFrame:
        """A text for each class, found by the document that holds it."""
        holders = written(self.classes.select("class", "holder").join(classes, "class", "left_semi"), "class-holders")
        held = self.docs.join(sized(holders, 32), F.col("doc_id").eqNullSafe(F.col("holder")))
        own = held.where(has_class(self.size)(F.col("text"), F.col("class")))  # an id may stand on several rows
        return written(own.groupBy("class").agg(F.first("text").alias("text")), "class-texts")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose sets are similar."""
        size, percent = self.size, self.percent

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, other = None, np.empty(0, np.uint64)
            for batch in batches:
                linked = []
                columns = (batch.column(c) for c in ("a", "b", "text_a", "text_b"))
                for a, b, text_a, text_b in zip(*columns, strict=True):
                    if b != last:
                        last, other = b, shingles(text_b.as_py(), size)
                    if similar(shingles(text_a.as_py(), size), other, percent):
                        linked.append((a.as_py(), b.as_py()))
                yield pa.RecordBatch.from_pydict({"a": [x[0] for x in linked], "b": [x[1] for x in linked]}, schema=EDGES)

        near = self.plausible(pairs)
        texts = self.texts(near.select(F.explode(F.array("a", "b")).alias("class")).distinct())
        left = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
        joined = near.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return written(joined.mapInArrow(check, "a long, b long"), "links")


def class_components(lists: DataFrame, verifier: Verifier) -> DataFrame:
    """``node`` and ``component`` for all classes that have a link."""

    def with_components(links: DataFrame | None) -> DataFrame:
        if links is None:
            return lists.withColumn("component", F.col("class"))
        known = sized(connected_components(links), 32)
        named = lists.join(known, F.col("class") == F.col("node"), "left").drop("node")
        named = named.withColumn("component", F.coalesce("component", "class"))
        # A list whose classes are all connected has nothing more to find.
        still_open = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        return written(named.join(still_open.select("shingle"), "shingle", "left_semi"), "open-lists")

    def candidates(current: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs that are not connected and may be similar if the shingle of the list is the first that
        they share: then only what follows it in both can be common."""
        common = least_common(F.col("n"), F.col("other_n"), verifier.percent)
        rest = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
        fits = (F.col("class") != F.col("other_class")) & (F.col("component") != F.col("other_component")) & (rest >= common)
        pair = F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")
        return current.join(others, "shingle").where(fits).select(*pair).distinct()

    def remaining_pairs(current: DataFrame) -> DataFrame:
        """Candidates among all classes of each list."""
        sizes = current.groupBy("shingle", "component").agg(F.count("*").alias("classes"))
        largest = sizes.groupBy("shingle").agg(F.max_by("component", "classes").alias("largest"))
        named = current.join(largest.hint("merge"), "shingle")
        marked = written(named.withColumn("apart", F.col("component") != F.col("largest")).drop("largest"), "marked-lists")
        # Similar sets have more in common, the larger they are; so the smaller set of a pair needs
        # behind the shingle at least what it shares with a set of its own size.
        smaller = marked.where(F.col("n") - F.col("place") >= least_common(F.col("n"), F.col("n"), verifier.percent))
        larger = marked.select("shingle", "apart", *(F.col(c).alias(f"other_{c}") for c in fields)).hint("merge")
        outside = candidates(smaller.where("apart").drop("apart"), larger.drop("apart"))
        inside = candidates(smaller.where("not apart").drop("apart"), larger.where("apart").drop("apart"))
        return outside.unionByName(inside).distinct()

    fields = ("class", "n", "place", "component")
    links = None
    for turn in range(LEADER_ROUNDS):
        current = with_components(links)
        # The fewer rare shingles stand before a common one, the nearer a text is to what was copied.
        first = F.col("place") if turn == 0 else F.lit(0)
        leaders = current.groupBy("shingle").agg(F.min(F.struct(first.alias("first"), F.xxhash64("class", F.lit(turn)).alias("then"), *fields)).alias("leader"))
        found = verifier.links(candidates(current, leaders.select("shingle", *(F.col(f"leader.{c}").alias(f"other_{c}") for c in fields))))
        links = found if links is None else links.unionByName(found)
    return connected_components(links.unionByName(verifier.links(remaining_pairs(with_components(links)))))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row: the smallest id reachable over
    pairs of texts whose sets of word shingles have a Jaccard similarity of at least
    ``min_percent`` %.

    A text of fewer words than a shingle has one shingle, all its words.  NULL texts and texts without
    words have none and are linked with nothing.  Equal texts are linked, so repeated rows share a
    component.  Rows without an id take part, and name a component only if all its rows lack one.
    Other columns don't matter.  An empty table gives an empty table.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sign = signer(shingle_ranks(plain, "text", shingle_words), shingle_words, min_percent)
    signed = written(plain.select("doc_id", sign(F.col("text")).alias("s")).select("doc_id", "s.*"), "signed-texts")
    lists = class_lists(signed)
    components = class_components(lists, Verifier(plain, signed, lists, shingle_words, min_percent))
    named = signed.select("doc_id", "n", "class").join(components, F.col("class") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    smallest = named.where("n > 0").groupBy(F.col("component").alias("key")).agg(F.min("doc_id").alias("smallest"))
    joined = named.join(smallest, (F.col("component") == F.col("key")) & (F.col("n") > 0), "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each component of :func:`near_duplicates`: the smallest id.

    Rows that share an id and a text are one document and stay once; rows that share an id only stay
    or go together.  Rows without an id, or without words, stay.  An empty table stays empty.
    """
    found = written(near_duplicates(docs, doc_id, text, **options).where("doc_id is not null"), "document-components")
    kept = found.where("doc_id = component_id").select("doc_id")
    dropped = written(found.where("doc_id != component_id").select("doc_id").distinct().join(kept, "doc_id", "left_anti"), "dropped-documents")
    repeated = written(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")

    def of(ids: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        return rows.join(ids.select(F.col("doc_id").alias(key)), F.col(doc_id) == F.col(key), how)

    key = temporary_name("key")
    left = of(sized(dropped, 16), "left_anti", docs)
    if repeated.isEmpty():
        return left
    once = of(repeated, "left_semi", left).dropDuplicates([doc_id, text])
    return of(repeated, "left_anti", left).unionByName(once)
