"""Documents whose sets of word n-grams nearly agree, joined by vertical partitioning."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.memory import tidy
from clickweave.llm.texthash import mix, shingle_sets, small_batches
from clickweave.operators.graph import connected_components
from clickweave.session import discard, stored

COUNT_CUTS = (1, 4, 7, 10, 13)  # sixteenths of the global order; the first part is small, as most pairs end there
KEY_PARTS = 4
SIZE_STEP = 1.5
PARITY_WORDS = 4
FINE_WORDS = 16  # parity of the few documents that are left after the first comparison
BATCH_BYTES = 1 << 20  # of text, cut into n-grams at a time
MARKS = 1 << 25  # bits that tell which texts to move
_SETS = "doc_id long, n long, set_hash binary, keys array<long>, parity array<long>"


def _most_apart(total: float, percent: int) -> int:
    """In how many members two linked sets of ``total`` members together can differ."""
    return int(total * (100 - percent) / (100 + percent) + 1e-6)


def _fragments(n: float, percent: int) -> int:
    """How many fragments sets of up to ``n`` members need: more than the
    members in which two linked sets can differ, and a tenth to spare for empty ones."""
    return _most_apart(2 * n, percent) * 11 // 10 + 2


def _segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """One key for each non-empty fragment of a set, so that linked sets share one.

    The global order of n-grams is that of their hashes; it is cut into equal
    ranges, and a key sums up the members in one range. Two linked sets differ
    in fewer members than there are ranges, so they agree in some range
    entirely. How many ranges there are depends on the size class; a set that can
    link to larger ones of other classes has keys for all those classes too. Ranges in which a
    set has no member are no evidence, and many unrelated sets share them. They have
    a key only where the others are too few for one of them to agree for certain.
    """
    n, ratio = len(grams), percent / 100
    if _fragments(n, percent) <= 2 and n * (100 - percent) < percent:
        return np.zeros(0, dtype=np.int64)
    level = lambda size: int(np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
    out = []
    for k in range(level(n), level(n / ratio) + 1):
        parts = _fragments(SIZE_STEP ** (k + 1), percent)
        where = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(where, np.arange(parts + 1))
        keys = mix((sums[cuts[1:]] - sums[cuts[:-1]]) 
                   + mix(np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)))
        full = cuts[1:] > cuts[:-1]
        largest = min(n / ratio, SIZE_STEP ** (k + 1))
        out.append(keys[full] if full.sum() > _most_apart(n + largest, percent) else keys)
    return np.concatenate(out).view(np.int64)


def _parity(grams: np.ndarray) -> np.ndarray:
    """256 bits: whether the number of members in each of 256 hash ranges is odd.

    Each member that only one of two sets has flips one bit, so the sets differ
    in at least as many members as their parities differ in bits.
    """
    odd = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


@tidy
def _set_rows(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches, limit=BATCH_BYTES):
        sets = shingle_sets(part["text"], width)
        hashes = [np.array([mix(s).sum(), mix(s ^ np.uint64(len(s) + 1)).sum()], dtype=np.uint64).tobytes()
                  if len(s) else None for s in sets]
        yield pa.record_batch([
            part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(hashes, pa.binary()),
            pa.array([_segment_keys(s, percent) for s in sets], pa.list_(pa.int64())),
            pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))],
            names=["doc_id", "n", "set_hash", "keys", "parity"])


@tidy
def _gram_parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The sets themselves, cut into a few vertical parts."""
    for part in small_batches(batches, limit=BATCH_BYTES):
        ids, parts, grams = [], [], []
        for doc_id, found in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"], width)):
            where = (found >> np.uint64(60)).astype(np.int64)
            for k, own in enumerate(np.split(found.view(np.int64), np.searchsorted(where, COUNT_CUTS))):
                ids.append(doc_id), parts.append(k), grams.append(own)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()),
                               pa.array(grams, pa.list_(pa.int64()))], names=["doc_id", "part", "grams"])


def _may_link(a: str, b: str, percent: int, words: int) -> str:
    """Whether two sets can reach the threshold: by their sizes, and because they
    differ in all members that either has to itself and in at least as many others as their parities do."""
    apart = " + ".join([f"{a}.own + {b}.own", *(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(words))])
    return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) "
            f"and {100 + percent} * ({apart}) <= {100 - percent} * ({a}.n + {b}.n)")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Stores a step and lets go of its shuffle files, which Spark keeps until
    the driver collects the objects behind them."""
    out = stored(df, name)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return out


def _shared_keys(sets: DataFrame, heads: DataFrame) -> list[DataFrame]:
    """One row per key and document of ``heads``, for keys that more than one of them has, as stored tables.

    Only one part of the keys is on the move at a time.
    """
    found = []
    for part in range(KEY_PARTS):
        in_part = F.filter("keys", lambda key: F.pmod(key, F.lit(KEY_PARTS)) == part)
        own = (sets.select("doc_id", "n", "set_hash", in_part.alias("keys"))
               .join(heads, ["set_hash", "doc_id"], "left_semi").select("doc_id", "n", F.explode("keys").alias("key")))
        shared = own.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        found.append(_stored(own.join(shared.select("key"), "key", "left_semi").distinct(), "shared_keys"))
    return found


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``ids``, and few others, found without a shuffle of the texts.

    The ids are marked by their hashes in a bitmap of MARKS bits, which every task gets.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) & 63 as int))")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return docs.join(F.broadcast(marks), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def _grams_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The sets of the documents with one of ``ids``, in vertical parts, as a stored table."""
    return _stored(_marked(docs, ids).join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        partial(_gram_parts, width=width), "doc_id long, part int, grams array<long>"), "grams")


def _own_members(grams: DataFrame, components: DataFrame) -> DataFrame:
    """How many members of each document's set occur in no other component, and the parity of the rest, as a stored table.

    ``components`` has one row per document (``doc_id``, ``component``). Sets of different components differ in all
    of the former. Only one vertical part of the sets is on the move at a time.
    """
    words = [f"w{i}" for i in range(FINE_WORDS)]
    place = F.shiftrightunsigned("gram", 20)  # bits that do not tell the vertical part
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(gram, 20) & 63 as int))")
    word = F.pmod(F.shiftright(place, 6), F.lit(FINE_WORDS))
    found = []
    for part in range(len(COUNT_CUTS) + 1):
        rows = (grams.where(F.col("part") == part).join(components, "doc_id")
                .select("doc_id", "component", F.explode("grams").alias("gram")).repartition("gram"))
        alone = rows.groupBy("gram").agg((F.min("component") == F.max("component")).alias("alone"))
        odd = [F.bit_xor(F.when(~F.col("alone") & (word == i), bit).otherwise(F.lit(0).cast("long"))).alias(w)
               for i, w in enumerate(words)]
        found.append(_stored(rows.join(alone, "gram").groupBy("doc_id").agg(F.count_if("alone").alias("own"), *odd),
                             "own_members"))
    total = _stored(reduce(DataFrame.union, found).groupBy("doc_id").agg(
        F.sum("own").alias("own"), F.array(*map(F.bit_xor, words)).alias("parity")), "own_members")
    discard(*found)
    return total


def _still_open(keys: DataFrame) -> DataFrame:
    """The rows whose key occurs in more than one component, as a stored table."""
    useful = keys.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"))
    return _stored(keys.join(useful.where("one < other"), "key").select(
        "key", "doc_id", "n", "shared", "parity", "own", "component"), "open_keys")


def _linkable(docs: DataFrame, open_keys: DataFrame, width: int, percent: int) -> DataFrame:
    """The open keys of documents that have enough in common with other components to link to one.

    Documents around one passage or template share keys, however many there are, but
    what each adds of its own rules most of them out without a comparison.
    """
    components = _stored(open_keys.select("doc_id", "component").distinct(), "components")
    grams = _grams_of(docs, components.select("doc_id"), width)
    own = _own_members(grams, components)
    left = _still_open(open_keys.drop("own", "parity").join(own, "doc_id")
                       .where(f"100 * (n - own) >= {percent} * n"))
    discard(open_keys, components, grams, own)
    return left


def _linked(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold.

    Overlaps are counted in one vertical part after the other, and summed per
    pair as the members that only one of the two has. A pair goes on to the next part
    only while that sum is no larger than linked sets allow.
    """
    left = pairs.withColumn("apart", F.lit(0).cast("long"))
    for part in range(len(COUNT_CUTS) + 1):
        own = grams.where(F.col("part") == part)
        overlap = F.size(F.array_intersect("x", "y"))
        counted = (left.join(own.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a")
                   .join(own.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b")
                   .select("a", "b", "na", "nb", (F.col("apart") + F.size("x") + F.size("y") - 2 * overlap).alias("apart")))
        before, left = left, _stored(
            counted.where(f"{100 + percent} * apart <= {100 - percent} * (na + nb)"), "overlaps")
        if part:
            discard(before)
    return left.select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 3, percent: int = 90) -> DataFrame:
    """Groups documents that are linked by a high Jaccard similarity.

    A document's set holds its distinct runs of ``width`` words (A-Z
    lower-cased; words are split at ASCII white space). A document of fewer
    words has its whole sequence as the only member; one without words, or with
    a null text, has an empty set and no links. Two documents are linked when
    100 x common members >= ``percent`` x members of either.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached over links. Rows that
    repeat a ``doc_id`` stand for one document and share a component. Other
    columns are not looked at; an empty table gives an empty result.

    Equal sets are first merged into classes with one representative each.
    Representatives that agree in a fragment of the global n-gram order are
    candidates (see :func:`_segment_keys`; no linked pair is missed). Within the
    documents of one fragment key, which may be very many near copies, not all
    pairs are made: the document with the most shared fragments is compared with
    each of them, documents found linked need no comparison among themselves, and what
    remains goes on with eight times as many pivots, until nothing can link. Before each such
    step, documents leave that have too many n-grams which no other group has.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = _stored(docs.mapInArrow(partial(_set_rows, width=width, percent=percent), _SETS), "gram_sets")
    classes = _stored(sets.where("set_hash is not null").groupBy("set_hash")
                     .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "set_classes")
    shared = _shared_keys(sets, classes.select("set_hash", F.col("class_id").alias("doc_id")))
    members = reduce(DataFrame.union, shared)
    with_keys, sets = sets, _stored(sets.drop("keys"), "sets")
    discard(with_keys)

    ids = members.select("doc_id").distinct()
    known = (sets.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("parity").alias("parity"))
             .join(members.groupBy("doc_id").agg(F.count("*").alias("shared")), "doc_id"))
    open_keys = members.join(known, "doc_id").select(
        "key", "doc_id", "n", "shared", "parity", F.lit(0).cast("long").alias("own"), F.col("doc_id").alias("component"))
    links = None
    read = shared
    pivots_per_key = 1
    while True:
        open_keys = _still_open(open_keys)
        discard(*read)
        if pivots_per_key > 1 and not open_keys.isEmpty():
            open_keys = _linkable(docs, open_keys, width, percent)
        if open_keys.isEmpty():
            break
        words = PARITY_WORDS if pivots_per_key == 1 else FINE_WORDS
        nearest = F.min(F.struct((-F.col("shared")).alias("alone"), "doc_id", "n", "parity", "own", "component"))
        pivots = _stored(open_keys.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(pivots_per_key)).alias("share"))
                        .agg(nearest.alias("p")).select("key", "p.*"), "pivots")
        pairs = _stored(open_keys.alias("m").join(pivots.alias("p"), F.expr(
            f"m.key = p.key and m.component <> p.component and {_may_link('m', 'p', percent, words)}"))
            .select(F.least("m.doc_id", "p.doc_id").alias("a"), F.greatest("m.doc_id", "p.doc_id").alias("b"),
                    F.when(F.col("m.doc_id") < F.col("p.doc_id"), F.col("m.n")).otherwise(F.col("p.n")).alias("na"),
                    F.when(F.col("m.doc_id") < F.col("p.doc_id"), F.col("p.n")).otherwise(F.col("m.n")).alias("nb"))
            .distinct(), "pairs")
        read = [open_keys, pivots]
        open_keys = open_keys.join(pivots.select("key", "doc_id"), ["key", "doc_id"], "left_anti")
        if not pairs.isEmpty():
            compared = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
            grams = _grams_of(docs, compared, width)
            discard(compared)
            found = _linked(pairs, grams, percent)
            discard(grams)
            links = found if links is None else links.union(found)
            groups = stored(connected_components(links), "groups")
            open_keys = (open_keys.drop("component")
                         .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")))
        discard(pairs)
        pivots_per_key *= 8
    named = classes.select("set_hash", "class_id")
    if links is not None:
        named = named.join(groups, F.col("class_id") == F.col("id"), "left").select(
            "set_hash", F.coalesce("component", "class_id").alias("class_id"))
    return sets.select("doc_id", "n", "set_hash").join(named, "set_hash", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("component_id"))
