"""Interleaving sources in proportion to target weights by Pfair scheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CHUNKS = 1024


def target_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                   exponent: float = 0.5, slots: int = 1000) -> DataFrame:
    """A whole number of slots for each source: its share of all text, tempered.

    An ``exponent`` below 1 raises small sources against large ones. Every
    source gets at least one of about ``slots`` slots. Returns (``source``,
    ``weight``); rows without a source name form one source named ''.
    """
    sizes = (docs.groupBy(F.coalesce(F.col(source_col), F.lit("")).alias("source"))
             .agg(F.pow(F.coalesce(F.sum(F.char_length(text_col)), F.lit(0)) + 1.0, F.lit(exponent)).alias("size")))
    total = sizes.agg(F.sum("size").alias("total"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(F.col("size") / F.col("total") * slots)).cast("long").alias("weight"))


def slot_cycle(weights: DataFrame) -> DataFrame:
    """One cycle of the schedule: as many slots as all weights together.

    Block ``n`` of a source of weight w in a cycle of H slots is released at
    floor(n H / w) and due at ceil((n + 1) H / w). Each slot goes to the
    released block that is due first. As the weights fill the cycle, every block
    runs between its release and its deadline, so at any slot every source is
    less than one block away from its exact share. Returns one row per slot:
    ``source``, ``weight``, ``cycle`` (H), ``nth``, ``slot``.
    """
    entry = weights.where("weight > 0").agg(
        F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("long").alias("weight")))).alias("w"),
        F.sum("weight").cast("long").alias("h")).where("h > 0")
    picks = entry.select("w", "h", F.expr("""
        aggregate(sequence(0L, h - 1),
          named_struct('done', transform(w, x -> 0L), 'picks', cast(array() as array<int>)),
          (acc, t) -> transform(
            array(array_min(filter(
              transform(w, (x, i) -> named_struct(
                'due', ((acc.done[i] + 1) * h + x.weight - 1) div x.weight,
                'i', i, 'released', (acc.done[i] * h) div x.weight <= t)),
              b -> b.released)).i),
            p -> named_struct('done', transform(acc.done, (n, i) -> if(i = p, n + 1, n)),
                              'picks', concat(acc.picks, array(p))))[0],
          acc -> acc.picks)""").alias("picks"))
    slots = picks.select("w", "h", F.posexplode("picks").alias("slot", "i"))
    return slots.selectExpr(
        "w[i].source as source", "w[i].weight as weight", "h as cycle", "cast(slot as long) as slot",
        "row_number() over (partition by i order by slot) - 1 as nth")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", block_chars: int = 65536, carry: list[str] | None = None) -> DataFrame:
    """A place for every document in a mixture that follows ``weights``.

    The text of each source, in an order fixed by a hash of the ids, is cut
    into blocks of ``block_chars`` characters; a document belongs to the block
    in which it begins, and the blocks get slots by :func:`slot_cycle`, cycle
    after cycle. Sorting by ``slot`` and ``start`` gives the mixture. No
    document is dropped or repeated: a source that ends leaves its later slots
    free, and the others go on in their proportion. Documents whose source has
    no weight, or weight 0, come last (``slot`` null).

    Returns ``doc_id``, ``source`` (null as ''), ``weight``, ``block``,
    ``release``, ``deadline``, ``slot``, ``start`` (characters of the source
    before the document), and ``row``, a struct of the columns in ``carry``. A
    null text has no length. Repeated rows each get a place.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("chars"),
        F.xxhash64(F.col(id_col)).alias("place"),
        *([F.struct(*(docs[f"`{c}`"] for c in carry)).alias("row")] if carry else []),
    ).withColumn("chunk", F.floor(F.col("place") / F.lit(2**64 / CHUNKS)))
    sizes = rows.groupBy("source", "chunk").agg(F.sum("chars").alias("size"))
    before = sizes.selectExpr(
        "source", "chunk",
        "sum(size) over (partition by source order by chunk) - size as before")
    cycle = slot_cycle(weights)
    placed = rows.selectExpr(
        "*", "sum(chars) over (partition by source, chunk order by place, doc_id, chars "
             "rows unbounded preceding) - chars as inside").join(before, ["source", "chunk"])
    known = cycle.select("source", "weight", "cycle").distinct()
    blocks = (placed.withColumn("start", F.col("before") + F.col("inside"))
              .withColumn("block", F.floor(F.col("start") / block_chars))
              .join(F.broadcast(known), "source", "left")
              .withColumn("nth", F.col("block") % F.col("weight")))
    return blocks.join(F.broadcast(cycle.select("source", "nth", F.col("slot").alias("in_cycle"))),
                       ["source", "nth"], "left").selectExpr(
        "doc_id", "source", "weight", "block", "(block * cycle) div weight as release",
        "((block + 1) * cycle + weight - 1) div weight as deadline",
        "(block div weight) * cycle + in_cycle as slot", "start", *(["row"] if carry else []))


def in_mixture_order(mixed: DataFrame) -> DataFrame:
    """Sorts the rows of :func:`mix_sources` into the order of the mixture."""
    return mixed.orderBy(F.asc_nulls_last("slot"), "source", "start", "doc_id")
