"""An order of documents in which each source keeps to its target weight throughout."""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm import tables
from valuelens.operators.lookup import join_lookup

#: Bytes of text in a block, on average. A source's texts are dealt to blocks by hash.
BLOCK_BYTES = 1 << 18
#: Slots in a period of the schedule. Large sources have a whole number of them.
PERIOD = 10_000
#: Sources of this share or more are large: 1 / LARGE of them at most.
LARGE = 0.01
#: Turns of the small sources' queue, or small sources, that one task puts in order.
SPAN = 4096
#: Multiples of this number, without their whole part, spread evenly over 0 to 1.
GOLDEN = 0.6180339887498949
#: Without given weights a source weighs its size to this power, which lifts small ones.
SMOOTHING = 0.5


def slots_of_weights(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots of a period for each source, by largest remainder.

    Only sources that would get no slot are lifted to one. With many sources the
    period grows, so that the others keep their weights.
    """
    period = max(period, 10 * len(weights))
    lifted, rest = set(), dict(weights)
    while True:
        total, spare = sum(rest.values()), period - len(lifted)
        low = {k for k, w in rest.items() if spare * w < total} if total else set(rest)
        if not low or low == set(rest):
            break
        lifted |= low
        rest = {k: w for k, w in rest.items() if k not in low}
    exact = {k: spare * w / total if total else spare / len(rest) for k, w in rest.items()}
    slots = dict.fromkeys(lifted, 1) | {k: math.floor(x) for k, x in exact.items()}
    left = period - sum(slots.values())
    for k in sorted(exact, key=lambda k: (math.floor(exact[k]) - exact[k], k))[:left]:
        slots[k] += 1
    return slots


def schedule(slots: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) for one period.

    Block j of a source with weight w is released at slot floor(j / w) and due
    at ceil((j + 1) / w). Each slot takes the released block that is due first.
    The weights add up to one, so all blocks meet their deadlines, and at any
    slot a source is less than one block from its weight. The order repeats
    after a period.
    """
    period = sum(slots.values())
    starts = [[] for _ in range(period)]
    for source, n in slots.items():
        for j in range(n):
            weight = Fraction(n, period)
            starts[math.floor(j / weight)].append((math.ceil((j + 1) / weight), source, j))
    ready, out = [], []
    for slot, released in enumerate(starts):
        for block in released:
            heapq.heappush(ready, block)
        due, source, j = heapq.heappop(ready)
        assert slot < due
        out.append((source, j, slot))
    return out


def _name(source: Column) -> Column:
    """Null sources are one source of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _shares(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Add to `sizes` (lane, bytes), with a row for each source, its share of the mix."""
    if weights is None:
        weight = F.pow(F.col("bytes"), F.lit(SMOOTHING))
    else:
        top = max(weights.values(), default=0) or 1
        given = sizes.sparkSession.range(1).select(F.explode(F.from_json(
            F.lit(json.dumps({f"={k}": w / top for k, w in weights.items()})),
            "map<string, double>")).alias("lane", "weight"))
        sizes = sizes.join(F.broadcast(given), "lane", "left")
        weight = F.coalesce("weight", F.lit(0.0))
    # Decimals, as a sum of doubles would depend on the order of the rows.
    weighed = sizes.withColumn("weight", weight.cast("decimal(38, 12)"))
    total, without = weighed.agg(F.sum("weight"), F.count_if(F.col("weight") == 0)).first()
    total, least = (float(total), 1 / PERIOD) if total else (1.0, 1.0)
    some = least if without else 0.0
    share = F.when(F.col("weight") == 0, F.lit(some / max(1, without))).otherwise(
        F.col("weight").cast("double") / F.lit(total) * F.lit(1 - some))
    return weighed.select("lane", "bytes", share.alias("share"))


def queued(blocks: DataFrame) -> DataFrame:
    """Add to `blocks` (own, block, time) a turn for each: the first free one from its time on.

    Blocks come in the order of their times. In a queue with one turn for each, the
    k-th block waits for the greatest floor(time) - k so far. Each task works that out
    for a span of turns, and the spans are then shifted by what those before leave over.
    """
    order = Window.partitionBy("span").orderBy("time", "own", "block")
    numbered = (blocks.withColumn("span", F.floor(F.col("time") / SPAN))
                .withColumn("k", F.row_number().over(order) - 1)
                .withColumn("wait", F.max(F.floor("time") - F.col("k")).over(
                    order.rowsBetween(Window.unboundedPreceding, 0))))
    ahead = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (numbered.groupBy("span").agg(F.count("*").alias("n"), F.max("wait").alias("peak"))
             .withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
             .withColumn("left", F.col("before") + F.max(F.col("peak") - F.col("before")).over(ahead))
             .select("span", "left"))
    return numbered.join(spans, "span").select(
        "own", "block", (F.col("k") + F.greatest("wait", "left")).alias("turn"))


def place(rows: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add block and slot to rows with doc_id, source and text.

    The slots' order is the mix. No two blocks share a slot. A source that runs out
    leaves its slots empty, and the others keep their proportions to each other;
    nothing is repeated or dropped. Sources that `weights` lacks share one slot of a
    period. Null and empty texts count one byte. Rows with the same id share a block.

    Large sources are scheduled one by one. All others, however many, share the
    slots that are left, as a queue: each block is released at the time that its
    source's exact weight gives it, and takes the next free slot. So large sources stay
    less than one block from their weight, and small ones at most a short wait more.
    """
    name, size = tables.free_name(rows, "mix_source"), F.greatest(
        F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("long")
    named = rows.withColumn(name, _name(F.col("source")))
    sizes = named.groupBy(F.col(name).alias("lane")).agg(F.sum(size).alias("bytes"))
    sources = _shares(sizes.checkpoint(), weights).checkpoint()
    large = dict(sources.filter(F.col("share") >= LARGE).select("lane", "share").collect())
    small, many = sources.filter(F.col("share") < LARGE).agg(
        F.sum(F.col("share").cast("decimal(38, 18)")), F.count("*")).first()
    # The small sources' common lane has no name, which no source can have.
    slots = slots_of_weights(large | ({} if small is None else {"": float(small)}))
    period, turns = sum(slots.values()), {k: [] for k in slots}
    for source, _, at in schedule(slots):
        turns[source].append(at)
    plan = rows.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(turns)), "map<string, array<int>>")).alias("lane", "slots"))
    lanes = sources.withColumn("own", F.col("lane")).withColumn(
        "lane", F.when(F.col("share") >= LARGE, F.col("lane")).otherwise("")).withColumn(
        "blocks", F.ceil(F.col("bytes") / BLOCK_BYTES)).join(
        F.broadcast(plan.select("lane", F.size("slots").alias("turns"))), "lane")
    known = lanes.select(F.col("own").alias(name), F.struct("lane", "turns", "blocks").alias("__mix"))
    placed = join_lookup(named, known, name).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("__mix.blocks")))
    turn = F.col("block")
    if small is not None:
        # Sources of like weight start evenly spread, or their blocks would meet and wait.
        alike = Window.partitionBy(F.pmod(F.xxhash64("own"), F.lit(many // SPAN + 1))).orderBy("share", "own")
        queue = queued(lanes.filter("lane = ''").withColumn(
            "start", F.row_number().over(alike) * GOLDEN % 1).select(
            "own", "share", "turns", "start",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
            .select("own", "block", ((F.col("block") + F.col("start")) / F.col("share")
                                     * F.col("turns") / period).alias("time"))).checkpoint()
        placed = join_lookup(placed, queue.select(
            F.col("own").alias(name), "block", F.col("turn").alias("__queued")), [name, "block"], "left")
        turn = F.coalesce("__queued", "block")
    timed = (placed.withColumn("__turn", turn).withColumn("__lane", F.col("__mix.lane"))
             .withColumn("__of", F.pmod("__turn", "__mix.turns").cast("int"))
             .join(F.broadcast(plan.select(F.col("lane").alias("__lane"),
                                           F.posexplode("slots").alias("__of", "__at"))),
                   ["__lane", "__of"]))
    slot = F.floor(F.col("__turn") / F.col("__mix.turns")) * F.lit(period) + F.col("__at")
    return timed.select(*rows.columns, "block", slot.cast("long").alias("slot"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Block and slot in the mix for each document: doc_id, source, block, slot."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "source", "text")
    return place(docs).drop("text")


def slotted(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(slot, doc_id, row) for each row of `docs`: the order of the mix is by slot and doc_id."""
    own = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    return place(own, weights).select("slot", "doc_id", "row")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None,
          slot: str | None = None) -> DataFrame:
    """All rows of `docs`, sorted into the order of the mix, with their slot in a column `slot` if named."""
    kept = [] if slot is None else [F.col("slot").alias(slot)]
    return slotted(docs, weights).orderBy("slot", "doc_id").select("row.*", *kept)
