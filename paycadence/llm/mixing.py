"""Mixing overlapping sources to target weights with as little repetition as the targets allow."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycadence.llm.common import keep

WORD = "[^\\x20\\x09-\\x0D]+"
BUCKETS = 4096
REFINEMENTS = 4


def source_quotas(sets: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """source, source_size and target of each source; sets has _sources (array) and size, one row for each array.

    Targets share the size of all sets by the weights, repeated over the sources by code point with null last. No target
    passes most times its source's size; what is over goes to the others by weight again.
    """
    sizes = sets.select(F.explode("_sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("source_size"))
    # Rows are numbered within each sorted range; the ranges' lengths say where each begins
    ranges = keep(sizes.orderBy(F.col("source").isNull(), "source").withColumn("_at", F.monotonically_increasing_id()), "mix-sources")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(2**33 - 1))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = (F.col("_start") + F.col("_at")) % len(weights)
    # One row for each range of the sort
    weighed = ranges.join(F.broadcast(starts), "_range").withColumn("_weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place.cast("int")))
    weighed = keep(weighed.select("source", "source_size", "_weight", (F.lit(most) * F.col("source_size")).alias("_most")), "mix-sources")
    total = sets.where(F.size("_sources") > 0).agg(F.sum("size")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        over = F.col("_weight") * unit > F.col("_most")
        found = weighed.agg(F.count_if(over), F.sum(F.when(over, F.col("_most"))), F.sum(F.when(~over, F.col("_weight")))).first()
        if found[0] == full or found[2] is None:
            break
        full, unit = found[0], (total - (found[1] or 0)) / found[2]
    return weighed.select("source", "source_size", F.least(F.col("_weight") * unit, F.col("_most").cast("double")).alias("target"))


def route(patterns: dict[tuple, int], target: dict[str | None, int], most: int) -> dict[tuple, int]:
    """Words to take from each membership pattern: a min-cost flow from patterns through sources to targets.

    The k-th copy of a pattern's words costs k - 1. Only the first edge of a path has a cost, so shortest
    paths come in the order of copies: the flow is made largest with one copy, then two, up to most copies.
    """
    taken = dict.fromkeys(patterns, 0)
    flow: dict[tuple, int] = {}
    room = dict(target)
    members: dict[str | None, list[tuple]] = {}
    for p in patterns:
        for s in p:
            members.setdefault(s, []).append(p)
    for copies in range(1, most + 1):
        for start in patterns:
            while taken[start] < copies * patterns[start]:
                came: dict[tuple, tuple | None] = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "s" and room[node] > 0:
                        end = at
                        break
                    nexts = [("s", s) for s in node] if kind == "p" else [("p", p) for p in members[node] if flow.get((p, node), 0) > 0]
                    for n in nexts:
                        if n not in came:
                            came[n] = at
                            queue.append(n)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:]))
                back = [flow[(b[1], a[1])] for a, b in steps if a[0] == "s"]
                amount = min(room[end[1]], copies * patterns[start] - taken[start], *back)
                for a, b in steps:
                    edge = (a[1], b[1]) if a[0] == "p" else (b[1], a[1])
                    flow[edge] = flow.get(edge, 0) + (amount if a[0] == "p" else -amount)
                taken[start] += amount
                room[end[1]] -= amount
    return taken


def copies_of_sets(sets: DataFrame, quotas: DataFrame, most: int, max_overlaps: int) -> DataFrame:
    """_set, _copies (of each of its documents) and _room (words to take once more) for each set of sources.

    The documents of a source that shares none with another simply fill its target. Only sets that overlap are routed.
    """
    overlaps = sets.where(F.size("_sources") > 1).limit(max_overlaps + 1).collect()
    if len(overlaps) > max_overlaps:
        raise ValueError(f"documents have more than {max_overlaps} distinct sets of two or more sources")
    routed = [([], 0, 0)]
    alone = quotas
    if overlaps:
        names = sets.sparkSession.createDataFrame([(s,) for s in {s for r in overlaps for s in r._sources}], "_name string")
        # The sources of max_overlaps sets at most
        shared = F.broadcast(names)
        singles = sets.where(F.size("_sources") == 1).join(shared, F.get("_sources", F.lit(0)).eqNullSafe(F.col("_name")), "left_semi").collect()
        patterns = {tuple(r._sources): r["size"] for r in overlaps + singles}
        wanted = {r.source: round(r.target) for r in quotas.join(shared, F.col("source").eqNullSafe(F.col("_name")), "left_semi").collect()}
        taken = route(patterns, wanted, most)
        routed += [(list(p), n, taken[p]) for p, n in patterns.items()]
        alone = quotas.join(shared, F.col("source").eqNullSafe(F.col("_name")), "left_anti")
    own = alone.select(F.array("source").alias("_set"), F.col("source_size").alias("size"), F.rint("target").cast("long").alias("taken"))
    plan = own.unionAll(sets.sparkSession.createDataFrame(routed, "_set array<string>, size long, taken long"))
    return plan.select("_set", F.expr("coalesce(taken div nullif(size, 0), 0)").alias("_copies"), F.expr("coalesce(taken % nullif(size, 0), 0)").alias("_room"))


def mix_sources(docs: DataFrame, sources: Column, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0, max_overlaps: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """docs with size, copies and taken (words, repeats counted); and source, source_size and target of each source.

    sources is the array of sources a document belongs to; a null in it is a source of its own. There may be any number
    of sources. Documents of several sources are summed up by that array, and the driver routes those sums: more than
    max_overlaps distinct arrays of two or more sources raise an error. Every document of an array is taken equally
    often, but for a seeded part that is taken once more; later passes fill what long documents left open. Null and
    blank texts have size 0 and are never taken. Columns of docs named size, copies or taken are replaced. Reruns give
    the same rows.
    """
    members = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>"))
    sized = docs.withColumn("_sources", members).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    rows = keep(sized.drop("text").withColumn("_order", F.xxhash64("doc_id", F.lit(seed))).withColumn("_more", F.lit(False)), "mix")
    sets = keep(rows.groupBy("_sources").agg(F.sum("size").alias("size")), "mix-sets")
    quotas = source_quotas(sets, weights, most)
    # Stored, so that Spark knows its size and broadcasts it only if it is small
    plan = keep(copies_of_sets(sets, quotas, most, max_overlaps), "mix-plan")
    rows = rows.join(plan, F.col("_sources") == F.col("_set")).drop("_set")
    bucket = F.shiftrightunsigned("_order", 52).cast("int")
    rows = rows.withColumn("_bucket", bucket)
    for _ in range(REFINEMENTS):
        rows = _fill(rows)
    copies = F.col("_copies") + F.col("_more").cast("long")
    names = [c for c in docs.columns if c not in ("text", "size", "copies", "taken")]
    return rows.select(*names, "size", copies.alias("copies"), (copies * F.col("size")).alias("taken")), quotas


def _fill(rows: DataFrame) -> DataFrame:
    """Take more documents in seeded order, as far as they fit into the room their sources have left.

    Sums of hash buckets say where a bucket begins in that order, so only the rows of one bucket are sorted.
    """
    rows = keep(rows, "mix")
    used = F.when(F.col("_more"), F.col("size")).otherwise(0)
    left = keep(rows.groupBy(F.col("_sources").alias("_set")).agg((F.first("_room") - F.sum(used)).alias("_left")), "mix-left")
    rows = rows.join(left, F.col("_sources") == F.col("_set")).drop("_set")
    fits = ~F.col("_more") & (F.col("size") > 0) & (F.col("size") <= F.col("_left"))
    rows = rows.withColumn("_fits", F.when(fits, F.col("size")).otherwise(0))
    sums = rows.groupBy("_sources", "_bucket").agg(F.sum("_fits").alias("_sum"))
    order = Window.partitionBy("_sources").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("_sources").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_sources", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_upto", F.sum("_fits").over(within)).join(starts, (F.col("_sources") == F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    more = F.col("_more") | (F.col("_fits") > 0) & (F.col("_start") + F.col("_upto") <= F.col("_left"))
    return joined.withColumn("_more", more).drop("_left", "_fits", "_upto", "_start", "_s", "_b")
