"""Batch alert de-duplication with a rule that does not depend on batching.

For each key (sensor_id, AQI), ordered by (ts, id): emit the first breach,
then each later breach whose ts is at least ``window`` after the last
*emitted* one. Suppressed breaches never restart the clock.

The rule is sequential per key, so it is split into independent pieces:
time is cut into buckets one window long; at most one breach per key is
emitted in any bucket. A bucket whose first breach is at least a window after
the previous bucket's last breach (or that follows an empty bucket) emits
that first breach whatever came before, so it starts a new *segment*.
Segments are found from per-bucket summaries (a partial aggregate plus a
small window over buckets). The rows are then hash-partitioned by (key,
segment), sorted, and streamed through a pandas pass in Arrow batches that
carries only the last emitted time between rows, so a hot sensor is spread
over as many tasks as it has segments and no group is held in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.session import materialize

KEY = ("sensor_id", "value")


def _greedy(window_micros: int):
    """Streaming greedy pass over rows sorted by (key, segment, ts, id).

    At most one breach per key is emitted in a window-long bucket, so each
    run of rows of one (key, segment, bucket) needs a single binary search
    for the first time at least a window after the last emission. Only that
    last emission time and its group are carried between Arrow batches, so a
    group of any size streams through in bounded memory.
    """
    def run(batches):
        current = None
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            group = pdf["_g0"].astype(str) + "\x00" + pdf["_g1"].astype(str) + "\x00" + pdf["_seg"].astype(str)
            codes = group.factorize(sort=False)[0]
            bucket = pdf["_b"].to_numpy(dtype=np.int64)
            times = pdf["_t"].to_numpy(dtype=np.int64)
            labels = group.to_numpy()
            n = len(times)
            cut = np.flatnonzero((codes[1:] != codes[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            starts = np.concatenate(([0], cut))
            ends = np.concatenate((cut, [n]))
            keep = np.zeros(n, dtype=bool)
            for lo, hi in zip(starts, ends):
                if labels[lo] != current:
                    current, last = labels[lo], None
                if last is None:
                    idx = lo
                else:
                    idx = lo + int(np.searchsorted(times[lo:hi], last + window_micros, side="left"))
                if idx < hi:
                    keep[idx] = True
                    last = int(times[idx])
            yield pdf.loc[keep].drop(columns=["_t", "_b", "_seg", "_g0", "_g1"])
    return run


GROUP = ("_g0", "_g1", "_seg")


def _next_nodes(rows: DataFrame, w: int) -> DataFrame:
    """Each node's successor one bucket later, for the path of emitted breaches.

    Nodes are breaches (``_r`` false, ``_n`` = id) and per-bucket "no alert"
    nodes (``_r`` true, ``_n`` = bucket). A breach's successor is the first
    breach of the next bucket at least a window later, else that bucket's
    "no alert" node; a "no alert" node's successor is the next bucket's first
    breach. The last bucket of a segment has no successor. The as-of search is
    a running window per (segment, bucket) in descending time order, so each
    window partition holds two buckets of one key.
    """
    cand = rows.select(*GROUP, "_b", "_end", "_t", "id")
    probes = cand.select(*GROUP, (F.col("_b") + 1).alias("_tb"), (F.col("_t") + F.lit(w)).alias("_v"),
                         F.lit(0).alias("_role"), F.col("id").alias("_src"),
                         F.lit(None).cast("bigint").alias("_tgt"), "_b", "_end")
    targets = cand.select(*GROUP, F.col("_b").alias("_tb"), F.col("_t").alias("_v"), F.lit(1).alias("_role"),
                          F.lit(None).cast("bigint").alias("_src"), F.col("id").alias("_tgt"), "_b", "_end")
    order = Window.partitionBy(*GROUP, "_tb").orderBy(
        F.col("_v").desc(), F.col("_role").desc(), F.col("_tgt").desc_nulls_last())
    found = F.last("_tgt", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    breach_next = (probes.unionByName(targets).withColumn("_found", found).filter(F.col("_role") == 0)
                   .select(*GROUP, F.lit(False).alias("_r"), F.col("_src").alias("_n"),
                           F.when(F.col("_b") >= F.col("_end"), F.lit(None).cast("boolean"))
                           .otherwise(F.col("_found").isNull()).alias("_nr"),
                           F.when(F.col("_b") >= F.col("_end"), F.lit(None).cast("bigint"))
                           .when(F.col("_found").isNull(), F.col("_b") + 1)
                           .otherwise(F.col("_found")).alias("_nn")))
    firsts = (cand.groupBy(*GROUP, "_b", "_end")
              .agg(F.min(F.struct("_t", "id")).alias("_f")).select(*GROUP, "_b", "_end", F.col("_f.id").alias("_fid")))
    following = firsts.select(*[F.col(g).alias(f"_f{g}") for g in GROUP],
                              (F.col("_b") - 1).alias("_pb"), F.col("_fid").alias("_next_first"))
    on_next = [firsts[g] == following[f"_f{g}"] for g in GROUP] + [firsts["_b"] == following["_pb"]]
    reset_next = (firsts.join(following, on_next, "left")
                  .select(*GROUP, F.lit(True).alias("_r"), F.col("_b").cast("bigint").alias("_n"),
                          F.when(F.col("_next_first").isNull(), F.lit(None).cast("boolean"))
                          .otherwise(F.lit(False)).alias("_nr"),
                          F.col("_next_first").alias("_nn")))
    return breach_next.unionByName(reset_next), firsts


def _emitted_on_long_segments(rows: DataFrame, w: int, longest: int) -> DataFrame:
    """Ids emitted in long segments, by binary lifting over the successor pointers.

    The node emitted in bucket b is the successor taken (b - start) times from
    the segment's first breach. Jump tables for 1, 2, 4, ... steps are built
    by joining the pointer table with itself; each bucket's distance is
    applied bit by bit. Every join is on unique node keys, so no key skew
    reaches a task, and each round is written to the checkpoint folder to
    keep lineage short.
    """
    nodes, firsts = _next_nodes(rows, w)
    queries = (firsts.join(firsts.filter(F.col("_b") == F.col("_seg"))
                           .select(*GROUP, F.col("_fid").alias("_start_id")), list(GROUP))
               .select(*GROUP, (F.col("_b") - F.col("_seg")).alias("_d"),
                       F.lit(False).alias("_cr"), F.col("_start_id").alias("_cn")))
    jumps = materialize(nodes, "dedup-jumps")
    queries = materialize(queries, "dedup-path")
    steps = max(1, int(longest - 1).bit_length())
    for k in range(steps):
        j = jumps.select(*[F.col(g).alias(f"_j{g}") for g in GROUP], F.col("_r").alias("_jr"),
                         F.col("_n").alias("_jn"), F.col("_nr").alias("_tr"), F.col("_nn").alias("_tn"))
        on_node = ([queries[g] == j[f"_j{g}"] for g in GROUP]
                   + [queries["_cr"] == j["_jr"], queries["_cn"] == j["_jn"]])
        moved = queries.join(j, on_node, "left")
        take = F.shiftright(F.col("_d"), k).bitwiseAND(F.lit(1)) == 1
        queries = moved.select(*GROUP, "_d", F.when(take, F.col("_tr")).otherwise(F.col("_cr")).alias("_cr"),
                               F.when(take, F.col("_tn")).otherwise(F.col("_cn")).alias("_cn"))
        queries = materialize(queries, "dedup-path")
        if k + 1 < steps:
            a, b = jumps.alias("a"), jumps.alias("b")
            jumps = (a.join(b, [*[F.col(f"a.{g}") == F.col(f"b.{g}") for g in GROUP],
                                F.col("a._nr") == F.col("b._r"), F.col("a._nn") == F.col("b._n")], "left")
                     .select(*[F.col(f"a.{g}") for g in GROUP], F.col("a._r"), F.col("a._n"),
                             F.col("b._nr").alias("_nr"), F.col("b._nn").alias("_nn")))
            jumps = materialize(jumps, "dedup-jumps")
    return queries.filter(~F.col("_cr") & F.col("_cn").isNotNull()).select(F.col("_cn").alias("_emitted"))


def batch_alert_dedup(candidates: DataFrame, window_seconds: int = 3600,
                      partitions: int | None = None, long_segment: int = 256) -> DataFrame:
    """Suppress a key's repeats within ``window_seconds`` of its last emitted alert.

    ``candidates`` are breach rows (see ``scoring.breaches``) with unique
    ids; rows with a NULL ts are not candidates. A NULL sensor_id is one key.
    Segments of up to ``long_segment`` buckets stream through one task each;
    longer ones, which a sensor breaching without pause produces, are solved
    in parallel by binary lifting.
    """
    w = int(window_seconds) * 1_000_000
    spark = candidates.sparkSession
    cols = candidates.columns
    c = (candidates.filter(F.col("ts").isNotNull())
         .withColumn("_t", F.unix_micros("ts"))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(w))))
    buckets = (c.groupBy(*KEY, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    by_key = Window.partitionBy(*KEY).orderBy("_b")
    prev_b, prev_last = F.lag("_b").over(by_key), F.lag("_last").over(by_key)
    starts = (prev_b.isNull() | (prev_b < F.col("_b") - 1) | (F.col("_first") >= prev_last + F.lit(w)))
    by_segment = Window.partitionBy(*KEY, "_seg")
    segments = (buckets.withColumn("_start", F.when(starts, F.col("_b")))
                .withColumn("_seg", F.max("_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_end", F.max("_b").over(by_segment))
                .select(*[F.col(k).alias(f"_k_{k}") for k in KEY], F.col("_b").alias("_kb"), "_seg", "_end"))
    cond = [c[k].eqNullSafe(segments[f"_k_{k}"]) for k in KEY] + [c["_b"] == segments["_kb"]]
    tagged = (c.join(segments, cond, "inner")
              .select(*cols, "_t", "_b", "_seg", "_end",
                      # Group identity that is never NULL, for comparisons and joins.
                      F.coalesce(F.concat(F.lit("v"), F.col("sensor_id")), F.lit("n")).alias("_g0"),
                      F.col("value").cast("string").alias("_g1")))
    is_long = (F.col("_end") - F.col("_seg") + 1) > F.lit(long_segment)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = (tagged.filter(~is_long).drop("_end").repartition(n, *KEY, "_seg")
             .sortWithinPartitions("_g0", "_g1", "_seg", "_t", "id")
             .mapInPandas(_greedy(w), candidates.schema))
    # The longest segment is read from the per-bucket table, not from the candidates.
    longest = segments.agg(F.max(F.col("_end") - F.col("_seg") + 1)).first()[0]
    if longest is None or longest <= long_segment:
        return short
    long_rows = tagged.filter(is_long)
    emitted = _emitted_on_long_segments(long_rows, w, int(longest))
    chosen = long_rows.join(emitted, long_rows["id"] == emitted["_emitted"], "left_semi").select(*cols)
    return short.unionByName(chosen)
