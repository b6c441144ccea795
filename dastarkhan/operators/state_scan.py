"""Replaying commands through a finite state machine, per key, at any key size.

Each command is described by two arrays indexed by the state it meets:
``next[s]`` (the state it leaves) and ``ok[s]`` (whether it is accepted there).
Composing these maps is associative, so the replay is a prefix scan:

1. cut each key's commands into *slices*: the commands of one key within one
   time step (one second by default), ordered inside by the command order;
2. per (key, slice), compose the slice's maps into one map (a ``collect_list``
   of one slice and an ``aggregate``, JVM-side);
3. per key, fold the slice maps from the key's initial state to get the state
   each slice starts in (one small array per active slice);
4. per (key, slice), walk the slice again from its start state to label every
   command with the state it met.

No step sorts or groups a whole key: a key holding a third of all commands is
spread over its slices, and only the per-slice maps (a few integers each) are
gathered per key.  ``running_last`` carries a "last value so far" over the
same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 1_000_000


def time_slice(ts: str, micros: int = SLICE_MICROS) -> Column:
    """Index of the time slice of ``micros`` microseconds holding timestamp column ``ts``."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(micros)).cast("long")


def scan_states(
    commands: DataFrame,
    key: str,
    order: Sequence[str],
    initial: str,
    next_states: str,
    accepts: str,
    n_states: int,
    slice_col: str = "_slice",
) -> DataFrame:
    """Label each command with ``state_before``, ``state_after`` and ``accepted``.

    ``order`` columns order the commands and identify each within its key;
    ``slice_col`` must be non-decreasing in that order within a key (a time
    slice).  ``initial`` is the key's starting state (same on all its rows);
    ``next_states``/``accepts`` are ``array<int>``/``array<boolean>`` of length
    ``n_states``.
    """
    pos = F.struct(*[F.col(c) for c in order]).alias("pos")
    identity = F.array(*[F.lit(s) for s in range(n_states)])

    def compose(acc: Column, x: Column) -> Column:
        # acc maps a slice-start state to the current state; apply x after it.
        return F.transform(acc, lambda s: F.element_at(x["t"], s + 1))

    per_slice = commands.groupBy(key, slice_col).agg(
        F.sort_array(F.collect_list(F.struct(pos, F.col(next_states).alias("t")))).alias("_cmds"),
        F.first(initial).alias("_init"),
    )
    maps = per_slice.select(key, slice_col, "_init", F.aggregate("_cmds", identity, compose).alias("_map"))

    def walk(acc: Column, x: Column) -> Column:
        # acc holds the states met so far; the last one is current.
        return F.concat(acc, F.array(F.element_at(x["m"], F.element_at(acc, -1) + 1)))

    starts = (
        maps.groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col(slice_col).alias("c"), F.col("_map").alias("m")))).alias("_maps"),
            F.first("_init").alias("_init"),
        )
        .select(key, "_maps", F.aggregate("_maps", F.array(F.col("_init")), walk).alias("_starts"))
        .select(
            key,
            F.explode(
                F.transform("_maps", lambda m, i: F.struct(m["c"].alias("c"), F.element_at("_starts", i + 1).alias("s")))
            ).alias("_z"),
        )
        .select(key, F.col("_z.c").alias(slice_col), F.col("_z.s").alias("_start"))
    )

    def trail(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(x["t"], F.element_at(acc, -1) + 1)))

    walked = per_slice.join(starts, [key, slice_col], "inner").select(
        key, "_cmds", F.aggregate("_cmds", F.array(F.col("_start")), trail).alias("_trail")
    )
    states = walked.select(
        key,
        F.explode(
            F.transform("_cmds", lambda x, i: F.struct(x["pos"].alias("pos"), F.element_at("_trail", i + 1).alias("before")))
        ).alias("_z"),
    ).select(key, *[F.col(f"_z.pos.{c}").alias(c) for c in order], F.col("_z.before").alias("state_before"))

    out = commands.join(states, [key, *order], "inner")
    out = out.withColumn("accepted", F.coalesce(F.element_at(F.col(accepts), F.col("state_before") + 1), F.lit(False)))
    return out.withColumn("state_after", F.element_at(F.col(next_states), F.col("state_before") + 1))


def running_last(
    df: DataFrame, key: str, order: Sequence[str], values: dict[str, Column], slice_col: str = "_slice"
) -> DataFrame:
    """Add, for each ``name: value``, the last non-NULL value of the key up to and including each row.

    Computed per slice (one window over one key's slice) plus a carry-in from
    earlier slices (one window over one row per slice), for all values at
    once, so no window spans a whole key's rows.
    """
    order_cols = [F.col(c) for c in order]
    names = list(values)
    df = df.withColumns({f"_v_{n}": v for n, v in values.items()})
    within = Window.partitionBy(key, slice_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({f"_in_{n}": F.last(f"_v_{n}", ignorenulls=True).over(within) for n in names})
    slice_last = df.groupBy(key, slice_col).agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.struct(*order_cols))).alias(f"_sl_{n}") for n in names]
    )
    before = Window.partitionBy(key).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_last.select(
        key, slice_col, *[F.last(f"_sl_{n}", ignorenulls=True).over(before).alias(f"_carry_{n}") for n in names]
    )
    df = df.join(carry, [key, slice_col], "left")
    df = df.withColumns({n: F.coalesce(F.col(f"_in_{n}"), F.col(f"_carry_{n}")) for n in names})
    return df.drop(*[f"_{p}_{n}" for n in names for p in ("v", "in", "carry")])
