"""Jobs that start soon after another job ends, and failures passed on that way.

Time is cut into slices as long as the time in which a run may follow. What a
run follows then ended in its own slice or in the one before, so each job is
summed up in one row per slice, however many runs it has. Blocks of jobs that start meet
blocks of jobs that ended; each meeting counts its pairs and passes on only those
that follow often enough, so the many that meet by chance are never shuffled.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.time import between, instant
from runledger.operators.metrics import is_failure
from runledger.session import reliable_checkpoint


#: Rows of a block on either side, and runs of one job that are counted in one place.
_BLOCK, _WHOLE = 1_000_000, 100_000
_LEAST_BLOCKS = 16
#: Starts that are looked up together.
_TOGETHER = 500
_NEVER = 1 << 62


def _slice(at: str | Column, width: int) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / F.lit(width))


def job_followers(runs: DataFrame, start="2024-02-15", end="2024-03-10", minutes: int = 10, min_follows: int = 5, min_lift: float = 3) -> DataFrame:
    """Pairs of jobs of which one starts within ``minutes`` after a run of the
    other ended, at least ``min_lift`` times as often as by chance.

    ``follows`` counts the follower's runs that do so, each once. Runs that
    started from ``start`` up to ``end`` are used.
    """
    width = minutes * 60_000_000
    span = int((instant(end) - instant(start)).total_seconds() * 1_000_000)
    # lift >= min_lift in whole numbers: follows * per >= least * ends * starts
    bound = Fraction(str(min_lift)) * width / span
    least, per = F.lit(Decimal(bound.numerator)), F.lit(Decimal(bound.denominator))

    used = runs.where(between(F.col("started_on"), start, end)).select(
        "job_name", F.unix_micros("started_on").alias("started"), F.unix_micros("completed_on").alias("completed")
    )
    jobs = used.groupBy("job_name").agg(F.count("*").alias("starts"), F.count("completed").alias("ends"))
    jobs = reliable_checkpoint(jobs.withColumn("job", F.monotonically_increasing_id()))
    # No follower follows more often than it starts, so jobs that end all the time can't reach the lift.
    leaders = jobs.where((F.col("ends") > 0) & (least * F.col("ends") <= per)).select("job_name", "job", "ends")
    followers = jobs.where(F.col("starts") >= min_follows).select(F.col("job_name").alias("follower"), F.col("job").alias("by"), "starts")

    ended = used.where("completed IS NOT NULL").groupBy("job_name", _slice("completed", width).alias("slice")).agg(
        F.min("completed").alias("first"), F.max("completed").alias("last")
    ).join(leaders, "job_name")
    here = ended.select("job", "ends", "slice", "first", F.lit(-_NEVER).alias("before"))
    after = ended.select("job", "ends", F.col("slice") + 1, F.lit(_NEVER), "last")
    near = here.union(after).groupBy("job", "ends", "slice").agg(F.min("first").alias("first"), F.max("before").alias("before"))
    begun = used.select(F.col("job_name").alias("follower"), "started").join(followers, "follower").select("by", "starts", "started")
    counted = _count_follows(begun, near, jobs, width, min_follows, float(bound))
    pairs = counted.groupBy("job", "by").agg(F.sum("follows").alias("follows")).where((F.col("follows") >= min_follows) & (F.col("job") != F.col("by")))
    by_chance = F.col("ends").cast("double") * F.col("starts") * F.lit(width / span)
    return (
        pairs.join(leaders, "job")
        .join(followers, "by")
        .where(F.col("follows") * per >= least * (F.col("ends") * F.col("starts")))
        .select("job_name", "follower", "follows", "ends", "starts", (F.col("follows") / by_chance).alias("lift"))
    )


def _count_follows(begun: DataFrame, near: DataFrame, jobs: DataFrame, width: int, min_follows: int, bound: float) -> DataFrame:
    """(job, by, follows): how many of the starts ``begun`` (by, starts, started)
    follow each job of ``near`` (job, ends, slice, first, before).

    Pairs that can't reach ``min_follows``, or ``bound`` times ends times starts,
    are left out. Jobs with very many starts are counted in parts.
    """
    rows = jobs.agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).first()
    across, down = (max(_LEAST_BLOCKS, 1 + (rows["starts"] or 0) // _BLOCK), 1 + 2 * (rows["ends"] or 0) // _BLOCK)
    part = F.pmod(F.xxhash64("started"), F.ceil(F.col("starts") / _WHOLE))
    left = begun.withColumn("across", F.pmod(F.xxhash64("by", part), F.lit(across))).withColumn(
        "down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)).cast("array<bigint>"))
    )
    right = near.withColumn("down", F.pmod(F.xxhash64("job"), F.lit(down))).withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<bigint>"))
    )

    def count(begun: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("slice")
        slices, first, before = (near[c].to_numpy() for c in ("slice", "first", "before"))
        jobs, at, job = np.unique(near["job"].to_numpy(), return_index=True, return_inverse=True)
        chance = bound * near["ends"].to_numpy()[at]
        begun = begun.sort_by("by")
        started, starts = begun["started"].to_numpy(), begun["starts"].to_numpy()
        low, high = (np.searchsorted(slices, started // width, side) for side in ("left", "right"))
        names, begins = np.unique(begun["by"].to_numpy(), return_index=True)
        found = [(np.zeros(0, np.int64),) * 3]
        for name, begin, end in zip(names, begins, [*begins[1:], len(started)]):
            follows = np.zeros(len(jobs), np.int64)
            for i in range(begin, end, _TOGETHER):
                some = slice(i, min(i + _TOGETHER, end))
                size = high[some] - low[some]
                row = np.arange(size.sum()) + np.repeat(low[some] - np.cumsum(size) + size, size)
                time = np.repeat(started[some], size)
                follows += np.bincount(job[row[(first[row] <= time) | (before[row] >= time - width)]], minlength=len(jobs))
            # The exact bound is checked on the few pairs that are left.
            enough = follows >= (np.maximum(min_follows, chance * starts[begin] * (1 - 1e-9)) if starts[begin] <= _WHOLE else 1)
            which = np.flatnonzero(enough & (follows > 0))
            found.append((jobs[which], np.full(len(which), name), follows[which]))
        return pa.table(dict(zip(("job", "by", "follows"), map(np.concatenate, zip(*found)))))

    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(count, "job long, by long, follows long")


def failure_causes(failed: DataFrame, followers: DataFrame, minutes: int = 10) -> DataFrame:
    """(run, cause): for each of the ``failed`` runs the last one to end, at most
    ``minutes`` before it started, among those of jobs that its job follows.

    Both are structs of job_run_id and job_name. Runs without a cause are left out.
    """
    width = minutes * 60_000_000
    across, down = _LEAST_BLOCKS, 1 + followers.count() // (_LEAST_BLOCKS * _BLOCK)
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    runs = failed.select(
        "job_run_id", "job_name", F.unix_micros("started_on").alias("started"), F.unix_micros("completed_on").alias("completed")
    )
    effects = runs.withColumn("row", F.monotonically_increasing_id()).withColumn("across", dealt("job_name", across))
    causes = runs.where("completed IS NOT NULL").withColumn("row", F.lit(None).cast("long")).withColumn("across", every(across))
    met = effects.withColumn("down", every(down)).unionByName(causes.withColumn("down", dealt("job_name", down)))
    pairs = followers.select("job_name", "follower", dealt("follower", across).alias("across"), dealt("job_name", down).alias("down"))

    def last_causes(runs: pa.Table, pairs: pa.Table) -> pa.Table:
        effects = runs.filter(pc.is_valid(runs["row"])).sort_by("job_name")
        causes = runs.filter(pc.is_null(runs["row"])).sort_by([("completed", "ascending"), ("job_run_id", "ascending")])
        leaders, names = pc.unique(causes["job_name"]), pc.unique(effects["job_name"])
        pairs = pa.table({"job": pc.index_in(pairs["job_name"], leaders), "by": pc.index_in(pairs["follower"], names)}).drop_null().sort_by("by")
        leader, ends = pairs["job"].to_numpy(), np.searchsorted(pairs["by"].to_numpy(), np.arange(len(names) + 1))
        job = pc.index_in(causes["job_name"], leaders).to_numpy()
        begun, completed, started = causes["started"].to_numpy(), causes["completed"].to_numpy(), effects["started"].to_numpy()
        low, high = np.searchsorted(completed, started - width, "left"), np.searchsorted(completed, started, "right")
        effect, cause, of, led = [], [], None, np.zeros(len(leaders), bool)
        for i, by in enumerate(pc.index_in(effects["job_name"], names).to_pylist()):
            if by != of:
                of, led = by, np.zeros(len(leaders), bool)
                led[leader[ends[by] : ends[by + 1]]] = True
            near = slice(low[i], high[i])
            # A cause started earlier, also where a run ended the moment it began.
            fitting = np.flatnonzero(led[job[near]] & (begun[near] < started[i]))
            if len(fitting):
                effect.append(i)
                cause.append(low[i] + fitting[-1])
        effects, causes = effects.take(pa.array(effect, pa.int64())), causes.take(pa.array(cause, pa.int64()))
        found = [effects[c] for c in ("row", "job_run_id", "job_name")] + [causes[c] for c in ("completed", "job_run_id", "job_name")]
        return pa.table(found, names=["row", "run_id", "run_job", "completed", "cause_id", "cause_job"])

    schema = "row long, run_id string, run_job string, completed long, cause_id string, cause_job string"
    found = met.groupBy("across", "down").cogroup(pairs.groupBy("across", "down")).applyInArrow(last_causes, schema)
    last = found.groupBy("row", "run_id", "run_job").agg(F.max(F.struct("completed", "cause_id", "cause_job")).alias("last"))
    return last.select(
        F.struct(F.col("run_id").alias("job_run_id"), F.col("run_job").alias("job_name")).alias("run"),
        F.struct(F.col("last.cause_id").alias("job_run_id"), F.col("last.cause_job").alias("job_name")).alias("cause"),
    )


def failure_cascades(runs: DataFrame, start="2024-02-15", end="2024-03-10", minutes: int = 10, min_follows: int = 5, min_lift: float = 3) -> DataFrame:
    """Failed runs that another failure may have caused, with the first failure
    of their cascade and the number of steps back to it.

    Causes come from jobs that the run's job follows; see :func:`job_followers`.
    Each turn doubles the steps that are known, so long cascades take few turns.
    """
    followers = reliable_checkpoint(job_followers(runs, start, end, minutes, min_follows, min_lift))
    failed = runs.where(between(F.col("started_on"), start, end) & is_failure())
    causes = reliable_checkpoint(failure_causes(failed, followers, minutes))
    steps = causes.select("run", "cause", F.col("cause").alias("root"), F.lit(1).cast("long").alias("depth"))
    while True:
        further = steps.select(F.col("run").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = reliable_checkpoint(steps.join(further, "root", "left"))
        if joined.where("next IS NOT NULL").isEmpty():
            break
        steps = joined.select("run", "cause", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return joined.select(
        "run.job_run_id",
        "run.job_name",
        F.col("cause.job_run_id").alias("cause_run_id"),
        F.col("root.job_run_id").alias("root_run_id"),
        F.col("root.job_name").alias("root_job_name"),
        "depth",
    )
