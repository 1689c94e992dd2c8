"""Workload reports over cached-statement statistics.

``query_stats`` holds one row per server, sample and cached statement, with
counters cumulative while the plan stays cached.  A statement is
``(plan_handle, statement_start_offset, statement_end_offset)``; groups are
server samples.  Ranks always end in a unique tie-break, so every top list
is deterministic.  Batch text is joined only after a top-k cut, so wide text
never travels through the ranking shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import cut_statement, int_div
from fleetlens.operators.common import (SAMPLE_SCOPE, consecutive_changes, latest_per, rank_top, snapshot_pairs,
                                        top_with_ties)

STATEMENT = ["plan_handle", "statement_start_offset", "statement_end_offset"]
TIE_BREAK_COLUMNS = ("plan_handle", "statement_start_offset")
MB = 1048576.0


def _tie_break() -> list[Column]:
    return [F.col(c) for c in TIE_BREAK_COLUMNS]


def clean_stats(stats: DataFrame) -> DataFrame:
    """One row per server sample and statement."""
    return stats.dropDuplicates([*SAMPLE_SCOPE, *STATEMENT])


def batch_texts(texts: DataFrame) -> DataFrame:
    """One batch text per server and batch handle."""
    return texts.dropDuplicates(["server_id", "sql_handle"]).select("server_id", "sql_handle", "text")


def with_statement_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``statement_text`` cut from each row's batch; NULL when the batch text is missing."""
    joined = rows.join(batch_texts(texts), ["server_id", "sql_handle"], "left")
    return joined.withColumn("statement_text", cut_statement("text", "statement_start_offset",
                                                             "statement_end_offset")).drop("text")


def extract_statements(stats: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct cached statement cut out of its batch text by byte offsets."""
    keys = stats.select("server_id", "sql_handle", "statement_start_offset", "statement_end_offset").distinct()
    return with_statement_text(keys, texts).select("server_id", "sql_handle", "statement_start_offset",
                                                   "statement_end_offset", "statement_text")


def cpu_share(stats: DataFrame, min_pct: float = 1) -> DataFrame:
    """Per server sample, each database's share of worker time, kept when strictly above ``min_pct``."""
    per_db = clean_stats(stats).groupBy(*SAMPLE_SCOPE, "database_id").agg(
        F.sum("total_worker_time").cast("long").alias("cpu_time"))
    total = F.sum("cpu_time").over(Window.partitionBy(*SAMPLE_SCOPE))
    shared = per_db.withColumn("pct", F.try_divide(F.col("cpu_time") * 100.0, total))
    return shared.filter(F.col("pct") > min_pct)


def adhoc_share(stats: DataFrame) -> DataFrame:
    """Per server sample, the share of compiled ad hoc plans used once, by count and by bytes.

    Samples without such plans give zeros and NULL shares.
    """
    groups = stats.select(*SAMPLE_SCOPE).distinct()
    plans = (stats.filter((F.col("cacheobjtype") == "Compiled Plan") & (F.col("objtype") == "Adhoc"))
             .dropDuplicates([*SAMPLE_SCOPE, "plan_handle"]))
    single = F.col("usecounts") == 1
    agg = plans.groupBy(*SAMPLE_SCOPE).agg(
        F.count(F.lit(1)).alias("plans"), F.count_if(single).alias("single_plans"),
        F.sum("size_in_bytes").alias("_bytes"), F.sum(F.when(single, F.col("size_in_bytes"))).alias("_single_bytes"))
    out = groups.join(agg, list(SAMPLE_SCOPE), "left")
    return out.select(
        *SAMPLE_SCOPE, F.coalesce("plans", F.lit(0)).cast("long").alias("plans"),
        F.coalesce("single_plans", F.lit(0)).cast("long").alias("single_plans"),
        (F.coalesce("_bytes", F.lit(0)) / float(2 ** 30)).alias("total_gb"),
        F.try_divide(F.col("single_plans") * 100.0, F.col("plans")).alias("pct_count"),
        F.try_divide(F.coalesce("_single_bytes", F.lit(0)) * 100.0, F.col("_bytes")).alias("pct_bytes"))


def plan_parallelism(stats: DataFrame) -> DataFrame:
    """Per server sample, cached plans grouped by parallel flag, first non-parallel reason and degree.

    The cheap ``contains`` and ``regexp_extract`` probes read the plan text
    directly; no XML is parsed.  A missing, empty or over-long reason reads
    ``other``; a missing or non-numeric degree reads 0.
    """
    plans = stats.filter(F.col("query_plan").isNotNull())
    reason = F.regexp_extract("query_plan", r'NonParallelPlanReason="([^"]*)"', 1)
    dop = F.regexp_extract("query_plan", r'DegreeOfParallelism="([^"]*)"', 1)
    probed = plans.select(
        *SAMPLE_SCOPE, "plan_handle", "size_in_bytes",
        F.col("query_plan").contains('Parallel="1"').alias("is_parallel"),
        F.when((F.length(reason) == 0) | (F.length(reason) > 100), F.lit("other")).otherwise(reason).alias("reason"),
        F.coalesce(dop.try_cast("int"), F.lit(0)).alias("dop")).dropDuplicates([*SAMPLE_SCOPE, "plan_handle"])
    return probed.groupBy(*SAMPLE_SCOPE, "is_parallel", "reason", "dop").agg(
        F.count(F.lit(1)).alias("plans"), (F.sum("size_in_bytes") / MB).alias("mb"))


def top_queries(stats: DataFrame, texts: DataFrame, k: int = 100) -> DataFrame:
    """Per server sample, the ``k`` statements with the most elapsed time, with their text."""
    ranked = rank_top(clean_stats(stats), SAMPLE_SCOPE, [F.col("total_elapsed_time").desc(), *_tie_break()], k)
    with_text = with_statement_text(ranked, texts)
    return with_text.select(
        *SAMPLE_SCOPE, *STATEMENT, F.col("rank").cast("int"), "statement_text", "usecounts", "execution_count",
        int_div("total_elapsed_time", F.lit(1000000)).alias("elapsed_s"),
        int_div("total_worker_time", F.lit(1000000)).alias("cpu_s"),
        (F.col("size_in_bytes") / MB).alias("plan_mb"),
        "total_logical_reads", "total_logical_writes", "total_physical_reads")


def statement_top_with_ties(stats: DataFrame, metric: str = "total_worker_time", k: int = 5) -> DataFrame:
    """Per server sample, the top ``k`` statements by ``metric`` plus all ties with the k-th."""
    ranked = top_with_ties(clean_stats(stats), metric, k)
    return ranked.select(*SAMPLE_SCOPE, *STATEMENT, F.col(metric).cast("long").alias("metric"),
                         F.col("rank").cast("int"))


def _io() -> Column:
    return F.col("total_logical_reads") + F.col("total_logical_writes")


def union_of_leaders(stats: DataFrame, k: int = 5) -> DataFrame:
    """Per server sample, statements in the top ``k`` with ties by CPU, by logical I/O or by executions.

    Rows are shuffled once, by server sample; removing copies and all three
    rankings work within that.  A sample holds at most what one server's plan
    cache does.
    """
    flags = {"by_cpu": F.col("total_worker_time"), "by_io": _io(), "by_exec": F.col("execution_count")}
    sample = Window.partitionBy(*SAMPLE_SCOPE)
    ranked = clean_stats(stats.repartition(*SAMPLE_SCOPE)).select("*", *[
        (metric.isNotNull() & (F.rank().over(sample.orderBy(metric.desc())) <= k)).alias(flag) for flag, metric in flags.items()])
    return ranked.filter(F.col("by_cpu") | F.col("by_io") | F.col("by_exec"))


def heavy_queries(stats: DataFrame, k: int = 5) -> DataFrame:
    """Per server sample, the ``k`` leaders with the lowest summed positions by CPU, I/O and executions.

    Adds totals, per-execution means and log-scaled chart coordinates
    ``x = 500 ln(cpu_s + 1)``, ``y = 100 ln(io_mb + 1)``, ``size = 5 ln(executions + 10)``.
    """
    leaders = union_of_leaders(stats, k)
    group = Window.partitionBy(*SAMPLE_SCOPE)
    pos = [F.row_number().over(group.orderBy(m.desc(), *_tie_break()))
           for m in (F.col("total_worker_time"), _io(), F.col("execution_count"))]
    scored = leaders.withColumn("score", (pos[0] + pos[1] + pos[2]).cast("long"))
    ranked = rank_top(scored, SAMPLE_SCOPE, [F.col("score"), *_tie_break()], k)
    cpu_s = F.col("total_worker_time") / 1e6
    io_mb = _io() * 8 / 1024.0
    execs = F.col("execution_count")
    return ranked.select(
        *SAMPLE_SCOPE, "plan_handle", "statement_start_offset", F.col("rank").cast("int"), "score",
        "execution_count", cpu_s.alias("cpu_s"), io_mb.alias("io_mb"),
        F.try_divide(cpu_s, execs).alias("avg_cpu_s"), F.try_divide(io_mb, execs).alias("avg_io_mb"),
        "max_worker_time", (F.log(cpu_s + 1) * 500).alias("x"), (F.log(io_mb + 1) * 100).alias("y"),
        (F.log(execs + 10) * 5).alias("size"))


def weighted_heavy_queries(stats: DataFrame, k: int = 10) -> DataFrame:
    """Older-server variant of :func:`heavy_queries` that works by query hash.

    Takes the top ``k`` statements with ties by CPU and by logical I/O; within
    each list a statement weighs its ascending position (the heaviest weighs
    most).  Weights are summed per query hash and the rows of the ``k``
    heaviest hashes (with ties) are returned once each, with their weight.
    """
    s = clean_stats(stats).withColumn("_io", _io())
    group = Window.partitionBy(*SAMPLE_SCOPE)
    lists = []
    for metric in ("total_worker_time", "_io"):
        top = top_with_ties(s, metric, k, name="_pos")
        lists.append(top.withColumn("weight", F.row_number().over(
            group.orderBy(F.col(metric), F.col("plan_handle").desc(), F.col("statement_start_offset").desc()))))
    weighted = lists[0].unionByName(lists[1])
    per_hash = weighted.groupBy(*SAMPLE_SCOPE, "query_hash").agg(F.sum("weight").cast("long").alias("hash_weight"))
    heaviest = top_with_ties(per_hash, "hash_weight", k, name="hash_rank")
    candidates = weighted.drop("weight", "_pos").dropDuplicates([*SAMPLE_SCOPE, *STATEMENT])
    out = candidates.join(heaviest, [*SAMPLE_SCOPE, "query_hash"], "inner")
    return out.select(
        *SAMPLE_SCOPE, "query_hash", *STATEMENT, F.col("hash_rank").cast("int"), "hash_weight", "execution_count",
        (F.col("total_worker_time") / 1e6).alias("cpu_s"), (F.col("total_elapsed_time") / 1e6).alias("elapsed_s"),
        (F.col("_io") / 128.0).alias("io_mb"), (F.col("max_worker_time") / 1e6).alias("max_cpu_s"),
        F.try_divide(F.col("total_worker_time") / 1e6, F.col("execution_count")).alias("avg_cpu_s"))


def search_queries(stats: DataFrame, texts: DataFrame, pattern: str | None = None, handle: str | None = None,
                   limit: int = 1000) -> DataFrame:
    """Statements of each server's latest sample whose batch text contains ``pattern`` (any case),
    or whose plan handle, batch handle or query hash equals ``handle`` (any case).

    The cheap handle test and the text probe run before the ranking; at most
    ``limit`` matches per server are returned, by elapsed time.
    """
    latest = latest_per(clean_stats(stats))
    with_text = latest.join(batch_texts(texts), ["server_id", "sql_handle"], "left")
    cond = F.lit(False)
    if pattern is not None:
        cond = cond | F.coalesce(F.lower("text").contains(pattern.lower()), F.lit(False))
    if handle is not None:
        h = F.lit(handle.lower())
        cond = cond | (F.lower("plan_handle") == h) | (F.lower("sql_handle") == h) | (F.lower("query_hash") == h)
    matched = with_text.filter(cond)
    ranked = rank_top(matched, ["server_id"], [F.col("total_elapsed_time").desc(), *_tie_break()], limit)
    return ranked.select(
        *SAMPLE_SCOPE, *STATEMENT, F.col("rank").cast("int"), "query_hash",
        cut_statement("text", "statement_start_offset", "statement_end_offset").alias("statement_text"),
        "execution_count", "total_elapsed_time")




def reassemble_lines(chunks: DataFrame, object_cols: list[str], order_cols: list[str], text: str = "text",
                     encrypted: str | None = None) -> DataFrame:
    """Join each object's definition chunks in order, split at line feeds and number the lines.

    Encrypted chunks (when an ``encrypted`` flag column is given) are skipped.
    Lines may span chunks, carriage returns are removed, and the last line is
    kept even when empty.  An object's chunks are gathered into one array,
    which is bounded by the size of one definition.
    """
    rows = chunks if encrypted is None else chunks.filter(~F.coalesce(F.col(encrypted), F.lit(False)))
    gathered = rows.groupBy(*object_cols).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col(text).alias("_t"))))
        .alias("_parts"))
    whole = F.array_join(F.transform("_parts", lambda p: p["_t"]), "")
    lines = gathered.select(*object_cols, F.posexplode(F.split(whole, "\n", -1)).alias("_i", "line"))
    return lines.select(*object_cols, (F.col("_i") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", "\r", "").alias("line"))


STATEMENT_COUNTERS = ["execution_count", "total_worker_time", "total_elapsed_time", "total_logical_reads",
                      "total_logical_writes", "total_physical_reads"]


def statement_deltas(stats: DataFrame) -> DataFrame:
    """What each cached statement did between consecutive samples of its server.

    Changes of executions, CPU, elapsed time and I/O per statement, with
    per-execution means for the interval.  A statement new in the later
    sample starts from 0; when its plan was compiled again (another creation
    time) or a counter fell, its counters started over, so the change is the
    new value and ``was_reset`` is set.  Rows with no new execution are left
    out.  Joined on ``(server, sample, statement)``, so a busy server or a
    shared batch handle does not concentrate in one task.
    """
    clean = clean_stats(stats)
    pairs = snapshot_pairs(stats.select("server_id", "snapshot_ts"))
    ch = consecutive_changes(clean, pairs, STATEMENT, STATEMENT_COUNTERS, keep=["query_hash", "database_id"],
                             identity=["creation_time"])
    d = {c: F.col(f"delta_{c}") for c in STATEMENT_COUNTERS}
    active = ch.filter(d["execution_count"] > 0)
    return active.select(
        *SAMPLE_SCOPE, "prev_snapshot_ts", *STATEMENT, "query_hash", "database_id",
        d["execution_count"].alias("executions"), (d["total_worker_time"] / 1e6).alias("cpu_s"),
        (d["total_elapsed_time"] / 1e6).alias("elapsed_s"),
        d["total_logical_reads"].alias("logical_reads"), d["total_logical_writes"].alias("logical_writes"),
        d["total_physical_reads"].alias("physical_reads"),
        (d["total_worker_time"] / 1e3 / d["execution_count"]).alias("avg_cpu_ms"),
        (d["total_elapsed_time"] / 1e3 / d["execution_count"]).alias("avg_elapsed_ms"), "was_reset")


def query_regressions(stats: DataFrame, factor: float = 2.0, min_executions: int = 1) -> DataFrame:
    """Intervals in which a statement's CPU per execution reached ``factor`` times its own earlier average.

    Built on :func:`statement_deltas`: the baseline is the statement's CPU per
    execution over all its earlier intervals (total CPU over total
    executions); an interval is reported when it had at least
    ``min_executions`` executions and a baseline exists.  Windows run per
    statement, so their size is the number of samples of one statement.
    """
    deltas = statement_deltas(stats)
    statement = Window.partitionBy("server_id", *STATEMENT).orderBy("snapshot_ts").rowsBetween(
        Window.unboundedPreceding, -1)
    with_base = (deltas.withColumn("_cpu_before", F.sum("cpu_s").over(statement))
                 .withColumn("_execs_before", F.sum("executions").over(statement)))
    baseline = F.try_divide(F.col("_cpu_before") * 1e3, F.col("_execs_before"))
    flagged = with_base.withColumn("baseline_cpu_ms", baseline).withColumn(
        "ratio", F.try_divide(F.col("avg_cpu_ms"), F.col("baseline_cpu_ms")))
    return flagged.filter((F.col("executions") >= min_executions) & (F.col("ratio") >= factor)).select(
        "server_id", "snapshot_ts", "prev_snapshot_ts", *STATEMENT, "query_hash", "executions", "avg_cpu_ms",
        "baseline_cpu_ms", "ratio", "was_reset")
