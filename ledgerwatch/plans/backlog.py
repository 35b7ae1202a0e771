"""The rolling 90-day backlog of open ledger flows.

The backlog is a table that feeds itself: each run date reads the previous
snapshot, re-checks the orders it tracks against the ledger and adds the day
that has just become 91 days old. Snapshots are stored per run date
with a small log, so a replay can stop and resume, and rerunning a date reads
its predecessor and replaces the snapshot. Seeding, rebuilding and the daily step
share one backlog. The snapshots of a replay share their rows: each row is stored
once, under the first date that has it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.calendar import as_date, date_lit, date_range, month_of, shift_days, ts_lit, year_month
from ledgerwatch.functions.codes import OPEN_CHARGE
from ledgerwatch.plans.ingest import from_snake_case_layout, run_ledger_flows_export
from ledgerwatch.schemas import BACKLOG_COLUMNS, BILL_FLOWS
from ledgerwatch.sources.sinks import input_tag, materialize, read_report, workspace
from ledgerwatch.sources.tables import Tables, read_month_shards

AGE_DAYS = 91
BACKLOG_SCHEMA = T.StructType([BILL_FLOWS[c] for c in BACKLOG_COLUMNS])
# Charge types the full rebuild from the ledger copy treats as open.
BACKFILL_CHARGE_TYPES = (0, 2)


def seed_open_flows(flows: DataFrame, start, end) -> DataFrame:
    """Open flows of [start, end) in the shard of ``start``, one row per flow row."""
    shard = read_month_shards(flows, [month_of(start)])
    return shard.where(
        (F.col("ChargeType") == OPEN_CHARGE) & (F.col("AddTime") >= ts_lit(start)) & (F.col("AddTime") < ts_lit(end))
    ).select(*BACKLOG_COLUMNS)


def backfill_open_flows(flows: DataFrame, start, end, orders: DataFrame | None = None, live_only: bool = False) -> DataFrame:
    """Distinct open flows (ChargeType 0 or 2) of all shards with AddTime in
    [start, end], both inclusive. ``live_only`` keeps only orders the warehouse
    has not deleted."""
    rows = flows.where(
        F.col("ChargeType").isin(*BACKFILL_CHARGE_TYPES)
        & (F.col("AddTime") >= ts_lit(start))
        & (F.col("AddTime") <= ts_lit(end))
    )
    if live_only:
        if orders is None:
            raise ValueError("live_only needs the warehouse orders")
        live = orders.where(F.col("order_status") != 0).select("order_code")
        rows = rows.join(live, F.col("OrderNumber") == F.col("order_code"), "left_semi")
    return rows.select(*BACKLOG_COLUMNS).distinct()


def advance_open_flows(previous: DataFrame, flows: DataFrame, as_of) -> DataFrame:
    """The backlog after run date ``as_of``, from the previous snapshot.

    (a) Tracked orders are re-read: open flows of the shards named by the months
    of the previous AddTime values, before day d = D-91, whose order is tracked.
    Rows no longer open drop out. (b) The open flows of day d in d's shard are
    added. The two parts are distinct rows and cannot overlap.
    """
    d = shift_days(as_of, -AGE_DAYS)
    # The months of the previous snapshot: at most one per month of history.
    months = [r[0] for r in previous.select(year_month("AddTime")).distinct().collect()]
    open_flows = flows.where(F.col("ChargeType") == OPEN_CHARGE)
    tracked = previous.select("OrderNumber").distinct()
    part_a = (
        read_month_shards(open_flows, months)
        .where(F.col("AddTime") < ts_lit(d))
        .join(tracked, "OrderNumber", "left_semi")
        .select(*BACKLOG_COLUMNS)
    )
    part_b = read_month_shards(open_flows, [month_of(d)]).where(
        (F.col("AddTime") >= ts_lit(d)) & (F.col("AddTime") < ts_lit(shift_days(d, 1)))
    ).select(*BACKLOG_COLUMNS)
    return part_a.unionByName(part_b).distinct()


LOG_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("version", T.LongType()),
    T.StructField("starts_anew", T.BooleanType()),
    # The snapshot's rows lie in its version's folders from this date to its own; NULL: in its own folder only.
    T.StructField("rows_since", T.DateType()),
])


class BacklogStore:
    """Backlog snapshots by run date under one folder.

    Every write goes to a new version folder and is then logged; readers take the
    newest logged version of a date. A run that fails while writing therefore
    leaves the snapshot it meant to replace as it was. Older versions stay on
    disk until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def _current(self) -> DataFrame:
        """The valid version of each date, none older than the last full replacement."""
        log = read_report(self.spark, self.log_path, LOG_SCHEMA)
        start = log.where("starts_anew").agg(F.coalesce(F.max("version"), F.lit(0)).alias("start")).first()["start"]
        newest = log.where(F.col("version") >= start).groupBy("snapshot_date").agg(
            F.max("version").alias("version"), F.max_by("rows_since", "version").alias("rows_since"))
        return newest.withColumn("rows_since", F.coalesce("rows_since", "snapshot_date"))

    def _next_version(self) -> int:
        newest = read_report(self.spark, self.log_path, LOG_SCHEMA).agg(F.max("version")).first()[0]
        return (newest or 0) + 1

    def _record(self, days: list, version: int, starts_anew: bool = False) -> None:
        rows = [(day, version, starts_anew, min(days)) for day in days]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def latest(self, before=None, since=None) -> dt.date | None:
        """Latest snapshot date, optionally < ``before`` and >= ``since``."""
        dates = self._current()
        if before is not None:
            dates = dates.where(F.col("snapshot_date") < F.lit(as_date(before)))
        if since is not None:
            dates = dates.where(F.col("snapshot_date") >= F.lit(as_date(since)))
        return dates.agg(F.max("snapshot_date")).first()[0]

    def snapshots(self, first, last) -> DataFrame:
        """The rows of every snapshot dated in [first, last], each with the dates
        ``first_date`` to ``last_date`` whose snapshots hold it. A row has one such
        range per unbroken run of dates that were written together."""
        days = self._current().where(F.col("snapshot_date").between(date_lit(first), date_lit(last)))
        position = F.row_number().over(Window.partitionBy("version", "rows_since").orderBy("snapshot_date"))
        runs = days.withColumn("run", F.date_sub("snapshot_date", position)).groupBy("version", "rows_since", "run").agg(
            F.min("snapshot_date").alias("run_start"), F.max("snapshot_date").alias("last_date"))
        # One version per date of the range at most: bounded by the calendar.
        versions = [r[0] for r in days.select("version").distinct().collect()]
        schema = T.StructType(list(BACKLOG_SCHEMA.fields) + list(LOG_SCHEMA.fields[:2]))
        rows = read_report(self.spark, self.path, schema).where(F.col("version").isin(versions))
        held = rows.join(F.broadcast(runs), "version").where(F.col("snapshot_date").between(F.col("rows_since"), F.col("last_date")))
        return held.select(*BACKLOG_COLUMNS, F.greatest("run_start", "snapshot_date").alias("first_date"), "last_date")

    def read(self, day) -> DataFrame:
        """The snapshot of ``day`` (empty when there is none)."""
        found = self._current().where(F.col("snapshot_date") == F.lit(as_date(day))).first()
        if found is None:
            return self.spark.createDataFrame([], BACKLOG_SCHEMA)
        schema = T.StructType([*BACKLOG_SCHEMA.fields, LOG_SCHEMA["snapshot_date"]])
        rows = read_report(self.spark, f"{self.path}/version={found['version']}", schema)
        return rows.where(F.col("snapshot_date").between(date_lit(found["rows_since"]), date_lit(day))).select(*BACKLOG_COLUMNS)

    def previous(self, day) -> DataFrame:
        """The latest snapshot strictly before ``day`` (empty when there is none)."""
        last = self.latest(before=day)
        return self.spark.createDataFrame([], BACKLOG_SCHEMA) if last is None else self.read(last)

    def write(self, rows: DataFrame, day, starts_anew: bool = False) -> DataFrame:
        """Store ``rows`` as the snapshot of ``day``, replacing it."""
        version = self._next_version()
        folder = f"{self.path}/version={version}/snapshot_date={as_date(day).isoformat()}"
        rows.select(*BACKLOG_COLUMNS).write.mode("overwrite").parquet(folder)
        self._record([as_date(day)], version, starts_anew)
        return self.read(day)

    def replace_all(self, rows: DataFrame, day) -> DataFrame:
        """Replace the whole backlog with ``rows`` as the snapshot of ``day``."""
        return self.write(rows, day, starts_anew=True)

    def write_range(self, rows: DataFrame, days: list) -> None:
        """Store the snapshots of all ``days`` at once. ``rows`` holds each row once,
        with the ``snapshot_date`` from which on every snapshot has it."""
        version = self._next_version()
        entries = rows.select(*BACKLOG_COLUMNS, "snapshot_date").hint("rebalance", "snapshot_date")
        entries.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{self.path}/version={version}")
        self._record(days, version)


def advance_backlog(store: BacklogStore, flows: DataFrame, as_of) -> DataFrame:
    """One daily step: read the snapshot before ``as_of``, write the one of ``as_of``."""
    previous = store.previous(as_of)
    return store.write(advance_open_flows(previous, flows, as_of), as_of)


def backlog_entry_days(flows: DataFrame, first_run, last_run, previous: DataFrame | None = None) -> DataFrame:
    """For a replay of the daily step over [first_run, last_run] that starts from
    ``previous`` (empty when None), the first run date on which each backlog row
    is in the state. Rows never leave once in: over a fixed ledger each state
    contains the one before it. So the state of run date D is the rows whose
    entry day is at most D, and every snapshot follows from one table.

    A flow f (open, day a = date(AddTime)) enters
      * by (b) on D = a + 91 when it is filed in its own month's shard, or
      * by (a) on the first D with a + 92 <= D, its order tracked by D - 1 and
        its shard among the state's AddTime months by D - 1.
    An order is tracked from the first (b) entry of one of its flows; a month is
    in the state from the earliest entry of a row with an AddTime in it. Month
    entries feed flow entries, so they are found by iterating over the few
    months until nothing moves (each pass can only make entries earlier).
    """
    spark = flows.sparkSession
    first, last = as_date(first_run), as_date(last_run)
    start = shift_days(first, -1)
    horizon = shift_days(last, -AGE_DAYS + 1)
    open_flows = flows.where(
        (F.col("ChargeType") == OPEN_CHARGE) & (F.col("AddTime") < ts_lit(horizon))
    ).select("shard_month", *BACKLOG_COLUMNS)
    day = F.to_date("AddTime")
    own_shard = F.col("shard_month") == year_month("AddTime")
    b_day = F.date_add(day, AGE_DAYS)
    by_b = F.when(own_shard & (b_day >= date_lit(first)) & (b_day <= date_lit(last)), b_day)
    staged = open_flows.withColumn("day", day).withColumn("month", year_month("AddTime")).withColumn("b_entry", by_b)
    tracked = staged.where(F.col("b_entry").isNotNull()).groupBy("OrderNumber").agg(
        F.min("b_entry").alias("tracked_from")
    )
    initial_months: dict[int, object] = {}
    if previous is not None:
        prev_orders = previous.select("OrderNumber").distinct().withColumn("tracked_from", date_lit(start))
        tracked = tracked.unionByName(prev_orders).groupBy("OrderNumber").agg(F.min("tracked_from").alias("tracked_from"))
        # Months of the starting state: at most one per month of history.
        initial_months = {r[0]: start for r in previous.select(year_month("AddTime")).distinct().collect()}
    flows_in = materialize(staged.join(tracked, "OrderNumber", "left"))
    # The month search needs only dates: a table as small as the calendar, whatever the ledger.
    dates = materialize(flows_in.select("month", "shard_month", "day", "b_entry", "tracked_from").distinct())
    months = dict(initial_months)
    while True:
        if months:
            pairs = [x for m, dday in sorted(months.items()) for x in (F.lit(m), date_lit(dday))]
            shard_in = F.element_at(F.create_map(*pairs), F.col("shard_month"))
        else:
            shard_in = F.lit(None).cast("date")
        by_a = F.greatest(
            date_lit(first), F.date_add("tracked_from", 1), F.date_add(shard_in, 1), F.date_add("day", AGE_DAYS + 1)
        )
        by_a = F.when(F.col("tracked_from").isNotNull() & shard_in.isNotNull(), by_a)
        entry = F.least(F.col("b_entry"), by_a)
        in_time = F.col("entry") <= date_lit(last)
        found = {r[0]: r[1] for r in dates.withColumn("entry", entry).where(in_time).groupBy("month").agg(F.min("entry")).collect()}
        updated = dict(found)
        for m, dday in initial_months.items():
            updated[m] = min(dday, updated.get(m, dday))
        if updated == months:
            break
        months = updated
    entered = flows_in.withColumn("entry", entry).where(in_time)
    return entered.groupBy(*BACKLOG_COLUMNS).agg(F.min("entry").alias("entry_day"))


def replay_backlog(store: BacklogStore, flows: DataFrame, first_run, last_run) -> DataFrame:
    """The daily step for every date of [first_run, last_run], from an empty state
    before ``first_run``, writing one snapshot per date. A replay that stopped
    before ``last_run`` resumes from its latest snapshot; a finished one is computed
    anew from the ledger as it now is. All snapshots are derived in one plan and
    written in one job (see :func:`backlog_entry_days`)."""
    first, last = as_date(first_run), as_date(last_run)
    done = store.latest(before=shift_days(last, 1), since=first)
    if done == last:
        done = None
    begin = first if done is None else shift_days(done, 1)
    return _replay_from(store, None if done is None else store.read(done), flows, begin, last)


def _replay_from(store: BacklogStore, previous: DataFrame | None, flows: DataFrame, begin, last) -> DataFrame:
    entries = backlog_entry_days(flows, begin, last, previous).withColumnRenamed("entry_day", "snapshot_date")
    store.write_range(entries, date_range(begin, last))
    return store.read(last)


def carry_forward(store: BacklogStore, rows: DataFrame, rows_day, flows: DataFrame, first_run, last_run) -> DataFrame:
    """Replace the backlog with ``rows`` and take the daily step for every date of
    [first_run, last_run].

    Rebuilt rows may leave the backlog again, so steps are taken one by one until
    one keeps all rows of its predecessor. From then on no row ever leaves, and
    the remaining snapshots follow from one plan.
    """
    day, last = as_date(first_run), as_date(last_run)
    state, settled = store.replace_all(rows, rows_day), False
    while day <= last and not settled:
        before, state = state, advance_backlog(store, flows, day)
        settled, day = before.subtract(state).isEmpty(), shift_days(day, 1)
    return _replay_from(store, state, flows, day, last) if day <= last else state


def replay_backlog_stepwise(store: BacklogStore, flows: DataFrame, first_run, last_run) -> DataFrame:
    """The same replay run one daily step at a time (a job per date)."""
    first, last = as_date(first_run), as_date(last_run)
    for day in date_range(first, last):
        previous = flows.sparkSession.createDataFrame([], BACKLOG_SCHEMA) if day == first else store.read(shift_days(day, -1))
        store.write(advance_open_flows(previous, flows, day), day)
    return store.read(last)


def _backlog(spark: SparkSession, root: str, backlog_dir: str | None) -> BacklogStore:
    """The open-charge backlog that seeding, rebuilding and the daily step share."""
    return BacklogStore(spark, backlog_dir or workspace(spark, "backlog", "open_flows", input_tag(root)))


def run_seed_open_flows(spark: SparkSession, root: str, start="2020-09-01", end="2020-09-30", backlog_dir: str | None = None) -> DataFrame:
    """Replace the open-charge backlog with the seeded rows (snapshot dated ``end``)."""
    store = _backlog(spark, root, backlog_dir)
    return store.replace_all(seed_open_flows(Tables(spark, root).bill_flows, start, end), end)


def run_aged_open_flows(spark: SparkSession, root: str, as_of="2020-12-30", backlog_dir: str | None = None) -> DataFrame:
    """Seed the backlog from September's open flows, then advance it to ``as_of``."""
    run_seed_open_flows(spark, root, backlog_dir=backlog_dir)
    return run_daily_backlog_step(spark, root, as_of, backlog_dir)


def run_daily_backlog_step(spark: SparkSession, root: str, as_of, backlog_dir: str | None = None) -> DataFrame:
    """Advance the standing backlog, whatever it holds, to ``as_of``: the job to run every day."""
    return advance_backlog(_backlog(spark, root, backlog_dir), Tables(spark, root).bill_flows, as_of)


def run_backfill_open_flows(spark: SparkSession, root: str, start="2020-09-01 00:00:00", end="2020-09-30 00:00:00",
                            backlog_dir: str | None = None) -> DataFrame:
    """Replace the backlog with the rebuild from the full ledger for [start, end]."""
    store = _backlog(spark, root, backlog_dir)
    return store.replace_all(backfill_open_flows(Tables(spark, root).bill_flows, start, end), as_date(end))


def run_live_backlog_rebuild(spark: SparkSession, root: str, start="2019-01-01 00:00:00", end="2020-07-10 00:00:00",
                             first_run="2020-10-09", last_run="2020-12-30", table: str = "ledger_flows",
                             backlog_dir: str | None = None) -> DataFrame:
    """Publish the ledger's catalog copy, replace the backlog with the rebuild of
    [start, end] from that copy for live orders only, and carry it forward by the
    daily steps of [first_run, last_run]."""
    flows = from_snake_case_layout(run_ledger_flows_export(spark, root, table))
    rows = backfill_open_flows(flows, start, end, Tables(spark, root).wms_orders, live_only=True)
    return carry_forward(_backlog(spark, root, backlog_dir), rows, as_date(end), flows, first_run, last_run)


def _replay_store(spark: SparkSession, root: str, backlog_dir: str | None) -> BacklogStore:
    """The replay's snapshot store: ``backlog_dir``, or one folder per input
    folder in the workspace, so a resumed replay never mixes two ledgers."""
    if backlog_dir:
        return BacklogStore(spark, backlog_dir)
    return BacklogStore(spark, workspace(spark, "backlog", "replay", input_tag(root)))


def run_backlog_replay(spark: SparkSession, root: str, first_run="2020-08-01", last_run="2020-12-30",
                       backlog_dir: str | None = None) -> DataFrame:
    """Replay the daily backlog over [first_run, last_run] and return the final state."""
    store = _replay_store(spark, root, backlog_dir)
    return replay_backlog(store, Tables(spark, root).bill_flows, first_run, last_run)


# Age of a backlog row on a snapshot date (days since its AddTime); rows enter after 91 days.
AGE_BUCKETS = (("91-120", 120), ("121-180", 180), ("181-365", 365))
OLDEST_BUCKET = "over 365"


def backlog_age_profile(snapshots: DataFrame) -> DataFrame:
    """Backlog rows and distinct orders per snapshot date and age bucket: how
    long the open charges of each run date have been waiting.

    ``snapshots`` holds rows with the dates they are in the backlog, ``first_date``
    to ``last_date``. Rows are counted by ranges of dates, and only the counts are
    spread over single dates. An order counts once a date: each of its ranges adds
    the dates after those that its earlier ranges cover.
    """
    added, ranges, youngest = F.col("added"), [], None
    for label, oldest in (*AGE_BUCKETS, (OLDEST_BUCKET, None)):
        start = F.col("first_date") if youngest is None else F.greatest("first_date", F.date_add(added, youngest))
        end = F.col("last_date") if oldest is None else F.least("last_date", F.date_add(added, oldest))
        ranges.append(F.struct(F.lit(label).alias("age_bucket"), start.alias("start"), end.alias("end")))
        youngest = None if oldest is None else oldest + 1
    spans = (
        snapshots.groupBy("OrderNumber", F.to_date("AddTime").alias("added"), "first_date", "last_date").agg(F.count(F.lit(1)).alias("n"))
        .select("OrderNumber", "n", F.inline(F.array(*ranges))).where(F.col("start") <= F.col("end"))
    )
    earlier = Window.partitionBy("OrderNumber", "age_bucket").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = F.greatest("start", F.date_add(F.max("end").over(earlier), 1))
    is_order = F.col("OrderNumber").isNotNull().cast("bigint")
    counts = spans.withColumn("uncovered", uncovered).select("age_bucket", F.inline(F.array(
        F.struct("start", "end", F.col("n").alias("backlog_rows"), F.lit(0).cast("bigint").alias("open_orders")),
        F.struct(F.col("uncovered").alias("start"), "end", F.lit(0).cast("bigint").alias("backlog_rows"), is_order.alias("open_orders")),
    ))).where(F.col("start") <= F.col("end"))
    sums = [F.sum(c).alias(c) for c in ("backlog_rows", "open_orders")]
    by_range = counts.groupBy("age_bucket", "start", "end").agg(*sums)
    by_date = by_range.withColumn("snapshot_date", F.explode(F.sequence("start", "end")))
    return by_date.groupBy("snapshot_date", "age_bucket").agg(*sums)


def run_backlog_age_profile(spark: SparkSession, root: str, first_run="2020-08-01", last_run="2020-12-30",
                            backlog_dir: str | None = None) -> DataFrame:
    """Replay (or resume) the backlog over [first_run, last_run], then profile the
    age of every snapshot's rows."""
    store = _replay_store(spark, root, backlog_dir)
    replay_backlog(store, Tables(spark, root).bill_flows, first_run, last_run)
    return backlog_age_profile(store.snapshots(first_run, last_run))
