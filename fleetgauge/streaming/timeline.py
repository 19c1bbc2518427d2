"""Per-VM event-time state machines over the live poll and probe streams.

Job detection is a state machine over each VM's polls in time order, and
the live job views fold readings into the job open at their time.  Rows
arrive out of order (polls up to an hour late, probes up to two), so they are
first collected, per VM, in blocks of five minutes of event time.  That is a
plain windowed aggregation: it drops repeated deliveries, sorts each block and
is spread over tasks by VM and block, so a long-lived host does not gather in
one of them.  A block is handed on once the watermark has passed its end.  Every
row is therefore applied exactly once and in order, whatever the arrival order.

The state of a VM is only that of its processor, and it is dropped once the VM is
idle.  A machine that falls silent wakes up at the time its processor asks for, so
a vanished VM can be reported and forgotten.

The transition logic lives in small processor classes; the Spark side is the
aggregation and one ``groupBy("vm_name").transformWithState`` call, whose states
are kept in RocksDB.  Each micro-batch stores only what it changed of them.  Opening
and storing a partition of state costs far more than the few rows in it, so their
number follows the cluster (:func:`state_partitions`).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetgauge.schema import GAUGES
from fleetgauge.streaming.sources import EVENT_TIME

POLL, READING = 0, 1

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Leaves room to grow for a stream started while few executors are up.
MIN_STATE_PARTITIONS = 24

BLOCK_S = 300
BLOCK_US = BLOCK_S * 1_000_000


def poll_events(polls: DataFrame) -> DataFrame:
    """Polls as timeline events (``event_time`` already set)."""
    return polls.select(
        "vm_name",
        EVENT_TIME,
        F.lit(POLL).alias("kind"),
        "active",
        "run_id",
        "run_number",
        F.lit(None).cast("bigint").alias("key"),
        *[F.lit(None).cast("double").alias(g) for g in GAUGES],
    )


def reading_events(readings: DataFrame) -> DataFrame:
    """Readings as timeline events; ``key`` identifies the capture."""
    return readings.select(
        "vm_name",
        EVENT_TIME,
        F.lit(READING).alias("kind"),
        F.lit(None).cast("boolean").alias("active"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("run_number"),
        "key",
        *GAUGES,
    )


class Processor:
    """Applies one VM's events in time order.  Subclasses keep their fields
    in ``self.s`` (JSON-serialisable) and append output rows to ``self.out``;
    times are microseconds since 1970."""

    # The gauges that :meth:`reading` looks at; no others are parsed or kept.
    gauges: tuple[str, ...] = ()
    # Readings for which this is not true are left out.
    readings_where = "true"

    def __init__(self, vm: str, saved: dict | None):
        self.vm = vm
        self.s = saved if saved is not None else self.initial()
        self.out: list[dict] = []

    def initial(self) -> dict:
        return {"active": False}

    def idle(self) -> bool:
        return not self.s.get("active", False)

    def poll(self, ts: int, active: bool, run_id, run_number) -> None:
        """Default edge logic: start on idle to active, stop on active to idle."""
        if active and not self.s["active"]:
            self.s.update(active=True, start=ts, run_id=run_id, run_number=run_number, n_polls=0)
            self.on_start(ts)
        if active:
            self.s["n_polls"] = self.s.get("n_polls", 0) + 1
        elif self.s["active"]:
            self.on_stop(ts)
            self.s = {**self.initial()}

    def reading(self, ts: int, row: dict) -> None:
        pass

    def on_start(self, ts: int) -> None:
        pass

    def on_stop(self, ts: int) -> None:
        pass

    def silent_until(self) -> int | None:
        """The last time at which a further event would still go on with what
        is open; :meth:`on_silence` is called once that has passed."""
        return None

    def on_silence(self) -> None:
        pass

    def finish(self) -> None:
        """Called when all events that are due have been applied."""


def _in_order(block: Row) -> list[int]:
    """The places of a block's events in the order in which they apply.

    They come sorted by time; at equal times polls first, idle before active.  Of
    several active polls at one time, that with the largest run id and number
    comes last, but has to apply first, as it names the job."""
    at, active = block.at, block.active
    order = list(range(len(at)))
    for i in range(1, len(at)):
        if active[i] and active[i - 1] and at[i] == at[i - 1]:
            start = next((j for j in range(i - 1, -1, -1) if at[j] != at[i] or not active[j]), -1) + 1
            order[start : i + 1] = range(i, start - 1, -1)
    return order


def _block_end(ts: int) -> int:
    return (ts // BLOCK_US + 1) * BLOCK_US


class _Timeline(StatefulProcessor):
    """Drives a :class:`Processor` over one VM's blocks of events."""

    def __init__(self, processor: type[Processor], fields: list[str]):
        self.processor, self.fields = processor, fields

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.status = handle.getValueState("status", "saved string, timer bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        saved, timer = self.status.get() or (None, None)
        proc = self.processor(key[0], saved and json.loads(saved))
        for block in sorted(rows, key=lambda r: r.at[0]):
            self._apply(proc, block)
        return self._finish(proc, saved is not None, timer)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        saved, timer = self.status.get() or (None, None)
        if timer is None or timer != expiredTimerInfo.getExpiryTimeInMs():
            return iter(())
        proc = self.processor(key[0], json.loads(saved))
        last = proc.silent_until()
        # Only then has every event up to that time been applied.
        if last is not None and _block_end(last) <= timerValues.getCurrentWatermarkInMs() * 1000:
            proc.on_silence()
        return self._finish(proc, True, None)

    def _finish(self, proc: Processor, stored: bool, timer: int | None) -> Iterator[Row]:
        """Store or drop the state, see to the timer and give the output rows."""
        proc.finish()
        last = proc.silent_until()
        if last is not None and timer is None:
            # A timer that comes too early, as more events follow, is set anew then.
            timer = _block_end(last) // 1000 + 1
            self.handle.registerTimer(timer)
        if not proc.idle():
            self.status.update((json.dumps(proc.s), timer))
        elif stored:
            self.status.clear()
        return iter([Row(**{name: row[name] for name in self.fields}) for row in proc.out])

    @staticmethod
    def _apply(proc: Processor, block: Row) -> None:
        at, kind, active, run_id, run_number = block.at, block.kind, block.active, block.run_id, block.run_number
        names = proc.gauges
        values = [block[g] for g in names]
        for i in _in_order(block):
            last = proc.silent_until()
            if last is not None and at[i] > last:
                proc.on_silence()
            if kind[i] == POLL:
                proc.poll(at[i], bool(active[i]), run_id[i], run_number[i])
            else:
                proc.reading(at[i], {g: v[i] for g, v in zip(names, values)})


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this context, streams start with two partitions of state per core
    (at least ``MIN_STATE_PARTITIONS``) if the session asks for more.

    Sessions set ``spark.sql.shuffle.partitions`` by the size of their tables, but a
    stream opens and stores every partition of its state in every micro-batch.  A
    stream keeps the number that it first started with."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_timeline(events: DataFrame, processor: type[Processor], output_schema: T.StructType) -> DataFrame:
    """Group ``events`` by VM and drive ``processor`` over each VM's events
    in event-time order, applying only events the watermark has passed.

    Columns that ``output_schema`` has as ``timestamp_ntz`` are microseconds in
    the processor's rows.  Processors are shipped to executors by value, so
    executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    for setting, value in STATE_STORE.items():
        events.sparkSession.conf.set(setting, value)
    times = {f.name for f in output_schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    plain = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in output_schema.fields])
    needed = ["kind", "active", "run_id", "run_number", *processor.gauges]
    # The fields in the order by which events of one time are sorted.
    event = F.struct(F.unix_micros(EVENT_TIME).alias("at"), "kind", "active", "run_id", "run_number", "key", *processor.gauges)
    # Not a filter before the aggregation: readings left out still move event time.
    wanted = F.when((F.col("kind") == POLL) | F.expr(processor.readings_where), event)
    blocks = (
        events.where(F.col(EVENT_TIME).isNotNull())
        .groupBy("vm_name", F.window(EVENT_TIME, f"{BLOCK_S} seconds"))
        .agg(F.sort_array(F.collect_set(wanted)).alias("events"))
        .where(F.size("events") > 0)
        .select("vm_name", F.window_time("window").alias(EVENT_TIME), *[F.col(f"events.{c}").alias(c) for c in ("at", *needed)])
    )
    rows = blocks.groupBy("vm_name").transformWithState(_Timeline(processor, plain.names), plain, "append", "EventTime")
    return rows.select(*(F.timestamp_micros(c).cast("timestamp_ntz").alias(c) if c in times else F.col(c) for c in plain.names))


# Processors ----------------------------------------------------------------

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("edge", T.StringType()),
    ]
)


class EdgeProcessor(Processor):
    """Emits ``start`` and ``stop`` edges of runner activity."""

    def on_start(self, ts: int) -> None:
        self.out.append({"vm_name": self.vm, "ts": ts, "edge": "start"})

    def on_stop(self, ts: int) -> None:
        self.out.append({"vm_name": self.vm, "ts": ts, "edge": "stop"})


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("n_polls", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
    ]
)


class SessionProcessor(Processor):
    """Emits each job once, when the idle poll that ends it is applied."""

    def on_stop(self, ts: int) -> None:
        s = self.s
        self.out.append(
            {
                "vm_name": self.vm,
                "start_ts": s["start"],
                "end_ts": ts,
                "n_polls": int(s["n_polls"]),
                "run_id": s["run_id"],
                "run_number": s["run_number"],
            }
        )


def _suspect(g: dict) -> bool:
    total = g["cpu_user"] + g["cpu_system"] + g["cpu_idle"]
    return (
        g["cpu_user"] == g["load1"]
        and g["cpu_system"] == g["load5"]
        and g["cpu_idle"] == g["load15"]
        and abs(total - 100.0) > 2.0
    )


JOB_SUMMARY_PARTS_SCHEMA = T.StructType(
    [
        *SESSION_SCHEMA.fields,
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("max_total_gb", T.DoubleType()),
        T.StructField("peak_used_gb", T.DoubleType()),
        T.StructField("peak_cpu_user", T.DoubleType()),
        T.StructField("peak_load1", T.DoubleType()),
        T.StructField("peak_swap_gb", T.DoubleType()),
    ]
)


def _max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


class SummaryProcessor(SessionProcessor):
    """Folds the readings of the open job into its resource summary and emits
    it once the job closes (jobs without readings emit nothing)."""

    gauges = tuple(g for g in GAUGES if g not in ("cpu_nice", "swap_free_mb"))

    def on_start(self, ts: int) -> None:
        self.s.update(n=0, first=None, last=None, total=None, used=None, cpu=None, load1=None, swap=None)

    def reading(self, ts: int, row: dict) -> None:
        s = self.s
        if not s["active"]:
            return
        g = {k: (v if v is not None else 0.0) for k, v in row.items()}
        if s["n"] == 0:
            s["first"] = ts
        s["n"] += 1
        s["last"] = ts
        used = g["memory_used_mb"] / 1024.0
        total = used + g["memory_free_mb"] / 1024.0 + g["memory_cached_mb"] / 1024.0
        s["total"] = _max(s["total"], total)
        s["used"] = _max(s["used"], used)
        if not _suspect(g):
            s["cpu"] = _max(s["cpu"], g["cpu_user"])
        s["load1"] = _max(s["load1"], g["load1"])
        s["swap"] = _max(s["swap"], g["swap_used_mb"] / 1024.0)

    def on_stop(self, ts: int) -> None:
        s = self.s
        if s["n"] == 0:
            return
        self.out.append(
            {
                "vm_name": self.vm,
                "start_ts": s["start"],
                "end_ts": ts,
                "n_polls": int(s["n_polls"]),
                "run_id": s["run_id"],
                "run_number": s["run_number"],
                "first_ts": s["first"],
                "last_ts": s["last"],
                "n_samples": int(s["n"]),
                "max_total_gb": s["total"],
                "peak_used_gb": s["used"],
                "peak_cpu_user": s["cpu"],
                "peak_load1": s["load1"],
                "peak_swap_gb": s["swap"],
            }
        )


OPEN_JOB_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("load1", T.DoubleType()),
        T.StructField("memory_used_mb", T.DoubleType()),
        T.StructField("swap_used_mb", T.DoubleType()),
        T.StructField("closed", T.BooleanType()),
    ]
)


class OpenJobProcessor(Processor):
    """Keeps the open job's reading count and latest reading; emits the job's
    current row after new events, and a ``closed`` row when it ends."""

    gauges = ("load1", "memory_used_mb", "swap_used_mb")

    def on_start(self, ts: int) -> None:
        self.s.update(n=0, last=None, load1=None, mem=None, swap=None)

    def reading(self, ts: int, row: dict) -> None:
        s = self.s
        if s["active"]:
            s.update(n=s["n"] + 1, last=ts, load1=row["load1"], mem=row["memory_used_mb"], swap=row["swap_used_mb"])

    def on_stop(self, ts: int) -> None:
        self._emit(closed=True)

    def finish(self) -> None:
        if self.s["active"]:
            self._emit(closed=False)

    def _emit(self, closed: bool) -> None:
        s = self.s
        self.out.append(
            {
                "vm_name": self.vm,
                "start_ts": s["start"],
                "run_id": s["run_id"],
                "run_number": s["run_number"],
                "n_readings": int(s["n"]),
                "last_ts": s["last"],
                "load1": s["load1"],
                "memory_used_mb": s["mem"],
                "swap_used_mb": s["swap"],
                "closed": closed,
            }
        )


SWAP_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("swap_used_mb", T.DoubleType()),
    ]
)


class SwapAlertProcessor(Processor):
    """Alerts once per job, at its first reading with swap in use."""

    gauges = ("swap_used_mb",)
    readings_where = "swap_used_mb > 0"

    def on_start(self, ts: int) -> None:
        self.s["alerted"] = False

    def reading(self, ts: int, row: dict) -> None:
        s = self.s
        if not s["active"] or s["alerted"]:
            return
        if (row["swap_used_mb"] or 0.0) > 0:
            s["alerted"] = True
            self.out.append(
                {
                    "vm_name": self.vm,
                    "start_ts": s["start"],
                    "run_id": s["run_id"],
                    "run_number": s["run_number"],
                    "ts": ts,
                    "swap_used_mb": row["swap_used_mb"],
                }
            )


EPISODE_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("peak_load1", T.DoubleType()),
    ]
)


def saturation_processor(cores: float, min_len: int, silence_us: int) -> type[Processor]:
    """A processor for CPU-saturation episodes: maximal runs of consecutive
    readings with ``load1 >= cores``, none more than ``silence_us`` after the one
    before, of at least ``min_len`` readings.  A destroyed VM sends no further
    reading, so the silence ends its last episode."""

    class SaturationProcessor(Processor):
        gauges = ("load1",)

        def initial(self) -> dict:
            return {"run": None}

        def idle(self) -> bool:
            return self.s["run"] is None

        def silent_until(self) -> int | None:
            return self.s["run"] and self.s["run"]["end"] + silence_us

        def on_silence(self) -> None:
            run = self.s["run"]
            if run["n"] >= min_len:
                self.out.append(
                    {
                        "vm_name": self.vm,
                        "start_ts": run["start"],
                        "end_ts": run["end"],
                        "n_readings": int(run["n"]),
                        "peak_load1": run["peak"],
                    }
                )
            self.s = self.initial()

        def reading(self, ts: int, row: dict) -> None:
            load1 = row["load1"] or 0.0
            if load1 >= cores:
                run = self.s["run"] or {"start": ts, "n": 0, "peak": load1}
                self.s["run"] = {"start": run["start"], "end": ts, "n": run["n"] + 1, "peak": max(run["peak"], load1)}
            elif self.s["run"] is not None:
                self.on_silence()

    return SaturationProcessor


LOST_JOB_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
        T.StructField("last_poll_ts", T.TimestampNTZType()),
        T.StructField("last_reading_ts", T.TimestampNTZType()),
        T.StructField("load1", T.DoubleType()),
        T.StructField("memory_used_mb", T.DoubleType()),
        T.StructField("swap_used_mb", T.DoubleType()),
    ]
)


def lost_job_processor(silence_us: int) -> type[Processor]:
    """A processor for jobs whose VM vanished: the runner was active at its last
    poll, and no poll followed within ``silence_us``.  Readings up to that time
    still tell the machine's last state.  A VM that comes back starts idle."""

    class LostJobProcessor(Processor):
        gauges = ("load1", "memory_used_mb", "swap_used_mb")

        def on_start(self, ts: int) -> None:
            self.s["last"] = None

        def poll(self, ts: int, active: bool, run_id, run_number) -> None:
            super().poll(ts, active, run_id, run_number)
            if active:
                self.s["polled"] = ts

        def reading(self, ts: int, row: dict) -> None:
            if not self.s["active"]:
                return
            seen = [row[g] for g in self.gauges]
            last = self.s["last"]
            if last is not None and last[0] == ts:
                seen = [_max(a, b) for a, b in zip(last[1:], seen)]
            self.s["last"] = [ts, *seen]

        def silent_until(self) -> int | None:
            return self.s["polled"] + silence_us if self.s["active"] else None

        def on_silence(self) -> None:
            s = self.s
            last_ts, load1, memory, swap = s["last"] or [None] * 4
            self.out.append(
                {
                    "vm_name": self.vm,
                    "start_ts": s["start"],
                    "run_id": s["run_id"],
                    "run_number": s["run_number"],
                    "last_poll_ts": s["polled"],
                    "last_reading_ts": last_ts,
                    "load1": load1,
                    "memory_used_mb": memory,
                    "swap_used_mb": swap,
                }
            )
            self.s = self.initial()

    return LostJobProcessor


STALL_SCHEMA = T.StructType(
    [
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_number", T.StringType()),
        T.StructField("last_reading_ts", T.TimestampNTZType()),
        T.StructField("alert_ts", T.TimestampNTZType()),
        T.StructField("silent_s", T.DoubleType()),
    ]
)


def stall_processor(limit_us: int) -> type[Processor]:
    """A processor for reading stalls: while a job is open, the reference is
    its start or its latest reading; the first active poll more than
    ``limit_us`` after the reference raises one alert, and the next reading
    clears it."""

    class StallProcessor(Processor):
        def on_start(self, ts: int) -> None:
            self.s.update(ref=ts, last_reading=None, alerted=False)

        def poll(self, ts: int, active: bool, run_id, run_number) -> None:
            super().poll(ts, active, run_id, run_number)
            s = self.s
            if not (active and s["active"]) or s["alerted"] or ts - s["ref"] <= limit_us:
                return
            s["alerted"] = True
            self.out.append(
                {
                    "vm_name": self.vm,
                    "start_ts": s["start"],
                    "run_id": s["run_id"],
                    "run_number": s["run_number"],
                    "last_reading_ts": s["last_reading"],
                    "alert_ts": ts,
                    "silent_s": (ts - s["ref"]) / 1e6,
                }
            )

        def reading(self, ts: int, row: dict) -> None:
            if self.s["active"]:
                self.s.update(ref=ts, last_reading=ts, alerted=False)

    return StallProcessor
