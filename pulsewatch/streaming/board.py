"""The live board: one row per patient, on the five minutes up to the latest reading.

The window that ends first of those that hold a patient's latest reading consists of the last 30
ten-second panes. So what is kept of a patient is these panes' statistics, which can be merged in any
order: late readings count as long as their pane is on the board, and the size and order of
micro-batches don't matter. Readings are summed up by pane within each task before they are shuffled, and
panes that later readings in the same task have already pushed off the board are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewatch import schema as S
from pulsewatch.functions.rules import clinical_profile, rest_alert_ratio
from pulsewatch.functions.time import interval_index, window_text
from pulsewatch.operators import windows as win
from pulsewatch.session import configure_streaming
from pulsewatch.sinks import tables
from pulsewatch.streaming import monitor

BOARD_KEYS = ["patient_id"]
PANE_SECONDS, PANES = 10, 30
#: Readings and panes that a task holds before it sums them up.
HELD_ROWS = 200_000
#: Patients share a state in this many groups: handing over a state costs more than updating it.
PATIENT_GROUPS = 512
#: Of a pane: its number, how many rates, their mean and sum of squared deviations, readings and alerts.
_PANE = ["pane", "rates", "mean", "deviation", "readings", "alerts", "resting"]
_ALERTS = (S.LOW_ALERT, S.HIGH_ALERT, S.CRITICAL_ALERT)


def merged_panes(panes, by):
    """Rows of `_PANE` columns merged where `by` is equal; the first of their numbers stays."""
    import numpy as np

    _, first, group = np.unique(by, return_index=True, return_inverse=True)
    total = np.column_stack([np.bincount(group, c) for c in panes.T])
    total[:, 0] = panes[first, 0]
    rates = np.maximum(total[:, 1], 1)
    total[:, 2] = np.bincount(group, panes[:, 1] * panes[:, 2]) / rates
    total[:, 3] += np.bincount(group, panes[:, 1] * (panes[:, 2] - total[group, 2]) ** 2)
    return total


def _single_panes(frame):
    """Each reading as a pane of its own."""
    import pandas as pd

    rates = {"rates": frame["heart_rate"].notna().astype(float), "mean": frame["heart_rate"].fillna(0).astype(float)}
    others = {"deviation": 0.0, "readings": 1.0, "alerts": frame["alert"], "resting": frame["resting"]}
    return pd.DataFrame({"patient_id": frame["patient_id"], "event_us": frame["event_us"], "pane": frame["pane"], **rates, **others})


def _on_board(panes):
    """Panes merged by patient and number, without those that a patient's later ones push off the board."""
    import numpy as np
    import pandas as pd

    patients, names = pd.factorize(panes["patient_id"], use_na_sentinel=False)
    age = (panes["pane"].groupby(patients).transform("max") - panes["pane"]).to_numpy()
    kept = age < PANES
    place = patients[kept] * PANES + age[kept].astype(np.int64)
    panes = panes[kept]
    merged = pd.DataFrame(merged_panes(panes[_PANE].to_numpy(float), place), columns=_PANE)
    merged.insert(0, "event_us", panes["event_us"].groupby(place).max().to_numpy())
    merged.insert(0, "patient_id", names.take(np.unique(place) // PANES))
    return merged


def _task_panes(frames):
    """Readings summed up by patient and pane, as far as they can still be on the board."""
    import pandas as pd

    held, rows = [], 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(_single_panes(frame))
        rows += len(frame)
        if rows > HELD_ROWS:
            merged = _on_board(pd.concat(held, ignore_index=True))
            held, rows = [merged], len(merged)
            if rows > HELD_ROWS // 2:
                yield merged
                held, rows = [], 0
    if held:
        yield _on_board(pd.concat(held, ignore_index=True))


def _stored_panes(panes) -> bytes:
    import pyarrow as pa

    batch, out = pa.RecordBatch.from_pandas(panes, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _update(key, frames, state):
    """Add panes to the state of a group of patients, and give the new row of each patient who has new ones."""
    import pandas as pd
    import pyarrow as pa

    panes = [pa.ipc.open_stream(bytes(state.get[0])).read_pandas()] if state.exists else []
    seen = []
    for frame in frames:
        frame = frame[["patient_id", "event_us", *_PANE]]
        seen.append(frame["patient_id"].drop_duplicates())
        panes = [_on_board(pd.concat([*panes, frame], ignore_index=True))]
    state.update((_stored_panes(panes[0]),))
    patient, seen = panes[0]["patient_id"], pd.concat(seen)
    changed = panes[0][patient.isin(seen) | (patient.isna() & seen.isna().any())]
    patients, names = pd.factorize(changed["patient_id"], use_na_sentinel=False)
    rows = pd.DataFrame(merged_panes(changed[_PANE].to_numpy(float), patients)[:, 1:], columns=_PANE[1:])
    rows.insert(0, "event_us", changed["event_us"].groupby(patients).max().to_numpy())
    rows.insert(0, "patient_id", names)
    yield rows


def board_stream(readings: DataFrame) -> DataFrame:
    """The board rows of a readings stream that changed, in update mode."""
    label = F.coalesce("alert_type", F.lit(""))
    timed = win.with_event_time(readings).where("event_time IS NOT NULL")
    panes = timed.select(
        "patient_id",
        F.unix_micros("event_time").alias("event_us"),
        interval_index("event_time", PANE_SECONDS).alias("pane"),
        "heart_rate",
        label.isin(*_ALERTS).cast("int").alias("alert"),
        label.isin(S.LOW_ALERT, S.CRITICAL_ALERT).cast("int").alias("resting"),
    ).mapInPandas(_task_panes, "patient_id string, event_us long, " + ", ".join(f"{c} double" for c in _PANE))
    grouped = panes.withColumn("patients", F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_GROUPS)))
    board = grouped.groupBy("patients").applyInPandasWithState(
        _update,
        "patient_id string, event_us long, " + ", ".join(f"{c} double" for c in _PANE[1:]),
        "panes binary",
        "update",
        "NoTimeout",
    )
    pane_us = PANE_SECONDS * 1_000_000
    end = F.timestamp_micros((F.floor(F.col("event_us") / pane_us) + 1) * pane_us)
    return board.select(
        "patient_id",
        F.timestamp_micros("event_us").alias("last_event_time"),
        window_text(end - F.expr(f"INTERVAL {S.WINDOW_SIZE}")).alias("window_start"),
        window_text(end).alias("window_end"),
        F.when(F.col("rates") > 0, F.col("mean")).alias("average_heart_rate"),
        F.when(F.col("rates") > 1, F.sqrt(F.col("deviation") / (F.col("rates") - 1))).alias("sdhr"),
        F.when(F.col("patient_id").isNull(), 0).otherwise(F.col("readings")).cast("long").alias("total_readings"),
        F.col("alerts").cast("long").alias("total_alerts"),
        clinical_profile("alerts", rest_alert_ratio("resting", "alerts"), S.REST_RATIO_CUTOFF).alias("clinical_profile"),
    )


def start_patient_board(
    readings: DataFrame,
    checkpoint: str,
    table_dir: str,
    console: bool = False,
    trigger: str = S.TRIGGER_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the board of a readings stream current in the table at `table_dir`.

    There is no watermark: late and repeated readings count. Readings without a readable time are
    ignored; those without a patient share one row.
    """
    configure_streaming(readings.sparkSession)
    return monitor.start_profiles(
        board_stream(readings), checkpoint, table_dir, None, console, trigger, available_now, keys=BOARD_KEYS
    )


def read_board(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of each patient."""
    return tables.read_current(spark, table_dir, BOARD_KEYS)
