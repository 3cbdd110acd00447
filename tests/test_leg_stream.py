"""Flight legs and ingest from files that arrive one by one; all rows are made up."""

import os
import random

from contrail.plans.movements import flight_legs
from contrail.schemas import STATE_SCHEMA
from contrail.sources.avro import AVRO_FORMAT
from contrail.streaming.legs import start_flight_legs, timely, with_open_legs
from contrail.streaming.sources import state_file_stream

HOUR = 3600
START = 240 * HOUR  # files of the first hours of 1970 would be as old as a stream's first watermark


def states(spark, rows):
    """States of (icao24, time, hour, callsign), times counted from START."""
    names = STATE_SCHEMA.names
    full = [tuple({"icao24": a, "time": START + t, "hour": START + h, "callsign": c, "lastcontact": float(t)}.get(n) for n in names) for a, t, h, c in rows]
    return spark.createDataFrame(full, STATE_SCHEMA)


def arrive(spark, folder, rows, hour, age=0):
    """One file with the rows of an hour, dated in the order of the hours."""
    target = os.path.join(folder, f"h{hour:03}")
    states(spark, [r for r in rows if r[2] == hour * HOUR]).coalesce(1).write.format(AVRO_FORMAT).save(target)
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (1_700_000_000 + hour - age,) * 2)


def test_legs_are_written_once_whatever_the_batches(spark, tmp_dir):
    rng, rows = random.Random(4), []
    for i in range(12):
        t = rng.randrange(0, 5 * HOUR)
        while t < 12 * HOUR:
            late = rng.choice([0, 0, 0, 1, 2, 3, 4])  # four hours are too late
            rows.append((f"a{i}", t, min(11, t // HOUR + late) * HOUR, rng.choice([None, " ", f"C{i}  ", "X1"])))
            t += rng.choice([1, 60, 599, 600, 601, 5000])
    rows += rng.sample(rows, 30)
    expected = sorted(map(tuple, flight_legs(timely(states(spark, rows))).collect()))
    watch = os.path.join(tmp_dir, "watch")
    out, checkpoint = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "checkpoint")
    os.makedirs(watch)
    for first, last, files in ((0, 5, 1), (5, 6, 1), (6, 12, 4)):  # stopped and started again with other batches
        for hour in range(first, last):
            arrive(spark, watch, rows, hour)
        start_flight_legs(spark, watch, out, checkpoint, max_files_per_trigger=files, available_now=True).awaitTermination()
    assert sorted(map(tuple, with_open_legs(spark, out, checkpoint).collect())) == expected
    written = spark.read.parquet(out)
    assert 0 < written.count() < len(expected) and written.where(f"leg_end >= {START + 8 * HOUR}").count() == 0


def test_files_with_an_old_date_are_streamed(spark, tmp_dir):
    watch = os.path.join(tmp_dir, "watch")
    os.makedirs(watch)
    rows = [("a", h * HOUR, h * HOUR, "C") for h in range(3)]
    arrive(spark, watch, rows, 0)
    arrive(spark, watch, rows, 1)
    arrive(spark, watch, rows, 2, age=30 * 86_400)
    out = os.path.join(tmp_dir, "out")
    writer = state_file_stream(spark, watch).writeStream.format("parquet").option("checkpointLocation", os.path.join(tmp_dir, "checkpoint"))
    writer.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 3
