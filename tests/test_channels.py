"""Alarms for silent channels: reference SQL, and made-up arrivals in any batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starmold.streaming import channels
from starmold.streaming.raw_streams import stream_folder
from tests.made_up_workbooks import utc
from tests.oracle import assert_same_rows

SCHEMA = "channel string, dropped_at timestamp"


@pytest.mark.parametrize("folder", ["large_dir", "medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(channels.silent_channel_alarms(spark, tables), tables, channels.SILENT_CHANNEL_ALARMS_SQL)


def _plain(drops):
    found, now = set(), max(t for _, t in drops)
    for channel in {c for c, _ in drops}:
        times = sorted({t for c, t in drops if c == channel})
        for last, following in zip(times, [*times[1:], None]):
            alarm = last + dt.timedelta(days=45)
            if (following or now) > alarm:
                found.add((channel, last, alarm, following))
    return found


def test_alarms_are_raised_once_in_any_batches(spark, scratch_dir):
    rng = random.Random(6)
    start = utc(2024, 1, 1, 0)
    gaps = {"a": [0, 45, 90.00001, 91, 200], "b": [3, 4, 30, 60], "c": [rng.uniform(0, 250) for _ in range(12)]}
    drops = sorted(((c, start + dt.timedelta(days=d)) for c, days in gaps.items() for d in days), key=lambda x: x[1])
    drops.append(drops[-1])
    for run, cuts in enumerate(([len(drops)], [1, 4, 5, 11, 16, len(drops)])):
        landing, log = f"{scratch_dir}/{run}/landing", f"{scratch_dir}/{run}/log"
        at = 0
        for cut in cuts:  # each start goes on where the last one stopped
            spark.createDataFrame(drops[at:cut], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            at = cut
            channels.run_channel_alarms(stream_folder(spark, landing, spark.read.parquet(landing).schema), log, f"{scratch_dir}/{run}/checkpoint")
        utc_rows = lambda rows: {tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in rows}
        assert utc_rows(channels.channel_silences(spark, log).collect()) == _plain(drops)
        raised = channels.raised_alarms(spark, log).collect()
        assert len(raised) == len(_plain(drops)) and utc_rows((r.channel, r.silent_since) for r in raised) == {r[:2] for r in _plain(drops)}
        if run:
            assert any(r.resumed_at is None and r.channel == "a" for r in raised)  # while the channel was still silent


def test_reads_a_catalogue_of_several_files(spark, large_dir, scratch_dir):
    spark.read.parquet(f"{large_dir}/workbook_files.parquet").repartition(3).write.parquet(f"{scratch_dir}/workbook_files.parquet")
    assert_same_rows(channels.silent_channel_alarms(spark, scratch_dir), large_dir, channels.SILENT_CHANNEL_ALARMS_SQL)
