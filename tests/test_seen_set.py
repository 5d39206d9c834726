"""Bucketed seen devices against a plain set."""

import random

import pytest

from shoppulse.streaming.seen_set import SeenDevices

DAYS = ["2024-03-01", "2024-03-02"]


def pairs(spark, values):
    return spark.createDataFrame(values, "log_date string, mid string")


@pytest.mark.parametrize("words", [1 << 22, 1])
def test_dropped_devices_are_exact_however_full_the_filter_is(spark, scratch_dir, words):
    """With a single word, the filter soon takes every device for a known one."""
    seen = SeenDevices(spark, scratch_dir, buckets=4, words=words)
    rnd = random.Random(5)
    known = set()
    for batch in range(4):
        rows = [(rnd.choice(DAYS), f"device {rnd.randrange(60)}") for _ in range(40)]
        fresh = seen.drop_seen(pairs(spark, rows), DAYS)
        assert sorted(map(tuple, fresh.collect())) == sorted(r for r in rows if r not in known)
        seen.add(fresh, DAYS, batch)
        known.update(rows)
    assert sorted(map(tuple, seen.read().collect())) == sorted(known)
    strangers = pairs(spark, [(DAYS[0], f"stranger {k}") for k in range(20)])
    assert bool(seen.possible_slots(strangers, DAYS)) == (words == 1)
    assert seen.drop_seen(strangers, DAYS).count() == 20


def test_only_buckets_of_known_devices_are_read(spark, scratch_dir):
    seen = SeenDevices(spark, scratch_dir, buckets=64)
    seen.add(pairs(spark, [(DAYS[0], f"device {k}") for k in range(200)]), DAYS, 0)
    asked = pairs(spark, [(DAYS[0], "device 7"), (DAYS[0], "new"), (DAYS[1], "device 7")])
    (slot,) = seen.possible_slots(asked, DAYS)
    assert slot.startswith(DAYS[0])
    assert seen.holds_batch(0) and not seen.holds_batch(1)


def test_a_batch_that_stopped_after_the_filter_is_still_new(spark, scratch_dir):
    seen = SeenDevices(spark, scratch_dir)
    rows = pairs(spark, [(DAYS[0], "a"), (DAYS[0], "a"), (DAYS[0], None)])
    seen.devices.append = lambda *_: None
    seen.add(rows, DAYS, 0)
    again = SeenDevices(spark, scratch_dir)
    assert not again.holds_batch(0)
    assert again.drop_seen(rows, DAYS).count() == 3
    again.add(rows, DAYS, 0)
    assert again.drop_seen(rows, DAYS).collect() == [(DAYS[0], None)]
