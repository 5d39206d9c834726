"""The first-order flags after every batch equal the rule over all messages so far."""

import random

from shoppulse.streaming import first_orders

MESSAGE = "msg_offset long, id string, user_id string, create_time string"


def flags(messages):
    """The rule applied at once: last message per id, earliest order per account."""
    last = {}
    for offset, order, user, time in sorted(messages):
        if order and order.strip() and time and len(time) == 19:
            last[order] = (order, user and user.strip(), time)
    firsts = {}
    for order, user, time in last.values():
        firsts[user] = min(firsts.get(user, (time, order)), (time, order))
    return {(o, u, t, None if not u else "1" if firsts[u] == (t, o) else "0") for o, u, t in last.values()}


def test_flags_follow_late_moved_and_repeated_orders(spark, scratch_dir):
    # Made-up messages: few ids and accounts, so that orders often change hands and times.
    rng = random.Random(5)
    times = [f"2025-03-0{d} 10:00:0{s}" for d in range(1, 4) for s in range(3)] + ["2025-03-01", None]
    sent = [
        (n, rng.choice(["a", "B", "c", "d", "é", "7", "10", " "]), rng.choice(["1", " 1", "2", "3", "", None]), rng.choice(times)) for n in range(40)
    ]
    rng.shuffle(sent)
    for number in range(4):
        batch = sent[10 * number : 10 * number + 10] + sent[: 2 * number]
        rows = spark.createDataFrame(batch, MESSAGE)
        first_orders.apply_orders(spark, rows, scratch_dir, number, buckets=2)
        if number == 2:
            first_orders.apply_orders(spark, rows, scratch_dir, number, buckets=2)
        got = [tuple(r) for r in first_orders.read_flags(spark, scratch_dir, buckets=2).collect()]
        assert len(got) == len(set(got)) and set(got) == flags(sent[: 10 * number + 10])
