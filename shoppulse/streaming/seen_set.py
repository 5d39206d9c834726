"""Devices already seen on each day, so that a batch can drop them.

The set is kept in buckets, with a Bloom filter per day in front. A batch
first asks the filter, which is far smaller than the set, and then reads only
the buckets that may hold one of its devices. The filter can only err by
naming a bucket too many, so what a batch drops is always exact.

A filter is a table of 64-bit words. A device sets four bits of one word, so
one join by day and word answers for a whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.activity import drop_seen_devices
from shoppulse.sources.keyed_table import KeyedTable


class SeenDevices:
    """The set of (log_date, mid) under a path.

    words is the size of a day's filter; with about eight devices to a word
    one device in forty is taken for one seen before. Both numbers must stay
    the same for as long as the set is used.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8, words: int = 1 << 22):
        self.buckets, self.words = buckets, words
        self.devices = KeyedTable(spark, f"{path}/devices", "mid string, log_date string, slot string", ["slot", "mid"], "slot")
        self.filter = KeyedTable(spark, f"{path}/filter", "word long, bits long, log_date string", ["log_date", "word"], "log_date")

    def _word(self) -> Column:
        return F.pmod(F.xxhash64("mid"), F.lit(self.words))

    def _slot(self) -> Column:
        return F.concat_ws("_", "log_date", F.pmod(self._word(), F.lit(self.buckets)))

    def _hashed(self, pairs: DataFrame) -> DataFrame:
        """log_date, word and bits of each device."""
        h = F.xxhash64("mid", F.lit("bits"))
        bits = F.lit(0).cast("long")
        for k in range(4):
            place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")
            bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
        return pairs.select("log_date", self._word().alias("word"), bits.alias("bits"), self._slot().alias("slot"))

    def holds_batch(self, batch: int) -> bool:
        """Whether the devices of a batch, or of a later one, were added."""
        return self.devices.last_batch() >= batch

    def possible_slots(self, pairs: DataFrame, days: list[str]) -> list[str]:
        """Buckets that may hold one of the devices: at most days x buckets names."""
        known = self.filter.read(days).withColumnRenamed("bits", "set_bits")
        hits = self._hashed(pairs).join(known, ["log_date", "word"]).where(F.col("set_bits").bitwiseAND(F.col("bits")) == F.col("bits"))
        return [r.slot for r in hits.select("slot").distinct().collect()]

    def drop_seen(self, pairs: DataFrame, days: list[str]) -> DataFrame:
        """Rows of (log_date, mid) whose device was not seen on that day; days are those of the rows."""
        slots = self.possible_slots(pairs, days)
        return drop_seen_devices(pairs, self.devices.read(slots)) if slots else pairs

    def add(self, fresh: DataFrame, days: list[str], batch: int) -> None:
        """Adds the devices of a batch. The filter comes first: a batch that stops in between is then only looked up in vain."""
        added = self._hashed(fresh).groupBy("log_date", "word").agg(F.bit_or("bits").alias("bits"))
        known = self.filter.read(days).withColumnRenamed("bits", "set_bits")
        both = F.col("bits").bitwiseOR(F.coalesce("set_bits", F.lit(0)))
        self.filter.append(added.join(known, ["log_date", "word"], "left").select("word", both.alias("bits"), "log_date"), batch)
        self.devices.append(fresh.distinct().select("mid", "log_date", self._slot().alias("slot")), batch)

    def read(self) -> DataFrame:
        return self.devices.read().select("log_date", "mid")
