"""Language-model scores by deleted interpolation.

The probability of a word given the one before mixes four estimates: the
pair's relative frequency, the word's own, an even share, and a share for one
unknown word that stands for all words no training document holds. How much
each counts depends on how often the earlier word was seen; the weights of
every such bucket are learned by expectation maximisation on a part of the
training documents, with counts of the others. The scores then use the counts
of all training documents.

Words and pairs of words are all counted, by hash. Texts are kept as tables of
word numbers, many texts to a table. A table sends each of its words and pairs
once, with its count, to the task that sums them, and gets the sums back in
the same order, so neither texts nor single tokens are shuffled for a lookup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.ranges import shuffle_partitions
from shoppulse.session import new_work_dir, shared_dir

#: A table takes no more texts once it has so many different words, or tokens and with them pairs.
TABLE_WORDS = 1 << 18
TABLE_PAIRS = 1 << 20
END = b"\0end"
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: What a text is for: fitting counts, learning weights, or scoring alone.
FIT, TUNE, HELD_OUT = range(3)


def is_held_out(doc_id: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def number_words(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Tables of texts: how many it takes, the hashes of its words, the word number of each token, and where each text starts.

    Every text is closed by END, which is word 0.
    """
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    numbers, starts = [], []
    for k, text in enumerate(texts):
        end = index[END]
        starts.append(len(numbers))
        numbers += map(index.__getitem__, text.encode("utf-8", "replace").lower().split())
        numbers.append(end)
        if k + 1 == len(texts) or len(index) >= TABLE_WORDS or len(numbers) >= TABLE_PAIRS:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index)).view(np.int64)
            yield len(starts), hashes, np.array(numbers, np.int32), np.array(starts, np.int32)
            index.clear()
            numbers, starts = [], []


def word_tables(texts: DataFrame) -> DataFrame:
    """Texts (doc_id, text and use) as stored tables: use, doc_ids, words (hashes), numbers and starts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for use, rows in batch.groupby("use"):
                at = 0
                for n, hashes, numbers, starts in number_words(rows["text"].tolist()):
                    some = rows.iloc[at : at + n]
                    at += n
                    yield pd.DataFrame({"use": [use], "doc_ids": [some["id"].to_numpy()], "missing": [some["missing"].to_numpy()], "words": [hashes], "numbers": [numbers], "starts": [starts]})

    # Missing ids are marked, for pandas would turn the others into floats.
    rows = texts.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("doc_id").isNull().alias("missing"), "text", "use")
    columns = "use int, doc_ids array<long>, missing array<boolean>, words array<long>, numbers array<int>, starts array<int>"
    return _stored(rows.mapInPandas(run, columns).withColumn("table", F.monotonically_increasing_id()), "word-tables")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """rows, written to the shared folder and read back, so that later jobs see the same."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pairs(words: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and a hash for each token with that word; a text starts after the end of another."""
    before = np.roll(numbers, 1)
    before[starts] = 0
    hashes = words.view(np.uint64)
    return before, (hashes[before] * PAIR_FACTOR + hashes[numbers]).view(np.int64)


def count_items(tables: DataFrame) -> DataFrame:
    """For every table the counts of its words and of its pairs, each in ascending order of their hashes.

    The counts come in pieces, one for each range of hashes: table, use, piece,
    pairs (whether they are those of pairs), fit (tokens in the texts for
    fitting) and total (in all training texts). In one row of each range, sums
    has its different words in training and in fitting texts, and their tokens.
    """
    ranges = shuffle_partitions(tables)
    bounds = np.array([k * 2**64 // ranges - 2**63 for k in range(1, ranges)], np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for table, use, words, numbers, starts in zip(batch["table"], batch["use"], batch["words"], batch["numbers"], batch["starts"]):
                order = np.argsort(words)
                for pairs, (items, n) in enumerate([(words[order], np.bincount(numbers)[order]), np.unique(_pairs(words, numbers, starts)[1], return_counts=True)]):
                    cuts = np.searchsorted(items, bounds)
                    rows = pd.DataFrame({"piece": range(ranges), "items": np.split(items, cuts) if ranges > 1 else [items], "n": np.split(n, cuts) if ranges > 1 else [n]})
                    yield rows[rows["items"].map(len) > 0].assign(table=table, use=use, pairs=bool(pairs))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = [batch for batch in batches if len(batch)]
        for pairs, rows in pd.concat(sent).groupby("pairs") if sent else ():
            sizes = rows["items"].map(len).to_numpy()
            use, n = np.repeat(rows["use"].to_numpy(), sizes), np.concatenate(rows["n"].tolist())
            kinds, at = np.unique(np.concatenate(rows["items"].tolist()), return_inverse=True)
            fit, total = (np.bincount(at, np.where(use < most, n, 0), len(kinds)).astype(np.int64) for most in (TUNE, HELD_OUT))
            sums = [None if pairs else [(total > 0).sum(), (fit > 0).sum(), total.sum(), fit.sum()], *[None] * (len(rows) - 1)]
            cuts = np.cumsum(sizes)[:-1]
            split = lambda counts: np.split(counts[at], cuts) if len(cuts) else [counts[at]]
            yield rows[["table", "use", "piece", "pairs"]].assign(fit=split(fit), total=split(total), sums=sums)

    sent = tables.select("table", "use", "words", "numbers", "starts").mapInPandas(send, "piece int, items array<long>, n array<int>, table long, use int, pairs boolean")
    # One range of hashes to a task.
    counted = sent.repartitionById(ranges, F.col("piece")).mapInPandas(add, "table long, use int, piece int, pairs boolean, fit array<long>, total array<long>, sums array<long>")
    return _stored(counted, "word-counts")


class CountedTable:
    """A table with the counts of its words and pairs."""

    def __init__(self, table: pd.DataFrame, counts: pd.DataFrame):
        row = table.iloc[0]
        self.numbers, self.starts = row["numbers"], row["starts"]
        before, hashes = _pairs(row["words"], self.numbers, self.starts)
        #: Of each different pair: its words and its tokens here. place: the pair of each token.
        _, first, self.place, self.n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        self.before, self.own = before[first], self.numbers[first]
        counts = counts.sort_values("piece")
        of_words, of_pairs = counts[~counts["pairs"]], counts[counts["pairs"]]
        order = np.argsort(row["words"])
        self.fit, self.total = np.empty((2, len(order)), np.int64)
        self.fit[order], self.total[order] = (np.concatenate(of_words[c].tolist()) for c in ("fit", "total"))
        self.pair_counts = np.concatenate(of_pairs["total"].tolist())


def mixture_weights(estimates: np.ndarray, counts: np.ndarray, buckets: np.ndarray, n_buckets: int, rounds: int = 40) -> np.ndarray:
    """Weights of estimates (columns) in each bucket that make held-out counts likeliest, by expectation maximisation."""
    k = estimates.shape[1]
    weights = np.full((n_buckets, k), 1 / k)
    for _ in range(rounds):
        shares = weights[buckets] * estimates
        shares *= (counts / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        # One imagined token for each estimate keeps buckets without counts even.
        totals = 1 + np.column_stack([np.bincount(buckets, shares[:, j], n_buckets) for j in range(k)])
        weights = totals / totals.sum(axis=1, keepdims=True)
    return weights


def learn_weights(tables: DataFrame, counts: DataFrame, tokens: int, types: int) -> np.ndarray:
    """Weights of the four estimates (columns) by the bucket of the earlier word (rows).

    tokens and types are those of the fitting part.
    """

    def run(table: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        t = CountedTable(table, found)
        return pd.DataFrame({"fit": t.pair_counts, "before": t.fit[t.before], "own": t.fit[t.own], "n": t.n})

    # Here a pair counts as often as it stands in the fitting part.
    fitted = counts.where(F.col("use") == TUNE).select("table", "piece", "pairs", "fit", F.col("fit").alias("total"))
    tuned = tables.where(F.col("use") == TUNE).select("table", "words", "numbers", "starts")
    seen = tuned.groupBy("table").cogroup(fitted.groupBy("table")).applyInPandas(run, "fit long, before long, own long, n long")
    estimates = seen.select(
        F.floor(F.log2(F.col("before") + 1)).cast("int").alias("bucket"), (F.col("fit") / F.greatest("before", F.lit(1))).alias("pair"), (F.col("own") / max(1, tokens)).alias("own"), "n"
    )
    # Tokens whose estimates differ by less than a tenth are taken together, so that few rows are left.
    near = [F.round(8 * F.log2(F.col(c) + 1e-30)).alias(f"{c}_step") for c in ("pair", "own")]
    mean = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("pair", "own")]
    cells = estimates.groupBy("bucket", *near).agg(*mean, F.sum("n").alias("n")).toPandas()
    columns = np.column_stack([cells["pair"], cells["own"], np.full(len(cells), 1 / (types + 1)), cells["own"] == 0]).astype(float)
    weights = mixture_weights(columns, cells["n"].to_numpy(float), cells["bucket"].to_numpy(np.int64), int(np.log2(tokens + 1)) + 2)
    # Words never seen have no pairs; the weight of these goes to the word's own frequency.
    weights[0, 1] += weights[0, 0]
    weights[0, 0] = 0
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document under the model, and under add-one word frequencies.

    docs has doc_id and text (null: empty); other columns are not read, and
    repeated rows are scored once each. An empty text is its end alone.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. Documents of the held-out fold are scored but never counted.
    """
    shared_dir(docs.sparkSession)
    tune = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0, F.lit(False))
    use = F.when(is_held_out(), HELD_OUT).when(tune, TUNE).otherwise(FIT)
    tables = word_tables(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), use.alias("use")))
    counts = count_items(tables)
    sums = counts.where("sums is not null").agg(*(F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(4))).first()
    types, fit_types, tokens, fit_tokens = sums
    weights = learn_weights(tables, counts, fit_tokens, fit_types)

    def run(table: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        t = CountedTable(table, found)
        before, own = t.total[t.before], t.total[t.own]
        # A word keeps the bucket that its weights were learned in.
        w = weights[np.log2(np.maximum(t.fit, t.total > 0) + 1).astype(int)][t.before]
        probability = w[:, 0] * t.pair_counts / np.maximum(before, 1) + w[:, 1] * own / max(1, tokens) + w[:, 2] / (types + 1) + w[:, 3] * (own == 0)
        total = t.total[t.numbers]
        by_text = lambda values: np.add.reduceat(values, t.starts)
        return pd.DataFrame({
            "id": table["doc_ids"].iloc[0], "missing": table["missing"].iloc[0], "held_out": table["use"].iloc[0] == HELD_OUT,
            "n_tokens": np.diff(np.append(t.starts, len(t.numbers))), "n_known": by_text((total > 0).astype(np.int64)),
            "base": by_text(np.log10(total + 1.0)), "score": by_text(np.log10(probability)[t.place]),
        })

    # Of pairs only the total is asked for.
    asked = counts.select("table", "piece", "pairs", F.when(~F.col("pairs"), F.col("fit")).alias("fit"), "total")
    columns = "id long, missing boolean, held_out boolean, n_tokens long, n_known long, base double, score double"
    scored = tables.groupBy("table").cogroup(asked.groupBy("table")).applyInPandas(run, columns)
    return scored.select(
        F.when(~F.col("missing"), F.col("id")).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"), "score",
    )
