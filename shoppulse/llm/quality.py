"""Quality rules, and lines that many documents of a host share.

A line that stands in many documents of one host is a template: a banner, a
licence, a menu. Lines are normalised and hashed, and the different documents
of a host that hold each line are counted. Lines above the limit are removed,
and documents that consist of little else are rejected.

Copies of one document must not make its own lines look like templates. So
documents are told apart by the least hash among their five-word windows,
which copies share even after small edits, and unrelated documents do not.
For each line only windows outside it count: a long template would otherwise
make all documents that hold it look like copies.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.session import shared_dir

#: Characters between words.
BLANKS = " \t\n\x0b\f\r"
WORD = "[^ \\t\\n\\x0B\\f\\r]"
WINDOW_WORDS = 5
FEWEST_WORDS = 10
#: Most words, in percent, that may lie in repeated windows.
REPEATED_PERCENT = 20


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and outer blanks."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line, F.lit(BLANKS))), "[0-9]", "0"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _with(value: Column, body) -> Column:
    """body(value), with value computed once.

    A plain column would do, but the optimizer may copy its expression into
    every place that uses it, the insides of loops included.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(windows: Column) -> Column:
    """Words that lie in windows found twice or more, from the windows' hashes."""
    # In sorted order, equal windows are neighbours.
    like = lambda all_, w, i: F.coalesce(w["h"] == F.get(all_, i)["h"], F.lit(False))
    twice = lambda all_: F.transform(F.filter(all_, lambda w, i: like(all_, w, i - 1) | like(all_, w, i + 1)), lambda w: w["i"])
    new_words = lambda starts: F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    starts = _with(F.sort_array(placed), lambda all_: F.sort_array(twice(all_)))
    count = _with(starts, lambda s: F.aggregate(new_words(s), F.lit(0), lambda a, b: a + b))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)


def _rests(windows: Column, words: Column, lines: Column) -> Column:
    """line and rest for the few lines that touch the window with the least hash.

    rest is the least hash among all other windows; if there are none, the
    hash of the words outside the line.
    """
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<line:bigint,start:int,end:int>>").alias("hits"))

    def touching(least: Column) -> Column:
        def step(state: Column, line: Column) -> Column:
            end = state["at"] + line["words"]
            hit = F.struct(line["line"].alias("line"), state["at"].alias("start"), end.alias("end"))
            touches = (state["at"] < least + WINDOW_WORDS) & (least < end)
            return F.struct(end.alias("at"), F.when(touches, F.array_append(state["hits"], hit)).otherwise(state["hits"]).alias("hits"))

        return F.aggregate(lines, zero, step, lambda state: state["hits"])

    def rest(hit: Column) -> Column:
        first = F.greatest(hit["start"] - (WINDOW_WORDS - 1), F.lit(0))
        inside = F.slice(windows, first + 1, F.greatest(hit["end"] - first, F.lit(0)))
        others = F.concat(F.slice(words, F.lit(1), hit["start"]), F.slice(words, hit["end"] + 1, F.size(words)))
        return F.struct(hit["line"].alias("line"), F.coalesce(F.array_min(F.array_except(windows, inside)), F.xxhash64(others)).alias("rest"))

    return F.transform(_with(F.array_position(windows, F.array_min(windows)) - 1, touching), rest)


def with_measures(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, identity and rests to docs.

    identity is the least hash of the text's windows (shorter texts: of the
    whole text); rests has what takes its place for the lines that it lies in.
    Needs a column text without nulls, and lines with hash (line) and words.
    """
    words = F.array_remove(F.split("text", "[ \\t\\n\\x0B\\f\\r]+"), "")
    window = lambda all_: lambda h, i: F.xxhash64(h, *(F.get(all_, i + k) for k in range(1, WINDOW_WORDS)))
    whole = lambda hashes: F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
    from_windows = lambda hashes: lambda v: F.struct(
        _repeated_words(v).alias("repeats"), F.array_min(v).alias("least"), _rests(v, hashes, F.col("lines")).alias("rests")
    )
    from_hashes = lambda hashes: _with(F.transform(whole(hashes), window(hashes)), from_windows(hashes))
    from_words = lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _with(F.transform(w, lambda x: F.xxhash64(x)), from_hashes).alias("windows")
    )
    found = docs.withColumn("_words", _with(words, from_words))
    return found.select(
        *docs.columns,
        F.col("_words.n").cast("long").alias("n_words"),
        F.col("_words.chars").cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _with(_lines(F.col("text")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.col("_words.windows.repeats").cast("long").alias("n_repeat_words"),
        F.coalesce("_words.windows.least", F.xxhash64("text")).alias("identity"),
        F.col("_words.windows.rests").alias("rests"),
    )


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fails_base_rules() -> Column:
    few = F.col("n_words") < FEWEST_WORDS
    return few | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def template_lines(measured: DataFrame, least_documents: int, host_share: float) -> DataFrame:
    """host and line (a hash) of every template line, from documents with host, identity, rests and lines."""
    lines = measured.select("host", "identity", "rests", F.explode("lines.line").alias("line"))
    rest = F.get(F.filter("rests", lambda r: r["line"] == F.col("line")), 0)["rest"]
    lines = lines.select("host", "line", F.coalesce(rest, "identity").alias("identity"))
    # Two steps, so that a line that all documents share is counted by many tasks.
    counts = lines.distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents)
    hosts = measured.select("host", "identity", F.get("rests.rest", 0).alias("rest")).distinct().groupBy("host").agg(F.count("*").alias("all"))
    return counts.join(hosts, "host").where(F.col("n") > F.col("all") * host_share).select("host", "line")


def judge_documents(
    docs: DataFrame, host: str = "source", least_documents: int = 10, host_share: float = 0.01, most_removed: float = 2 / 3
) -> DataFrame:
    """Measures and verdict for every document.

    docs has doc_id, text and the host column. Every row is judged by itself,
    repeated rows and repeated or missing doc_ids included. A null text has no
    words; null hosts are one host. A line is a template if at least
    least_documents different documents of the host hold it, and more than
    host_share of them. A document is rejected if it fails the base rules, or
    if template lines held more than most_removed of its words.

    Returns doc_id, host, text_hash, the measures, base_failed, kept, n_removed_words and
    template_lines, the hashes of the document's lines to remove (null: none).
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    n_words = lambda line: F.size(F.array_remove(F.split(line, "[ \\t\\n\\x0B\\f\\r]+"), ""))
    lines = F.transform(_lines(F.col("text")), lambda line: F.struct(line_hash(line).alias("line"), n_words(line).alias("words")))
    # The texts are read once; all that follows works on measures and line hashes.
    measured = with_measures(texts.withColumn("lines", lines)).drop("text").checkpoint()
    # The checkpoint fixes the partitions, and with them the row numbers.
    measured = measured.withColumn("row", F.monotonically_increasing_id())
    templates = template_lines(measured, least_documents, host_share)
    held = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*").join(templates, ["host", "line"])
    removed = held.groupBy("row").agg(F.sum("words").alias("n_removed_words"), F.collect_set("line").alias("template_lines"))
    judged = measured.drop("identity", "rests", "lines").join(removed, "row", "left").drop("row").withColumn("base_failed", fails_base_rules())
    lost = F.coalesce("n_removed_words", F.lit(0)).cast("long")
    return judged.withColumn("n_removed_words", lost).withColumn("kept", ~F.col("base_failed") & (lost <= F.col("n_words") * most_removed))


def clean_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The kept documents, with all their columns, and without template lines in text."""
    verdicts = judge_documents(docs, host, **limits).where("kept")
    # Rows with equal host, doc_id and text share a verdict.
    hosts = F.coalesce(F.col(host).cast("string"), F.lit(""))
    key = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), text_hash(), hosts)
    remove = verdicts.select(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), "text_hash", "host").alias("_row"), F.col("template_lines").alias("_remove"))
    stays = lambda line: ~F.array_contains("_remove", line_hash(line)) | ~line.rlike(WORD)
    text = F.when(F.col("_remove").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    return docs.withColumn("_row", key).join(remove.dropDuplicates(["_row"]), "_row").withColumn("text", text).select(*docs.columns)
