"""The filter audit against filters applied one after the other."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from shoppulse.llm import filter_audit


def plain(rows, good, toxic):
    """Applies every order of filters to every document."""
    docs = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copy,
        }
        docs.append((source or "", {f for f, x in fails.items() if x}, doc_id in good, doc_id in toxic))
    out = {}
    for part in {d[0] for d in docs}:
        own = [d[1:] for d in docs if d[0] == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in own) - len(gone), sum(d[0] == {f} for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone), f,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return out


def test_audit_equals_filtering_in_every_order(spark):
    rnd = random.Random(3)
    texts = [None, "", "#", "Aa bb", "word " * 250, " ".join(map(str, range(300))), " ".join(map(str, range(300))) + " |", "A b\x0bC " * 90]
    rows = [(i, rnd.choice(texts), rnd.choice(["x", "y", None, ""])) for i in range(80)]
    # A repeated row, one id with two texts, and rows without id.
    rows += [rows[0], rows[0], (5, "#", "y"), (None, "#", "x"), (None, "word " * 250, "x")]
    good, toxic = set(range(0, 80, 3)), set(range(0, 80, 7))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, failed int")
    marks = [(i, int(i in good), int(i in toxic) or None, "n") for i in range(0, 70)] + [(3, 1, 0, "n"), (None, 1, 1, "n")]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int, part string")
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(docs, labels).collect()}
    assert found == plain(rows, {i for i in good if i < 70}, {i for i in toxic if i < 70})
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_weights_give_shapley_values():
    for n in (2, 3, 5):
        for i, weights in enumerate(filter_audit.shapley_weights(n)):
            for c, w in enumerate(weights):
                if c:
                    size = c.bit_count()
                    joined = Fraction(factorial(size - 1) * factorial(n - size), factorial(n))
                    left = Fraction(factorial(size) * factorial(n - size - 1), factorial(n)) if size < n else 0
                    assert w == (joined if c >> i & 1 else -left)
