"""Removal of repeated passages against a count of all windows."""

import hashlib
import random
from collections import Counter

from ledgerline.llm.repeats import WINDOW, without_repeats


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        spans = sum(b and not a for a, b in zip(b"\0" + bytes(gone), gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(rnd):
    """Invented texts around shared passages that are just too short or long enough."""
    def prose(n):
        return "".join(rnd.choice("abcdefghé ") for _ in range(n))

    passages = [prose(n) for n in (330, 390, 500, 900, 2500)]
    texts = [None, "", "short", "x" * (WINDOW - 1), "x" * WINDOW, "y" * 700, "ab" * 450,
             "q" * 399 + "r", "z" * WINDOW + "w" + "z" * WINDOW]
    for _ in range(40):
        parts = []
        for _ in range(rnd.randint(0, 4)):
            p = rnd.choice(passages)
            a = rnd.choice([0, 0, rnd.randrange(len(p))])
            parts += [prose(rnd.choice([0, 3, 300])), p[a:a + rnd.choice([450, 5000])]]
        texts.append("".join(parts) + prose(20))
    near = prose(3000)
    texts += [near, near[:1500] + "!" + near[1501:], near[700:], near + "?"]
    texts += [prose(150_000) + passages[2] + prose(10), passages[4], passages[4]]
    return texts


def test_every_removed_byte_equals_a_count_of_all_windows(spark):
    texts = made_up_texts(random.Random(1))
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)],
                                 "doc_id long, block string, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)


def test_repeated_rows_and_rows_without_id(spark):
    text = "".join(chr(97 + (i * i) % 23) + str(i) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a" + text[:300]), (None, None)],
                                 "doc_id long, text string")
    rows = sorted((r.n_bytes, r.n_removed) for r in without_repeats(docs).collect())
    assert rows == [(0, 0), (301, 0)] + [(len(text), len(text))] * 2
    assert without_repeats(docs.where("false")).collect() == []
