"""Spelling variants against a comparison of all words with each other."""

import random
import re
import zlib
from collections import Counter

from ledgerline.llm.spelling import near_words, spelling_variants_job

LETTERS = "abcdé"


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_counts(texts):
    words = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def plain_variants(words):
    rows = set()
    forms = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * n:
            forms[w] = best
        rows.add((w, forms.get(w), n, len(near), words[forms[w]] if w in forms else None))
    out = set()
    for w, form, n, near, form_n in rows:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, form, root, n, near, form_n))
    return out


def test_all_pairs_of_words_one_edit_apart(spark):
    rnd = random.Random(1)
    words = {"".join(rnd.choice(LETTERS[:3]) for _ in range(rnd.randint(7, 10)))
             for _ in range(400)}
    words |= {"a" * n for n in range(7, 12)} | {"ab" * 5, "ba" * 5, "b" + "ab" * 5, "é" * 7, "é" * 8}
    found = [tuple(r) for r in near_words(
        spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_of_a_corpus(spark, corpus):
    rnd = random.Random(2)
    common = ["parliament", "Government", "ÉTUDIANTS", "committee", "straße" * 40]
    texts = [None, "", "½ short words only", "governmen parliamend committe " * 3]
    for _ in range(60):
        text = []
        for _ in range(rnd.choice([5, 60])):
            word = rnd.choice(common)
            if rnd.random() < 0.1:
                k = rnd.randrange(len(word))
                word = word[:k] + rnd.choice(["", "x", word[k] * 2]) + word[k + 1:]
            text.append(word)
        texts.append(rnd.choice([" ", ", ", "1"]).join(text))
    # Each is ten times as frequent as the one before it, and one letter away.
    texts += ["aaaabbb " * 2 + "aaaabbc " * 20 + "aaaabcc " * 250 + "aaaaccc " * 2600]
    got = [tuple(r) for r in spelling_variants_job(spark, corpus(texts)).collect()]
    wanted = plain_variants(plain_counts(texts))
    assert len(got) == len(wanted) and set(got) == wanted
    roots = {r[0]: r[2] for r in got}
    assert roots["aaaabbb"] == "aaaaccc"


def test_a_corpus_without_words(spark, corpus):
    assert spelling_variants_job(spark, corpus([None, ""])).collect() == []
