"""Secrets, personal data, license notices and tokens. All credentials, numbers
and addresses here are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import os
import random
import re
import zlib
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import licenses, pii, secrets, tokens

SECRET = "password=hunter2222"
ODD = [None, "", "   ", "x", "é\U0001f600" * 50, "word " * 40_000, "same", "same"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("wrap", [
    quote, lambda s: quote(quote(s)), lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(base64.b64encode(gzip.compress(s.encode()))).decode(),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s)])
def test_secrets_below_encodings_get_the_span_of_the_passage(wrap):
    text = f"see {wrap(SECRET)} here"
    base, spans = secrets.find_secrets(text)
    assert not base and len(spans) == 1
    start, kind, end = spans[0]
    assert kind == 0 and (start, end) == (4, len(text) - 5)


@pytest.mark.parametrize("data", [
    ("some words in front of it, " * 2 + SECRET + " and more behind it" * 3).encode(),
    gzip.compress((os.urandom(99).hex().upper() + " " + SECRET).encode()), b"x" * 50 + SECRET.encode()])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_secrets_in_wrapped_base64_get_the_span_of_all_lines(data, end):
    wrapped = base64.encodebytes(data).decode().strip().replace("\n", end)
    assert end in wrapped or len(data) < 70
    assert secrets.find_secrets(f"see {wrapped} here")[1] == [(4, 0, 4 + len(wrapped))]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secrets_in_base64_after_a_path(pack):
    passage = base64.b64encode(pack(SECRET.encode())).decode()
    text = f"see my/config/{passage} here"
    assert secrets.find_secrets(text)[1] == [(14, 0, len(text) - 5)]


@pytest.mark.parametrize("data", [
    f"a\u00a0b\u3000 \ufeff\x1b[0m {SECRET} \U0001f468\u200d\U0001f469".encode(),
    f"caf\u00e9 {SECRET}".encode("latin-1"), SECRET.encode("utf-16"), SECRET.encode("utf-16-be"),
    gzip.compress(b"\xff\x00\xfe\x01 " + SECRET.encode() + b" \x80\x81")])
def test_odd_characters_and_bytes_hide_no_secret(data):
    text = f"see {base64.b64encode(data).decode()} here"
    assert secrets.find_secrets(text)[1] == [(4, 0, len(text) - 5)]


def bare_deflate(data):
    pack = zlib.compressobj(wbits=-15)
    return pack.compress(data) + pack.flush()


@pytest.mark.parametrize("data", [
    gzip.compress(b"first member") + gzip.compress(SECRET.encode()),
    gzip.compress(b" " * 17_000_000 + SECRET.encode()),
    gzip.compress(gzip.compress(os.urandom(5_000_000)) + gzip.compress(b" " + SECRET.encode())),
    bz2.compress(b"\n" * 9_000_000 + SECRET.encode() + b"\n" * 9_000_000),
    bare_deflate(b"settings: " + SECRET.encode()),
    b"\x80\x81" + base64.b64encode(gzip.compress(SECRET.encode()))])
def test_whole_archives_are_searched(data):
    text = f"see {base64.b64encode(data).decode()} here"
    assert secrets.find_secrets(text)[1] == [(4, 0, len(text) - 5)]


@pytest.mark.parametrize("escape", ["\\U{:08x}", "\\u{{{:x}}}", "%u{:04X}", "%25u{:04x}", "\\x{:02x}"])
def test_secrets_in_further_escapes(escape):
    text = "see " + "".join(escape.format(ord(c)) for c in SECRET) + " here"
    assert secrets.find_secrets(text)[1] == [(4, 0, len(text) - 5)]


@pytest.mark.parametrize("text, wanted", [
    ("This project is licensed under the MIT License.", "MIT"),
    (dict(licenses.NOTICES)["ISC"].replace("and/or ", "and "), "ISC"),
    ("This program is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    *[(text, name) for name, text in licenses.NOTICES if name.endswith("or-later")],
    ("Text under Creative Commons Attribution 4.0 International.", "CC-BY-4.0"),
    ("// SPDX-License-Identifier: Apache-2.0\n", "Apache-2.0")])
def test_usual_notices_name_their_own_licence(text, wanted):
    templates = [licenses.Template.of(name, notice) for name, notice in licenses.NOTICES]
    found = licenses.find_notices(["some words before it. " + text + " And after it."], templates)
    assert [row[1] for row in found] == [wanted]


def test_notices_equal_a_search_of_all_windows():
    """Texts are cut from the notices and changed at random."""
    rnd = random.Random(3)
    templates = [licenses.Template.of(name, notice) for name, notice in licenses.NOTICES]
    texts = []
    for _ in range(300):
        words = rnd.choice(licenses.NOTICES)[1].split()
        for _ in range(rnd.choice([0, 1, 1, 2, 3])):
            words[rnd.randrange(len(words))] = "other"
        texts.append("before " * 30 + " ".join(words) + " after" * 30)
    found = {row[0] for row in licenses.find_notices(texts, templates)}
    for i, text in enumerate(texts):
        hashes = licenses.shingles([text])[0]
        held = max(np.isin(t.hashes, hashes).mean() for t in templates)
        assert (i in found) == (held >= licenses.CONTAINMENT), text


def test_many_false_starts_hide_no_archive():
    """Parts of a path that look like archives are made up for the test."""
    false = base64.b64encode(gzip.compress(b"x")[:12]).decode()
    text = "/".join([false] * 200 + [base64.b64encode(gzip.compress(SECRET.encode())).decode()])
    assert [s[1] for s in secrets.find_secrets(text)[1]] == [0]


def test_archive_that_unpacks_for_ever_ends(monkeypatch):
    class Same:
        eof, unused_data = True, b""

        def decompress(self, data, limit):
            return data
    monkeypatch.setattr(secrets, "_UNPACKERS", ((b"\x1f\x8b", Same),))
    assert secrets.find_secrets(base64.b64encode(b"\x1f\x8b" + b"\0" * 30).decode()) == ([], [])


def test_secret_counts_and_digest(spark, corpus):
    text = "Token: abcdef and secret=ab, AKIA" + "B" * 16 + " " + "0a" * 12
    rows = {r.doc_id: r for r in secrets.document_secrets_job(
        spark, corpus([text, *ODD])).collect()}
    assert len(rows) == 1 + len(ODD)
    spans = "assign:0:13,access:29:49,hex:50:74"
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 1, 1)
    assert rows[0].spans == spans and rows[0].base_sha256 == sha(spans)
    assert all(rows[i].base_sha256 == sha("") for i in range(1, len(rows)))


def plain_personal_data(text):
    """The base spans by Python's own matcher, for comparison."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    spans = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds)
                   for m in re.finditer(p, text) if ok(m[0]))
    return ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in spans)


def test_personal_data_equals_a_plain_search(spark, corpus):
    texts = ["call +1 (415) 555-2671 or +49 30 1234567", "a@b.co_c@d.org\U0001f600 x@y.z. @",
             "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112",
             "+1 10.0.0.1 5551234", "1.1.1." * 300,
             "\U0001f600 a@b.co, 10.0.0.1 " * 700, *ODD]
    rows = {r.doc_id: r for r in pii.document_personal_data_job(spark, corpus(texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].base_sha256 == sha(plain_personal_data(text or "")), text and text[:50]


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32",
             "my ssn is 123-45-6789", "part 123-45-6789"]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    found = df.select("i", F.size(pii.personal_data("text")).alias("n")).orderBy("i").collect()
    assert [r.n for r in found] == [1, 0, 1, 0]


@pytest.mark.parametrize("text", [
    "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89 3704 0044 0532 0130 00 Please pay",
    "DE89370400440532013000 12 EUR", "ES12 DE89 3704 0044 0532 0130 00",
    "QQ12 DE89 3704 0044 0532 0130 00 FR14 2004 1010 0505 0001 3M02 606 7"])
def test_account_numbers_end_where_their_country_says(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    found = df.select(pii.personal_data("text").alias("found")).first().found
    numbers = [text[s.start:s.end].replace(" ", "") for s in found if pii.KINDS[s.kind].name == "iban"]
    assert numbers == ["DE89370400440532013000", "FR1420041010050500013M02606"][:1 + ("FR" in text)]


def test_one_heading_is_context_for_a_whole_list(spark):
    numbers = [f"{i}-45-6789" for i in range(123, 423)]
    texts = ["SSN: " + ", ".join(numbers), "\n".join(numbers) + " (SSN)", " ".join(numbers),
             "SSN 123-45-6789" + " far" * 20 + " 234-56-7890"]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    found = df.select("i", F.size(pii.personal_data("text")).alias("n")).orderBy("i").collect()
    assert [r.n for r in found] == [300, 300, 0, 1]


def test_redaction_covers_overlapping_spans_and_keeps_the_rest(spark, corpus):
    many = "".join(f"{'\U0001f600 ' * (i % 90)}u{i}@b.co;" for i in range(400))
    docs = spark.read.parquet(corpus(["a +1 10.0.0.1 5551234 b", "clean", None, many])
                              + "/documents.parquet")
    rows = pii.remove_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["a [PHONE] b", "clean", None,
                                      re.sub(r"u\d+@b\.co", "[EMAIL]", many)]
    assert rows[0].n_chars == 11 and rows[1].n_chars == 5


def test_license_notice_with_changed_words_is_found(spark, corpus):
    notice = dict(licenses.NOTICES[::-1])["MIT"]
    long = max((t for n, t in licenses.NOTICES if n == "MIT"), key=len)
    text = "lorem ipsum " * 700 + long.replace("sublicense", "relicense") + " dolor sit" * 50
    found = licenses.document_licenses_job(
        spark, corpus([text, f"x {notice} y", "free of charge, to any person", *ODD])).collect()
    by_doc = {r.doc_id: r for r in found}
    assert set(by_doc) == {0, 1} and by_doc[0].start == 8400
    assert 0.8 <= by_doc[0].containment < 1 and by_doc[1].containment == 1


def test_tokens_round_trip_and_long_texts_encode_as_a_whole(spark, corpus):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    texts = ["<|endoftext|> it's", " " * 300_000 + "x", *ODD]
    docs = spark.read.parquet(corpus(texts) + "/documents.parquet")
    rows = {r.doc_id: r for r in tokens.decode_tokens(
        tokens.encode_texts(docs, rank_file), rank_file).collect()}
    for i, text in enumerate(texts):
        assert bytes(rows[i].text_bytes).decode() == (text or "")
    with open(rank_file, "rb") as file:
        whole = tokens._encoding(file.read(), tokens.SPLIT_PATTERN)
    text = "Don't  stop\n\n 12 abé! " * 9000
    parts = [i for part, _ in tokens.safe_parts(text) for i in whole.encode_ordinary(part)]
    assert len(list(tokens.safe_parts(text))) > 1 and parts == whole.encode_ordinary(text)


def test_empty_table(spark, corpus):
    folder = corpus([])
    for job in (secrets.document_secrets_job, pii.document_personal_data_job,
                licenses.document_licenses_job, tokens.token_digests_job):
        assert job(spark, folder).count() == 0
