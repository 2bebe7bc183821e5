"""Personal data found by shape and by the network.  All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from monthcast.llm import personal_data
from monthcast.llm.personal_data import KINDS, all_spans, find_personal_data, shaped_spans, train

WORDS = "the reader may call or write to our office on any day when someone is in and asks for help at once".split()


def luhn_by_table(digits):
    table = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(int(d) if i % 2 == 0 else table[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The shapes as plain patterns, without any care for speed."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [(m.start(), 1, m.end())] if all(int(n) <= 255 for n in m.group().split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        out += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and luhn_by_table(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [(m.start(), 3, m.end())] if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15 else []
    return sorted(out)


def made_up(kind, rng):
    if kind == 0:
        return f"{rng.choice(WORDS)}.{rng.choice(WORDS)}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com"
    if kind == 1:
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == 2:
        digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
        return next(digits + str(d) for d in range(10) if luhn_by_table(digits + str(d)))
    return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}"


def sentence(rng, inside=()):
    return " ".join([*rng.choices(WORDS, k=12), *inside, *rng.choices(WORDS, k=9)]) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(sentence(rng, [made_up(i % 4, rng)]),) for i in range(400)]
    return train(spark.createDataFrame(rows, "text string"))


def test_shapes_match_plain_patterns():
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab.@-+1 23(9é") for _ in range(50)) for _ in range(5000)]
    texts += [sentence(rng, [made_up(i % 4, rng), made_up(i % 3, rng)]) for i in range(400)]
    for text in texts:
        assert shaped_spans(text) == plain_spans(text)


def test_network_finds_other_ways_to_write(model):
    rng = random.Random(8)
    ways = {0: "{0} (at) mail.example.com", 1: "{1}[.]{2}[.]{1}[.]{2}", 3: "({3}) 555-{4}"}
    found = {kind: 0 for kind in ways}
    for kind, way in ways.items():
        for _ in range(50):
            hidden = way.format(rng.choice(WORDS), rng.randrange(256), rng.randrange(256), rng.randrange(200, 999), rng.randrange(1000, 9999))
            text = sentence(rng, [hidden])
            found[kind] += any(k == kind and added and text[a:b] == hidden for a, k, b, added in all_spans(text, model))
    assert all(n >= 43 for n in found.values()), found


def test_network_leaves_harmless_numbers_alone(model):
    rng = random.Random(9)
    harmless = ["2024-05-06 12:30:11", "1,234,567,890", "pages 123-145", "version 2.10.3", "3.14159265358", "at 10 to 12", "@home", "$ 1200.50"]
    wrong = sum(bool(all_spans(sentence(rng, [harmless[i % 8]]), model)) for i in range(400))
    assert wrong <= 8


def test_spans_of_odd_texts(spark, model):
    long = "word " * 60_000 + "+1 (523) 555-1055" + " a" * 50_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, None), (3, long, None), (4, "🙂 a.b@c.de is for help and our office may call (523) 555-1055 at once", "x"),
            (5, "9" * 200_000, "x"), (6, "a" * 200_000 + "@", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_spans string")
    got = find_personal_data(docs, model).select("doc_id", personal_data.spans_text(F.col("personal_spans")).alias("s")).collect()
    spans = {r["doc_id"]: r["s"] for r in got}
    assert len(got) == 7 and spans[1] == spans[2] == spans[5] == spans[6] == ""
    assert spans[3] == f"phone:{300_000}:{300_017}" and spans[4] == "email:2:10,phone:47:61"
    empty = docs.where("false")
    assert train(empty) is None and find_personal_data(empty, None).count() == 0
    assert KINDS == ("email", "ip", "card", "phone")
