"""Find secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to a password-like name, access keys and long
hexadecimal runs.  On top of them, a window slides over every long
unbroken string and keeps the count of each character it covers; one
character enters and one leaves per step, so the window's Shannon entropy
is updated, not recomputed.  Each alphabet has its own threshold, which 99
of 100 windows of random characters reach.  Strings on the allow list are
never reported by entropy.

Everything is a column expression over one row: nothing is shuffled, and a
text is searched further only if a first scan finds anything in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import whole_text

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
WINDOW = 20
# Bits per character from which a window counts as random, by character class.
THRESHOLDS = {r"^[0-9A-Fa-f]+$": 2.9, r"^([a-z]+|[A-Z]+)$": 3.2, r"^([0-9A-Z]+|[0-9a-z]+)$": 3.35,
              r"^[A-Za-z]+$": 3.55, r"^[0-9A-Za-z]+$": 3.6, r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).*$": 3.65, r"^.*$": 3.9}
# Words can be spoken: at most three consonants, or groups that sound as one,
# lie between vowels.  Capitals begin a part of two small letters or more, or
# the whole part is in capitals.
_CONSONANTS = r"(?>sch|ch|ck|ng|pf|ph|sh|th|tz|[b-df-hj-np-tv-xz]){0,3}+"
_SPOKEN = rf"(?i:(?:{_CONSONANTS}[aeiouy=_/+-])*+{_CONSONANTS}$)"
# Harmless strings: words without a digit, digits alone, rules of one
# repeated mark, UUIDs, paths of plain words.
ALLOWED = (rf"^(?={_SPOKEN})(?:[A-Z]?[a-z]{{2,}}+|[A-Z]{{2,}}+(?![a-z])|[a-zA-Z]?[=_/+-]++)*+[a-zA-Z]?$", r"^[0-9=_/+-]+$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^/?(?:[a-z]++[/_-])++[a-z0-9]{0,8}/?$")

MATCHES = 256
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _none() -> Column:
    return F.array().cast(_SPAN)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pattern_spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans (code points, end exclusive) of the leftmost non-overlapping matches.

    The pieces between matches and the matches alternate, so a match starts
    after all earlier pieces and matches.  ``keep(i)`` tells whether match
    ``i`` (from 1) counts.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(both: Column) -> Column:
        count = F.greatest(F.size(both["found"]), F.lit(1))
        firsts = F.sequence(F.lit(1), count, F.lit(MATCHES))

        def block(first, zero, add):
            """Aggregate over at most ``MATCHES`` matches: arrays that grow are copied at every step."""
            return F.aggregate(F.sequence(first, F.least(first + MATCHES - 1, count)), zero, add)

        def add(state, i):
            start = state["at"] + F.element_at(both["gaps"], i)
            end = start + F.element_at(both["found"], i)
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(_SPAN).alias("spans"))

        lengths = F.transform(firsts, lambda first: block(
            first, F.lit(0), lambda at, i: at + F.element_at(both["gaps"], i) + F.element_at(both["found"], i)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        return F.flatten(F.zip_with(firsts, F.slice(starts, F.lit(1), F.size(firsts)), lambda first, start: block(
            first, F.struct(start.alias("at"), _none().alias("spans")), add)["spans"]))

    all_spans = _let(F.struct(found.alias("found"), gaps.alias("gaps")), spans)
    if keep is not None:
        all_spans = F.filter(all_spans, lambda _, i: keep(i + 1))
    return F.when(text.rlike(pattern), all_spans).otherwise(_none())


def base_spans(text: Column) -> Column:
    """Spans of the known shapes, by start and then kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assign = pattern_spans(text, ASSIGN, 0)
    long_enough = F.transform(values, lambda v: F.length(v) >= 6)
    assign = F.when(F.size(assign) > 0, _let(long_enough, lambda ok: F.filter(
        assign, lambda _, i: F.element_at(ok, i + 1)))).otherwise(_none())
    return F.array_sort(F.concat(assign, pattern_spans(text, ACCESS, 1), pattern_spans(text, HEX, 2)))


def random_range(string: Column, threshold: Column, window: int = WINDOW) -> Column:
    """From where to where (0-based, end exclusive) windows of ``string`` reach ``threshold`` bits.

    Null when none does.  The state holds one count per ASCII code and the
    sum of count x log2(count), from which the entropy follows.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def change(state, code, step):
        """Count one character more or less."""
        def put(n):
            counts = F.concat(F.slice(state["counts"], F.lit(1), code), F.array(n + step),
                              F.slice(state["counts"], code + 2, F.lit(127) - code))
            total = state["total"] + F.element_at(weight, n + step + 1) - F.element_at(weight, n + 1)
            return F.struct(counts.alias("counts"), total.alias("total"))
        return _let(F.element_at(state["counts"], code + 1), put)

    def scan(codes):
        def slide(state, i):
            entered = change(state, F.element_at(codes, i), 1)
            left = F.when(i > window, _let(entered, lambda s: change(
                s, F.element_at(codes, F.greatest(i - window, F.lit(1))), -1))).otherwise(entered)

            def judge(s):
                entropy = F.lit(math.log2(window)) - s["total"] / window
                hit = (i >= window) & (entropy >= threshold)
                return F.struct(s["counts"].alias("counts"), s["total"].alias("total"),
                                F.when(hit & (state["first"] < 0), i - window).otherwise(state["first"]).alias("first"),
                                F.when(hit, i).otherwise(state["last"]).alias("last"))
            return _let(left, judge)

        zero = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                        F.lit(-1).alias("first"), F.lit(-1).alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), zero, slide)

    found = _let(F.transform(F.split(string, ""), F.ascii), scan)
    return _let(found, lambda r: F.when(r["first"] >= 0, F.struct(r["first"].alias("first"), r["last"].alias("last"))))


def _covered(spans: Column, span: Column) -> Column:
    """Whether one of the ``spans``, which are in order and do not overlap, covers ``span``; by binary search."""
    def halve(range_, _):
        middle = F.shiftright(range_["low"] + range_["high"], 1)
        before = F.get(spans, middle)["start"] <= span["start"]
        open_ = range_["low"] < range_["high"]
        return F.struct(F.when(open_ & before, middle + 1).otherwise(range_["low"]).alias("low"),
                        F.when(open_ & ~before, middle).otherwise(range_["high"]).alias("high"))

    last = F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int")),
                       F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve)["low"]
    return F.coalesce(F.get(spans, last - 1)["end"] >= span["end"], F.lit(False))


def entropy_spans(text: Column, base: Column, window: int = WINDOW, allowed=ALLOWED) -> Column:
    """Random-looking parts of long unbroken strings that no base span covers already."""
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    harmless = "|".join(f"(?:{p})" for p in allowed)

    def judge(pair):
        string, span = pair["string"], pair["span"]
        threshold = F.lit(None).cast("double")
        for pattern, bits in reversed(THRESHOLDS.items()):
            threshold = F.when(string.rlike(pattern), F.lit(bits)).otherwise(threshold)
        return _let(random_range(string, threshold, window), lambda r: F.struct(
            (span["start"] + r["first"]).alias("start"), F.lit(3).alias("kind"),
            (span["start"] + r["last"]).alias("end")))

    # A run that is an access key or hexadecimal throughout is a base span itself.
    known = rf"^(?:{ACCESS}|{HEX})$"
    assigned = F.filter(base, lambda b: b["kind"] == 0)
    pairs = F.arrays_zip(strings.alias("string"), pattern_spans(text, CANDIDATE, 3).alias("span"))
    open_pairs = _let(assigned, lambda spans: F.filter(pairs, lambda p: ~p["string"].rlike(known) & ~p["string"].rlike(harmless)
                                                       & ~_covered(spans, p["span"])))
    spans = F.filter(F.transform(open_pairs, judge), lambda s: s["start"].isNotNull())
    return F.when(text.rlike(CANDIDATE), spans.cast(_SPAN)).otherwise(_none())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, window: int = WINDOW, allowed=ALLOWED) -> DataFrame:
    """Add ``base_spans`` (known shapes) and ``secret_spans`` (these and entropy spans).

    Both are arrays of (start, kind, end) by start, then kind; null and
    empty texts have none.  Columns of the same names are replaced.
    """
    text = whole_text(F.col("text"))
    return (docs.withColumn("base_spans", base_spans(text))
            .withColumn("secret_spans", F.array_sort(F.concat(
                F.col("base_spans"), entropy_spans(text, F.col("base_spans"), window, allowed)))))
