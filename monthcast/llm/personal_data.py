"""Find personal data in texts: by known shapes, and by a network that knows how people vary them.

E-mail and IP addresses, card and phone numbers have strict shapes, which
patterns find.  People also write them in other ways, to hide an address
from robots or because their country groups digits differently.  For these a
bidirectional LSTM reads the characters, and a conditional random field over
its output picks the likeliest sequence of labels.  It is trained here, on
spans that the patterns found in the corpus and on other ways to write them.

The network reads overlapping windows wherever a text has digits or signs of
an address; no kind can occur elsewhere.  Every character takes its label
from the window in which it lies furthest from an edge, which makes one
sequence of the whole text again.  What the network adds must still pass the
checks of its kind, such as a card number's check digit.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import stored
from monthcast.operators.forecast import ship_package_with_tasks

KINDS = ("email", "ip", "card", "phone")
TRAINING_EXAMPLES = 2500  # bound of the labelled spans the network is trained on
WINDOW, STEP = 128, 88  # characters of a window, and between the starts of two
LESSON = 64  # characters of a training window
HIDDEN = 24

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Possessive runs that begin where a run begins: no text takes more than one pass.
_EMAIL_HERE = re.compile(rf"{_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++")
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_EMAIL_HERE.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Without one of these no kind of personal data is possible.
SIGNS = r"[0-9@]|[(\[{<]\x20?[Aa][Tt]\x20?[)\]}>]"
_AT = re.compile(r"@|\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?", re.I)
_DOT = re.compile(r"\.|\x20?[(\[{<]\x20?dot\x20?[)\]}>]\x20?", re.I)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plausible(kind: int, found: str) -> bool:
    """What must hold for a kind however it is written."""
    if kind == 0:
        parts = _AT.split(found)
        return len(parts) == 2 and len(parts[0]) > 0 and len([p for p in _DOT.split(parts[1]) if p.strip()]) > 1
    numbers = re.findall("[0-9]+", found)
    if kind == 1:
        return len(numbers) == 4 and all(len(n.lstrip("0")) < 4 and int(n) <= 255 for n in numbers)
    count = sum(map(len, numbers))
    return 12 <= count <= 19 and passes_luhn("".join(numbers)) if kind == 2 else 9 <= count <= 15


def _emails(text: str):
    at = 0
    while match := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield match
        at = match.end()


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all strictly shaped personal data, in order."""
    found = [(m.start(), 0, m.end()) for m in (_emails(text) if "@" in text else ())]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if plausible(kind, m.group())]
    return sorted(found)


# The alphabet of the network: digits are one symbol, letters three (a and t
# for "at", others), blanks one, and every ASCII mark is its own.  0 is padding.
_SYMBOLS = np.full(0x80, 1, np.uint8)
for _c in range(0x80):
    _SYMBOLS[_c] = (2 if chr(_c).isdigit() else 3 if chr(_c) in "aA" else 4 if chr(_c) in "tT" else 5 if chr(_c).isalpha()
                    else 6 if _c <= 0x20 else 7 + _c - 0x21 if _c < 0x30 else 22 + _c - 0x3A if _c < 0x41
                    else 29 + _c - 0x5B if _c < 0x61 else 35 + _c - 0x7B)
SYMBOLS = 41


def symbols(text: str) -> np.ndarray:
    """Each character as a symbol; characters beyond ASCII count as letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 0x80, _SYMBOLS[np.minimum(codes, 0x7F)], 5).astype(np.uint8)


def _squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SpanTagger:
    """Two LSTMs, one from each side, and a random field over the labels (0: none, else kind + 1)."""

    def __init__(self, seed: int = 0):
        rng, h, labels = np.random.default_rng(seed), HIDDEN, len(KINDS) + 1
        self.weights = {
            "symbol": rng.normal(0, 0.3, (2, SYMBOLS, 4 * h)), "state": rng.normal(0, 0.2, (2, h, 4 * h)),
            "label": rng.normal(0, 0.2, (2 * h, labels)), "bias": np.zeros(labels), "step": np.eye(labels) * 2}
        self.weights["symbol"][:, :, h:2 * h] += 1  # remember by default
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _read(self, windows: np.ndarray, keep: bool = False):
        """Label energies of (n, length) symbols; with ``keep`` also what learning needs."""
        n, length = windows.shape
        both, h = np.stack([windows, windows[:, ::-1]]), HIDDEN
        out, cell = np.zeros((length + 1, 2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        kept = []
        side = np.arange(2)[:, None]
        for t in range(length):
            gates = self.weights["symbol"][side, both[:, :, t]] + out[t - 1 if t else length] @ self.weights["state"]
            gates[..., :3 * h] = _squash(gates[..., :3 * h])
            gates[..., 3 * h:] = np.tanh(gates[..., 3 * h:])
            before = cell
            cell = gates[..., h:2 * h] * cell + gates[..., :h] * gates[..., 3 * h:]
            lively = np.tanh(cell)
            out[t] = gates[..., 2 * h:3 * h] * lively
            if keep:
                kept.append((gates, before, lively))
        seen = np.concatenate([out[:length, 0], out[length - 1::-1, 1][:length]], axis=-1)  # length, n, 2h
        return seen @ self.weights["label"] + self.weights["bias"], seen, out, both, kept

    def _chances(self, energy: np.ndarray):
        """Marginal chance of each label and the expected number of label pairs."""
        length, step = len(energy), np.exp(self.weights["step"])
        local = np.exp(energy - energy.max(axis=-1, keepdims=True))
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=-1, keepdims=True)
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ step) * local[t]
            ahead[t] /= ahead[t].sum(axis=-1, keepdims=True)
        for t in range(length - 2, -1, -1):
            back[t] = (back[t + 1] * local[t + 1]) @ step.T
            back[t] /= back[t].sum(axis=-1, keepdims=True)
        chance = ahead * back
        chance /= chance.sum(axis=-1, keepdims=True)
        pairs = ahead[:-1, :, :, None] * step * (local[1:] * back[1:])[:, :, None]
        return chance, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the labels."""
        n, length = windows.shape
        h = HIDDEN
        energy, seen, out, both, kept = self._read(windows, keep=True)
        chance, pairs = self._chances(energy)
        true = np.eye(len(KINDS) + 1, dtype=np.float32)[labels.T]
        miss = (chance - true) / n
        slope = {"label": np.einsum("tnh,tnl->hl", seen, miss), "bias": miss.sum(axis=(0, 1)),
                 "step": (pairs - np.einsum("tni,tnj->ij", true[:-1], true[1:])) / n}
        outward = miss @ self.weights["label"].T
        outward = np.stack([outward[..., :h], outward[::-1, :, h:]], axis=1)
        d_out, d_cell = np.zeros((2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        all_gates = np.empty((2, length, n, 4 * h), np.float32)
        for t in range(length - 1, -1, -1):
            gates, before, lively = kept[t]
            enter, hold, show, new = (gates[..., k * h:(k + 1) * h] for k in range(4))
            d_out = d_out + outward[t]
            d_cell = d_cell + d_out * show * (1 - lively ** 2)
            d_gates = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * before * hold * (1 - hold),
                                      d_out * lively * show * (1 - show), d_cell * enter * (1 - new ** 2)], axis=-1)
            all_gates[:, t] = d_gates
            d_out, d_cell = d_gates @ self.weights["state"].transpose(0, 2, 1), d_cell * hold
        all_gates = all_gates.reshape(2, length * n, 4 * h)
        read = np.eye(SYMBOLS, dtype=np.float32)[both.transpose(0, 2, 1).reshape(2, -1)]
        states = np.concatenate([out[-1:], out[:length - 1]]).transpose(1, 0, 2, 3).reshape(2, -1, h)
        slope["symbol"] = read.transpose(0, 2, 1) @ all_gates
        slope["state"] = states.transpose(0, 2, 1) @ all_gates
        return slope

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, pace: float = 0.02) -> None:
        """Adam steps over shuffled batches, slower towards the end."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(-(-steps * batch // len(windows)))])
        for turn in range(1, steps + 1):
            rows = order[(turn - 1) * batch:turn * batch]
            slope = self.slopes(windows[rows], labels[rows])
            size = np.sqrt(sum((s ** 2).sum() for s in slope.values()))
            for k, s in slope.items():
                s = s / max(1.0, size / 5)
                first[k] = 0.9 * first[k] + 0.1 * s
                second[k] = 0.99 * second[k] + 0.01 * s ** 2
                step = first[k] / (1 - 0.9 ** turn) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-8)
                self.weights[k] = (self.weights[k] - pace * (1 - 0.95 * turn / steps) * step).astype(np.float32)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest labels of each window (Viterbi)."""
        energy = self._read(windows)[0]
        best, came = energy[0], np.zeros(energy.shape, np.uint8)
        for t in range(1, len(energy)):
            ways = best[:, :, None] + self.weights["step"]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + energy[t]
        labels = np.empty(windows.shape, np.uint8)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(len(energy) - 1, 0, -1):
            labels[:, t - 1] = came[t][np.arange(len(windows)), labels[:, t]]
        return labels


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """An address that the network noticed, from the start of its name to the end of its host."""
    sign = _AT.search(text, max(0, start - 2), end + 2)
    if not sign:
        return start, end
    name = re.search(rf"{_LOCAL}+\x20?$|$", text[max(0, sign.start() - WINDOW):sign.start()]).group()
    host = re.compile(rf"\x20?{_HOST}++(?:(?:{_DOT.pattern}){_HOST}++)*+|", re.I).match(text, sign.end()).end()
    return min(start, sign.start() - len(name)) if not name else sign.start() - len(name), host


def active_windows(text: str) -> list[tuple[int, int, int]]:
    """(window start, from, to): which characters each window labels, around all signs of personal data."""
    margin, out, begin, end = (WINDOW - STEP) // 2, [], None, None
    for match in re.finditer(rf"(?:{SIGNS})+", text):
        if end is not None and match.start() > end + STEP:
            out += [(s - margin, max(s, 0), min(s + STEP, len(text))) for s in range(begin, end, STEP)]
            begin = None
        if begin is None:
            begin = match.start() - STEP // 2
        end = match.end() + STEP // 2
    if begin is not None:
        out += [(s - margin, max(s, 0), min(s + STEP, len(text))) for s in range(begin, end, STEP)]
    return [w for w in out if w[1] < w[2]]


def _cut(codes: np.ndarray, start: int, length: int = WINDOW) -> np.ndarray:
    window = np.zeros(length, np.uint8)
    a, b = max(start, 0), min(start + length, len(codes))
    window[a - start:b - start] = codes[a:b]
    return window


def tagged_spans(text: str, model: SpanTagger, batch: int = 1024) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the network finds in the whole text and its checks let pass."""
    codes, windows = symbols(text), active_windows(text)
    labels = np.zeros(len(text) + 1, np.uint8)
    for i in range(0, len(windows), batch):
        some = windows[i:i + batch]
        for (start, a, b), found in zip(some, model.decode(np.stack([_cut(codes, w[0]) for w in some]))):
            labels[a:b] = found[a - start:b - start]
    edges = np.flatnonzero(np.diff(labels, prepend=0))
    out = []
    for a, b in zip(edges, edges[1:]):
        if labels[a]:
            found = text[a:b]
            a, b = a + len(found) - len(found.lstrip()), a + len(found.rstrip())
            kind = int(labels[a]) - 1
            if kind == 0:
                a, b = _whole_address(text, a, b)
            if plausible(kind, text[a:b]):
                out.append((int(a), kind, int(b)))
    return out


def all_spans(text: str, model: SpanTagger | None) -> list[tuple[int, int, int, bool]]:
    """Shaped spans and, marked as added, those of the network that touch none of them."""
    shaped = shaped_spans(text)
    covered = np.zeros(len(text), bool)
    for start, _, end in shaped:
        covered[start:end] = True
    added = [s for s in (tagged_spans(text, model) if model else ()) if not covered[s[0]:s[2]].any()]
    return sorted([(*s, False) for s in shaped] + [(*s, True) for s in added])


def other_way(kind: int, found: str, rng: np.random.Generator) -> str:
    """A shaped span as somebody else might write it."""
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == 0:
        name, host = found.split("@")
        if rng.random() < 0.5:  # names and hosts without numbers are as common
            name, host = re.split("[^A-Za-z]", name.strip("0123456789._%+-"))[0] or name, re.sub("[0-9]+", "", host)
        dotted = host.replace(".", rng.choice([" [dot] ", "(dot)", "."]))
        return rng.choice([f"{name} (at) {dotted}", f"{name}[at]{dotted}", f"{name} [at] {dotted}", f"{name} @ {host}",
                           f"{name}(at){host}", f"{name} <at> {host}", f"{name}@ {host}"])
    if kind == 1:
        return str(rng.choice(["[.]", " . ", "(.)", " .", "[dot]"])).join(numbers)
    if kind == 2:
        return str(rng.choice([".", "/", "_", " - ", "  "])).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    country, area, rest = digits[:-10], digits[-10:-7], digits[-7:]
    first, last = rest[:3], rest[3:]
    return rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}",
                       f"00{country} {area} {first} {last}", f"{area}/{rest}", f"0{area} {rest}", f"{country}-{area}-{first}-{last}"])


def harmless_number(rng: np.random.Generator) -> str:
    """A number, date or code that is nobody's."""
    y, m, d, n = rng.integers(1900, 2100), rng.integers(1, 13), rng.integers(1, 29), rng.integers(0, 10 ** 9)
    return rng.choice([
        f"{y}-{m:02}-{d:02}", f"{d}.{m}.{y}", f"{m:02}/{d:02}/{y}", f"{m:02}:{d:02}:{n % 60:02}", f"{y}-{m:02}-{d:02} {m:02}:{d:02}:{n % 60:02}",
        f"{n:,}", f"{n / 100:,.2f}", f"{n}", f"{n:,}".replace(",", " "), f"{y}-{y + 5}", f"v{m}.{d}.{n % 100}", f"{m}.{d}.{n % 10}.{n % 7}.{d}",
        f"3.{n}", f"{n:x}{n * 7:x}{n * 31:x}", f"978-{m % 10}-{d:02}-{n % 10 ** 6:06}-{n % 10}", f"{n}{n:09}", f"@{'abcdef'[:m % 6 + 1]}", f"{m} @ {d}.50"])


def _example(text: str) -> tuple[int, str, str, str] | None:
    """One span of a text with what stands before and after it; kind -1 for a sign that belongs to none.

    One stands for the whole text, so that texts full of numbers do not make
    up the sample, and equal texts give equal examples.
    """
    spans = shaped_spans(text) or [(m.start(), -1, m.end()) for m in re.finditer(rf"(?:{SIGNS})+", text)]
    if not spans:
        return None
    start, kind, end = spans[zlib.crc32(text.encode("utf-8", "surrogatepass")) % len(spans)]
    return kind, text[max(0, start - LESSON):start], text[start:end], text[end:end + LESSON]


def lessons(examples: list[tuple[int, str, str, str]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` windows with a label per character.

    Each puts a labelled span, another way to write one, or a harmless
    number into the surroundings of any example.
    """
    rng = np.random.default_rng(2)
    by_kind = [[e[2] for e in examples if e[0] == kind] for kind in range(len(KINDS))]
    kinds = [kind for kind, found in enumerate(by_kind) if found]
    windows, labels = np.empty((size, LESSON), np.uint8), np.empty((size, LESSON), np.uint8)
    for i in range(size):
        own, before, form, after = examples[rng.integers(len(examples))]
        chance, label = rng.random(), own + 1
        if chance < 0.7:
            kind = int(rng.choice(kinds))
            form, label = by_kind[kind][rng.integers(len(by_kind[kind]))], kind + 1
            form = form if chance < 0.15 else str(other_way(kind, form, rng))
        elif chance < 0.9:
            form, label = str(harmless_number(rng)), 0
        text = before + form + after
        marks = np.zeros(len(text), np.uint8)
        for offset, part in ((0, before), (len(text) - len(after), after)):
            for start, kind, end in shaped_spans(part):
                marks[offset + start:offset + end] = kind + 1
        marks[len(before):len(before) + len(form)] = label
        at = len(before) - int(rng.integers(0, LESSON - 16))
        windows[i], labels[i] = _cut(symbols(text), at, LESSON), _cut(marks, at, LESSON)
    return windows, labels


def train(docs: DataFrame, size: int = TRAINING_EXAMPLES) -> SpanTagger | None:
    """Fit the network on at most ``size`` examples from ``docs``, as many of each kind where there are enough.

    Without any strictly shaped personal data there is nothing to learn from
    and no network.
    """
    ship_package_with_tasks()

    def sample(batches):
        for batch in batches:
            rows = [row for row in map(_example, batch["text"]) if row]
            yield pd.DataFrame(rows, columns=["kind", "before", "found", "after"])

    found = stored(docs.select("text").where(F.col("text").rlike(SIGNS))
                   .mapInPandas(sample, "kind int, before string, found string, after string").distinct(), "labelled-spans")
    rows = [tuple(r) for kind in range(-1, len(KINDS)) for r in found.where(F.col("kind") == kind)
            .orderBy(F.xxhash64(*found.columns), *found.columns).limit(size // (len(KINDS) + 1)).collect()]
    if all(kind < 0 for kind, *_ in rows):
        return None
    model = SpanTagger()
    model.fit(*lessons(rows, 10_000))
    return model


def find_personal_data(docs: DataFrame, model: SpanTagger | None) -> DataFrame:
    """Add ``personal_spans`` to each document, ordered by start, then kind.

    Each has kind (its place in :data:`KINDS`), start and end (characters of
    the text, end exclusive) and added (found by the network, not by shape).
    Strictly shaped spans of different kinds may overlap; added ones touch no
    other.  Null and empty texts have none.  A column of the same name is
    replaced; without a ``model`` only shapes are found.
    """
    ship_package_with_tasks()

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,added:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("start", "kind", "end", "added")
        return pd.Series([[dict(zip(names, s)) for s in all_spans(t, model)] if t else [] for t in texts], dtype=object)

    possible = F.when(F.col("text").rlike(SIGNS), F.col("text"))  # other texts need not leave the JVM
    return docs.drop("personal_spans").withColumn("personal_spans", find(possible))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
