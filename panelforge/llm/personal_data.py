"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain patterns find what is written by the book.  A character-level network, a bidirectional LSTM
whose outputs a conditional random field decodes, finds other spellings: phone numbers without a country code,
unusual separators.  It is trained here, in numpy, on snippets whose spans the patterns
label and which are then respelled.  Overlapping windows cover every text; each character takes its label
from the window that has it farthest from an edge, and spans are read off the whole text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow_text import text_slices
from panelforge.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window, and those that two neighbours share.
WINDOW, OVERLAP = 192, 32
HIDDEN = 8
#: About so many snippets train the network, whatever the size of the table.
SNIPPETS = 1_500
_SNIPPET = 96

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_MARKED = re.compile("[0-9@]")
#: Digits with what may separate those of one number, and how dates start.
_NUMBER = re.compile(r"(?<!\w)[(+]?[0-9](?:[ ()./+-]{0,3}[0-9])*+(?!\w)")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:4] or 0) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else True


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of what the patterns match, by start and then kind.

    Matches of one kind run from the left and do not overlap; those that fail a check (a part of an IP address over
    255, a wrong number of digits, a wrong check digit) are dropped.
    """
    found, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    if _DIGIT.search(text):
        for k, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if _valid(KINDS[k], m[0])]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _symbols(text: str) -> np.ndarray:
    """ASCII characters as they are, all others as one symbol."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, 128).astype(np.uint8)


@dataclass
class SpanTagger:
    """Weights of the forward and backward LSTM, the label scores and the transitions.

    Label 0 is plain text, the others are ``KINDS`` in turn.  Gates stand in the order input, forget, output, cell.
    """

    inputs: np.ndarray  # (2, 129, 4 * hidden)
    recurrent: np.ndarray  # (2, hidden, 4 * hidden)
    emit: np.ndarray  # (2 * hidden, labels)
    bias: np.ndarray
    moves: np.ndarray  # (from, to)

    @classmethod
    def new(cls, rng: np.random.Generator) -> SpanTagger:
        draw = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        labels = len(KINDS) + 1
        inputs = draw(2, 129, 4 * HIDDEN, by=0.3)
        inputs[:, :, HIDDEN:2 * HIDDEN] += 1  # remember at first
        return cls(inputs, draw(2, HIDDEN, 4 * HIDDEN, by=HIDDEN**-0.5), draw(2 * HIDDEN, labels, by=0.3),
                   np.zeros(labels, np.float32), (np.eye(labels) * 2).astype(np.float32))

    def _run(self, x: np.ndarray, way: int, kept: list | None = None) -> np.ndarray:
        """Hidden states ``(length, hidden, windows)`` of windows ``x (length, windows)`` read in one direction.

        All steps share their buffers; fresh arrays of this size would cost more than the arithmetic.
        """
        scale = np.ones(4 * HIDDEN, np.float32)
        scale[:3 * HIDDEN] = 0.5  # a logistic gate is a tanh of half the input
        table, u = self.inputs[way] * scale, np.ascontiguousarray((self.recurrent[way] * scale).T)
        n = x.shape[1]
        new = lambda *shape: np.zeros(shape, np.float32)
        rows, g, more, c, part, top = new(n, 4 * HIDDEN), new(4 * HIDDEN, n), new(4 * HIDDEN, n), new(HIDDEN, n), new(HIDDEN, n), new(HIDDEN, n)
        i, f, o, z = (g[k * HIDDEN:(k + 1) * HIDDEN] for k in range(4))
        gates = g[:3 * HIDDEN]
        h, out = new(HIDDEN, n), np.empty((len(x), HIDDEN, n), np.float32)
        for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
            table.take(x[t], 0, out=rows, mode="clip")
            np.matmul(u, h, out=more)
            np.add(rows.T, more, out=g)
            np.tanh(g, out=g)
            gates *= 0.5
            gates += 0.5
            if kept is not None:
                kept.append([t, g.copy(), c.copy(), None, h])
            c *= f
            np.multiply(i, z, out=part)
            c += part
            np.tanh(c, out=top)
            h = out[t]
            np.multiply(o, top, out=h)
            if kept is not None:
                kept[-1][3] = top.copy()
        return out

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence of each window ``(windows, length)``."""
        x = np.ascontiguousarray(x.T, np.intp)
        ahead, behind = self._run(x, 0), self._run(x, 1)
        emit, moves = np.ascontiguousarray(self.emit.T), self.moves[:, :, None]
        labels, n = len(self.bias), x.shape[1]
        best = np.zeros((len(x), labels, n), np.float32)
        both = np.empty((labels, labels, n), np.float32)
        for t in range(len(x)):
            if t:
                np.add(best[t - 1][:, None], moves, out=both)
                both.max(0, out=best[t])
            best[t] += emit[:, :HIDDEN] @ ahead[t]
            best[t] += emit[:, HIDDEN:] @ behind[t]
            best[t] += self.bias[:, None]
        path = np.empty((len(x), n), np.uint8)
        path[-1] = best[-1].argmax(0)
        for t in range(len(x) - 1, 0, -1):
            path[t - 1] = (best[t - 1] + self.moves.take(path[t], 1)).argmax(0)
        return path.T

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of labels ``y`` on windows ``x``, both ``(length, windows)``."""
        steps, n = x.shape
        kept: list[list] = [[], []]
        states = np.concatenate([self._run(x, 0, kept[0]), self._run(x, 1, kept[1])], axis=1).transpose(0, 2, 1)
        scores = (states @ self.emit + self.bias).astype(np.float64)
        norm = lambda a, axis: (m := a.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis=axis))
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(norm(ahead[-1][:, :, None] + self.moves, 1) + scores[t])
            behind.append(norm(self.moves + (scores[-t] + behind[-1])[:, None], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = norm(ahead[-1], 1)
        d = np.exp(ahead + behind - total[:, None])
        pair = np.exp(ahead[:-1, :, :, None] + self.moves + (scores[1:] + behind[1:])[:, :, None] - total[:, None, None])
        moves = pair.sum((0, 1))
        np.add.at(moves, (y[:-1], y[1:]), -1)
        np.subtract.at(d, (np.arange(steps)[:, None], np.arange(n), y), 1)
        d = (d / (n * steps)).astype(np.float32)
        grads = {"moves": moves / (n * steps), "bias": d.sum((0, 1)), "emit": np.einsum("tnh,tnl->hl", states, d),
                 "inputs": np.zeros_like(self.inputs), "recurrent": np.zeros_like(self.recurrent)}
        dh_all = self.emit @ d.transpose(0, 2, 1)
        for way in (0, 1):
            dh = dc = np.zeros((HIDDEN, n), np.float32)
            for t, g, before, top, last in reversed(kept[way]):
                i, f, o, z = (g[k * HIDDEN:(k + 1) * HIDDEN] for k in range(4))
                dh = dh + dh_all[t, way * HIDDEN:(way + 1) * HIDDEN]
                dc = dc + dh * o * (1 - top * top)
                dg = np.concatenate([dc * z * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - z * z)])
                np.add.at(grads["inputs"][way], x[t], dg.T)
                grads["recurrent"][way] += last @ dg.T
                dh, dc = self.recurrent[way] @ dg, dc * f
        return grads


def _respelled(kind: str, text: str, rng: np.random.Generator) -> str:
    """Another way to write the same thing."""
    if kind == "phone" and rng.random() < 0.6:
        digits = _digits(text)[-10:]
        return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits[:3], digits[3:6], digits[6:])
    if kind == "card" and rng.random() < 0.5:
        digits = _digits(text)
        return rng.choice([" ", "-", ".", "/"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return text


def _labelled(part: str, spans: list[tuple[int, str, int]], rng: np.random.Generator | None = None) -> tuple[str, list[int]]:
    """A snippet and the label of each character; with ``rng`` its spans are respelled.

    Numbers that no pattern matches are left out if they have separators and the digits of a phone number, or are cut off
    by an edge.  They may be personal data in just the spellings that the network is to find, so they are no examples of
    plain text.  Dates and digits without separators, which are mostly order numbers and the like, are.
    """
    text, labels, free = "", [], 0
    for a, kind, b in [*spans, (len(part), "", len(part))]:
        if a < free:
            continue
        for m in _NUMBER.finditer(part, free, a):
            if (9 <= len(_digits(m[0])) < len(m[0]) and not _DATE.match(m[0])) or m.start() == 0 or m.end() == len(part):
                text, free = text + part[free:m.start()], m.end()
        text += part[free:a]
        labels += [0] * (len(text) - len(labels))
        if kind:
            text += _respelled(kind, part[a:b], rng) if rng else part[a:b]
            labels += [KINDS.index(kind) + 1] * (len(text) - len(labels))
        free = b
    return text, labels


def training_snippets(docs: DataFrame, text_col: str = "text") -> list[str]:
    """About ``SNIPPETS`` different pieces around personal data, a digit or an @ sign, and half as many without any.

    Up to half of the first are around matches of the patterns anywhere in the texts, as many of each kind.  Those with the
    lowest hashes are taken, so copies of a text count once.
    """
    near, none = len(KINDS), len(KINDS) + 1
    limits = [SNIPPETS // (2 * len(KINDS))] * len(KINDS) + [SNIPPETS, SNIPPETS // 2]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: list[set[tuple[bytes, str]]] = [set() for _ in limits]
        for b in batches:
            for _, texts in text_slices(b.column(0), 8 << 20):
                for text in texts.to_pylist():
                    number = zlib.crc32(text.encode())
                    spans, places = pattern_spans(text), []
                    for k, kind in enumerate(KINDS):
                        if starts := [a for a, found, _ in spans if found == kind]:
                            places.append((k, starts[number % len(starts)] - 40))
                    first = _MARKED.search(text)
                    places.append((near, first.start() - 40) if first else (none, number % max(len(text) - _SNIPPET, 1)))
                    for k, start in places:
                        part = text[max(start, 0):max(start, 0) + _SNIPPET]
                        lowest[k].add((hashlib.blake2b(part.encode(), digest_size=8).digest(), part))
                        if len(lowest[k]) > 4 * limits[k]:
                            lowest[k] = set(sorted(lowest[k])[:limits[k]])
        rows = [(k, *row) for k, found in enumerate(lowest) for row in sorted(found)[:limits[k]]]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.string()))],
                                         ["place", "h", "part"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("__text"))
    found = stored(texts.mapInArrow(draw, "place int, h binary, part string").distinct(), "snippets")
    taken = [[r.part for r in found.where(F.col("place") == k).orderBy("h", "part").limit(n).collect()] for k, n in enumerate(limits)]
    return [*dict.fromkeys(part for parts in taken[:none] for part in parts)][:SNIPPETS] + taken[none]


def fit_tagger(docs: DataFrame, text_col: str = "text", seed: int = 0, epochs: int = 10) -> SpanTagger | None:
    """Train on the ``training_snippets`` of the texts.

    Returns None if no text has personal data that the patterns find.
    """
    rng = np.random.default_rng(seed)
    x, y = [], []
    for part in training_snippets(docs, text_col):
        spans = pattern_spans(part)
        for again in range(2 if spans else 1):
            text, labels = (v[:_SNIPPET] for v in _labelled(part, spans, rng if again else None))
            x.append(np.pad(_symbols(text), (0, _SNIPPET - len(text)), constant_values=10))
            y.append(np.pad(np.array(labels, np.int64), (0, _SNIPPET - len(text))))
    if not any(v.any() for v in y):
        return None
    x, y = np.stack(x, 1), np.stack(y, 1)
    net, memory, n = SpanTagger.new(rng), {}, 0
    for epoch in range(epochs):
        order = rng.permutation(x.shape[1])
        for a in range(0, len(order), 64):
            part, n = order[a:a + 64], n + 1
            for name, g in net.gradients(x[:, part], y[:, part]).items():  # Adam
                value = getattr(net, name)
                m, v = memory.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
                m[:], v[:] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                value -= (0.02 * (1 - epoch / epochs) * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.999**n)) + 1e-8)).astype(np.float32)
    return net


def _plausible(kind: str, text: str) -> bool:
    """Whether what the network marked can be what it says."""
    if kind == "email":
        return "@" in text[1:-1] and not re.search(r"\s", text)
    if re.search(r"[^0-9 ()+./-]", text):
        return False
    digits = len(_digits(text))
    return {"ip": text.count(".") == 3 and _valid("ip", text) if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) else False,
            "card": 12 <= digits <= 19 and luhn(_digits(text)), "phone": 9 <= digits <= 15}[kind]


def tagged_spans(texts: list[str], net: SpanTagger) -> list[list[tuple[int, str, int]]]:
    """Spans that the network sees in each text, over all of its length."""
    symbols = _symbols("".join(texts))
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    step = WINDOW - OVERLAP
    many = np.where(size > 0, np.maximum(-(-(size - OVERLAP) // step), 1), 0)
    owner = np.repeat(np.arange(len(size)), many)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    start = begin[owner] + turn * step
    length = np.minimum(begin[owner] + size[owner] - start, WINDOW)
    views = np.lib.stride_tricks.sliding_window_view(np.append(symbols, np.full(WINDOW, 10, np.uint8)), WINDOW)
    labels = np.zeros(len(symbols) + WINDOW, np.uint8)
    at = np.arange(WINDOW)
    for a in range(0, len(start), 1024):
        x = views[start[a:a + 1024]]
        inside = at < length[a:a + 1024, None]
        found = net.decode(np.where(inside, x, 10))
        # Of the characters that two windows share, each has its half.
        mine = inside & ((at >= OVERLAP // 2) | (turn[a:a + 1024, None] == 0))
        mine &= (at < WINDOW - OVERLAP // 2) | (turn[a:a + 1024, None] == many[owner[a:a + 1024], None] - 1)
        labels[(start[a:a + 1024, None] + at)[mine]] = found[mine]
    labels = labels[:len(symbols)]
    first = np.zeros(len(symbols) + 1, bool)
    first[begin[size > 0]] = True
    edge = np.append(True, labels[1:] != labels[:-1])[:len(labels)] | first[:-1]
    cuts = np.append(np.flatnonzero(edge), len(labels))
    out: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    for i in np.flatnonzero(labels[cuts[:-1]]).tolist():
        a, b = int(cuts[i]), int(cuts[i + 1])
        t = int(np.searchsorted(begin, a, side="right")) - 1
        a, b = a - int(begin[t]), b - int(begin[t])
        kind, text = KINDS[labels[begin[t] + a] - 1], texts[t]
        while a < b and text[a] in " .,;:\n\t":
            a += 1
        while b > a and text[b - 1] in " .,;:\n\t":
            b -= 1
        out[t].append((a, kind, b))
    return out


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span, or each run of overlapping spans, replaced by the first one's kind."""
    out, free = [], 0
    for a, kind, b in spans:
        if a >= free:
            out += [text[free:a], f"[{kind.upper()}]"]
        free = max(free, b)
    return "".join(out) + text[free:]


def find_personal_data(docs: DataFrame, net: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text",
                       keep=(), masked: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the columns named in ``keep``, and ``patterns`` and ``spans``, arrays of
    ``(start, kind, end)``.  With ``masked`` comes a column ``masked``, the text with each span replaced by its kind.

    ``spans`` are all of ``patterns`` and what the network adds away from them, ordered by start and then
    kind; positions count code points, ends are exclusive.  A null or empty text has no spans; repeated rows give
    repeated results; other columns are ignored whatever their names; an empty table gives an empty result.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, part in text_slices(b.column(0), 8 << 20):
                texts = part.to_pylist()
                base = [pattern_spans(t) for t in texts]
                every = []
                for text, known, more in zip(texts, base, tagged_spans(texts, net) if net else [[]] * len(texts), strict=True):
                    new = [s for s in more if _plausible(s[1], text[s[0]:s[2]])
                           and all(s[2] <= a or e <= s[0] for a, _, e in known)]
                    every.append(sorted(known + new, key=lambda s: (s[0], KINDS.index(s[1]))) if new else known)
                columns = [pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in row] for row in rows], span)
                           for rows in (base, every)]
                if masked:
                    columns.append(pa.array([mask(t, row) for t, row in zip(texts, every, strict=True)], pa.string()))
                columns = [*[c.slice(first, len(texts)) for c in b.columns[1:]], *columns]
                yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])

    columns = [id_col, *keep]
    kinds = [docs.schema[c].dataType.simpleString() for c in columns]
    spans = "array<struct<start: bigint, kind: string, end: bigint>>"
    schema = ", ".join(f"c{i} {k}" for i, k in enumerate([*kinds, spans, spans, *["string"] * masked]))
    return (docs.select(F.col(text_col).alias("__text"), *[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)])
            .mapInArrow(run, schema).toDF(*columns, "patterns", "spans", *["masked"] * masked))
