"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns give the base spans. A character-level bidirectional LSTM with CRF transitions, trained from labelled
spans, adds what is written in other ways, such as ``name (at) example.org`` or a phone number without its country
code. Texts are cut into overlapping windows; each window is decoded, every character takes its tag from the window in
whose middle it lies, and spans are read from the joined tags.

A span of the tagger must still look like its kind (digits, check sum, parts), which needs an at sign or at least four
digits. Windows without either are not decoded, as nothing in them could be accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scalehouse.llm import tagger
from scalehouse.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
WIDTH = 64
HALF = WIDTH // 2

Span = tuple[int, int, int]  # start, index of the kind, end

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# no match starts inside a run of digits: if its first digit starts none, the others don't either
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OTHER_AT = re.compile(r"\s?[(\[]\s?at\s?[)\]]\s?", re.IGNORECASE)
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(number: str) -> bool:
    doubled = (int(d) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(d * 2 - 9 * (d > 4) for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    number = _digits(text)
    return 14 <= len(number) <= 19 and _luhn(number)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def base_spans(text: str) -> list[Span]:
    """All pattern matches that pass their check, by start, then kind."""
    found: list[Span] = []
    if "@" in text:
        # each address is read back from its at sign: the same matches, without trying every word of the text
        at, end = text.find("@"), 0
        while at >= 0:
            start = at
            while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            match = _EMAIL.match(text, start) if start < at else None
            if match:
                found.append((start, 0, match.end()))
                end = match.end()
            at = text.find("@", max(at + 1, end))
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


# --- the tagger -------------------------------------------------------------------------------------------------------

_CLASSES = np.full(256, 3, np.int64)  # 3: any other character; letters are 1 and 2, all digits 4
_CLASSES[[*range(ord("a"), ord("z") + 1)]] = 1
_CLASSES[[*range(ord("A"), ord("Z") + 1)]] = 2
_CLASSES[[*range(ord("0"), ord("9") + 1)]] = 4
for _k, _c in enumerate(" @.-_+()[]:/,%\n\"#=|"):
    _CLASSES[ord(_c)] = 5 + _k
_CLASSES[[ord("t"), ord("T")]] = 5 + _k + 1
_CLASSES[0] = 0


def _classes(points: np.ndarray) -> np.ndarray:
    return _CLASSES[np.where(points < 256, points, 255)]


def labelled_examples(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows with labelled spans, written from made-up words, addresses and numbers.

    About half hold personal data in one of its usual spellings; the rest hold look-alikes such as dates, prices,
    versions, order numbers and keys, which stay unlabelled.
    """
    rng = np.random.default_rng(seed)
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("aeiourstnlmdché"), rng.integers(1, 10)))
    pick = lambda *options: options[rng.integers(len(options))]

    def personal() -> tuple[int, str]:
        kind = int(rng.integers(4))
        if kind == 0:
            name = word() + pick("", "." + word(), number(2), "." + number(2))
            return kind, name + pick("@", "@", "@", " (at) ", "(at)", " [at] ") + word() + pick("", number(1), "-" + word()) + "." + pick("com", "org", "example.net", "fr")
        if kind == 1:
            return kind, ".".join(str(rng.integers(0, 256)) for _ in range(4))
        if kind == 2:
            gap = pick("", " ", "-", ".")
            return kind, gap.join(number(4) for _ in range(4))
        return kind, pick(f"+{number(1)} ", f"+{number(2)} ", "", "") + pick(f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"{number(3)}.{number(3)}.{number(4)}")

    def similar() -> str:
        return pick(
            f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(2)}:{number(2)}:{number(2)}", f"${number(3)},{number(3)}.{number(2)}",
            f"v{number(1)}.{number(2)}.{number(1)}", f"{number(1)}.{number(2)}", number(int(rng.integers(1, 13))), "@" + word(), f"#{number(6)}",
            "".join(rng.choice(list("0123456789abcdef"), rng.integers(16, 41))), f'"{word()}{number(5)}{word()}"', f"{number(4)}, {number(4)}, {number(3)}", f"{number(2)} {number(2)} {number(2)}",
        )

    codes, tags = np.zeros((count, WIDTH), np.int64), np.zeros((count, WIDTH), np.int64)
    for row in range(count):
        text, marks = "", []
        while len(text) < 3 * WIDTH:
            text += pick(" ", " ", " ", "\n", ", ", "### ", "!! ", " | ", ": ", '"')
            draw = rng.random()
            if draw < 0.12:
                kind, value = personal()
                marks.append((len(text), kind, len(text) + len(value)))
                text += value
            else:
                text += similar() if draw < 0.24 else pick(str, str.capitalize, str.upper)(word())
        label = np.zeros(len(text), np.int64)
        for start, kind, end in marks:
            label[start:end] = 2 + 2 * kind
            label[start] = 1 + 2 * kind
        start = int(rng.integers(0, len(text) - WIDTH))
        codes[row] = _classes(np.frombuffer(text.encode("utf-32-le"), np.uint32))[start:start + WIDTH]
        tags[row] = label[start:start + WIDTH]
    return codes, tags


@lru_cache(maxsize=1)
def trained_tagger(examples: int = 4_000, epochs: int = 6, hidden: int = 16) -> tagger.Weights:
    """The tagger fitted to ``examples`` labelled windows; always the same for the same arguments."""
    codes, tags = labelled_examples(examples)
    return tagger.train(tagger.create(int(_CLASSES.max()) + 1, 1 + 2 * len(KINDS), hidden), codes, tags, epochs)


def _accepted(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a span of the tagger looks like its kind and isn't part of a longer word or number."""
    value = text[start:end]
    if (start and text[start - 1].isalnum() and value[0].isalnum()) or (end < len(text) and text[end].isalnum()):
        return False
    if kind == 0:
        name, *domain = value.split("@") if "@" in value else _OTHER_AT.split(value)
        return len(domain) == 1 and bool(_LOCAL.match(name) and re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", domain[0]))
    if kind == 1:
        return bool(_IP.fullmatch(value)) and _is_ip(value)
    if any(c.isalpha() for c in value):
        return False
    # a bare run of digits is as likely an order number, so a phone number needs its usual groups
    return _is_card(value) if kind == 2 else _is_phone(value) and len(re.findall(r"[0-9]+", value)) >= 3


def tagged_spans(texts: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """Spans found by the tagger in whole texts."""
    places, windows, points_of = [], [], []
    for row, text in enumerate(texts):
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        points_of.append(points)
        digit = np.flatnonzero((points - np.uint32(48)) < 10)
        marks = np.flatnonzero(points == 64)
        if "(" in text or "[" in text:
            marks = np.concatenate([marks, [m.start() for m in _OTHER_AT.finditer(text)]]).astype(np.int64)
        if len(digit) < 4 and not len(marks):
            continue
        blocks = -(-len(points) // HALF) + 1
        digits, marked = np.bincount(digit // HALF, minlength=blocks), np.bincount(marks // HALF, minlength=blocks)
        digits, marked = (n + np.append(n[1:], 0) for n in (digits, marked))
        # a window of digits alone lies in a number too long for any kind
        for k in np.flatnonzero((digits + 4 * marked >= 4) & (digits < WIDTH)):
            window = np.zeros(WIDTH, np.uint32)
            part = points[k * HALF:k * HALF + WIDTH]
            window[:len(part)] = part
            windows.append(window)
            places.append((row, int(k)))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    codes = _classes(np.stack(windows))
    tags = np.concatenate([tagger.decode(weights, codes[k:k + 4096]) for k in range(0, len(codes), 4096)])
    joined: dict[int, np.ndarray] = {}
    quarter = HALF // 2
    # the middle of each window decides; its outer quarters only count where no other window covers them
    for middle in (False, True):
        for (row, k), tag in zip(places, tags):
            if row not in joined:
                joined[row] = np.zeros(len(points_of[row]) + 2 * WIDTH, np.int64)
            a, b = (quarter, WIDTH - quarter) if middle else (0, WIDTH)
            joined[row][k * HALF + a:k * HALF + b] = tag[a:b]
    for row, tag in joined.items():
        kind = np.where(tag > 0, (tag + 1) // 2, 0)
        begins = (kind > 0) & ((np.append(0, kind[:-1]) != kind) | (tag % 2 == 1))
        ends = (kind > 0) & ((np.append(kind[1:], 0) != kind) | np.append(begins[1:], False))
        for start, end in zip(np.flatnonzero(begins).tolist(), np.flatnonzero(ends).tolist()):
            k = int(kind[start]) - 1
            if end < len(texts[row]) and _accepted(texts[row], k, start, end + 1):
                found[row].append((start, k, end + 1))
    return found


def all_spans(texts: list[str], weights: tagger.Weights) -> list[tuple[list[Span], list[Span]]]:
    """Per text its base spans, and these together with the tagger's spans that overlap none of them."""
    result = []
    for text, more in zip(texts, tagged_spans(texts, weights)):
        base = base_spans(text) if any("0" <= c <= "9" for c in text) or "@" in text else []
        added = [s for s in more if all(s[2] <= b[0] or s[0] >= b[2] for b in base)]
        result.append((base, sorted(base + added)))
    return result


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole ``text`` (null: none).

    Returns doc_id, base and spans: arrays of (kind, start, end) in code points, end exclusive, by start, then kind. ``base``
    holds the pattern matches, ``spans`` also what the tagger adds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_tagger())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for batch in text_slices(batches):
            found = all_spans([t or "" for t in batch["text"].to_pylist()], shared.value)
            columns = [pa.array([named(f[k]) for f in found], _SPANS) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind in angle brackets; other columns stay. Null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    at = docs.columns.index("text")

    def masked(text: str, spans: list[Span]) -> str:
        parts, end = [], 0
        for start, kind, stop in spans:
            if start >= end:
                parts += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column(at).to_pylist()
            found = all_spans([t or "" for t in texts], shared.value)
            new = pa.array([t if t is None else masked(t, f[1]) for t, f in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays([new if k == at else c for k, c in enumerate(batch.columns)], names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
