"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain rules find what is written the usual way. A character-level tagger adds what
is written another way, such as a phone number without its plus sign. It learns
from the rules' own findings, some of them rewritten, and never takes away what the
rules found. Anything of these four kinds holds a digit or an at sign, so the tagger
reads windows around those, wherever in a text they are. Windows overlap by half:
a span is taken from the window that shows most on both sides of it, and of
overlapping spans the one seen best stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.llm.character_tagger import BEYOND, CharacterTagger, character_codes
from handsetiq.llm.columns import column, text_or_empty

KINDS = ("email", "ip", "card", "phone")
WIDTH = 96
#: The tagger learns from at most so many windows, of a sample of about so many documents.
TRAINING_WINDOWS, TRAINING_DOCUMENTS = 4000, 50_000
WINDOWS_AT_ONCE = 512

SIGNAL = re.compile("[0-9@]")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Numbers start where a run of digits starts, so that long runs are read once only.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_plausible(kind: int, text: str) -> bool:
    """Whether the numbers in a span can belong to its kind."""
    if KINDS[kind] == "email":
        return "@" in text
    digits = digits_of(text)
    if KINDS[kind] == "ip":
        parts = [p.lstrip("0") or "0" for p in re.findall("[0-9]+", text)]
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if KINDS[kind] == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of everything written like one of the kinds, whatever its numbers."""
    spans = [(0, *found) for found in _emails(text)]
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text)]
    return spans


def rule_spans(text: str) -> list[Span]:
    """The pattern spans whose numbers are plausible."""
    return [s for s in pattern_spans(text) if s[0] == 0 or is_plausible(s[0], text[s[1] : s[2]])] if SIGNAL.search(text) else []


def windows(text: str) -> Iterator[int]:
    """Starts of the overlapping windows that cover every digit and at sign with half a window on either side."""
    step, last = WIDTH // 2, -1
    for signal in SIGNAL.finditer(text):
        block = signal.start() // step
        for b in range(max(block - 1, last + 1), block + 1):
            yield b * step
            last = b


def window_codes(text: str, starts: list[int]) -> np.ndarray:
    codes = np.concatenate([character_codes(text), np.full(WIDTH, BEYOND, np.uint8)])
    return np.stack([np.concatenate([np.full(max(-s, 0), BEYOND, np.uint8), codes[max(s, 0) : s + WIDTH]]) for s in starts])


# Tags: 0 for other text, then for each kind one for its first character and one for the others.
def _tags(spans: list[Span], start: int) -> np.ndarray:
    tags = np.zeros(WIDTH, np.int8)
    for kind, a, b in spans:
        if a < start + WIDTH and b > start:
            tags[max(a - start, 0) : b - start] = 2 * kind + 2
            if a >= start:
                tags[a - start] = 2 * kind + 1
    return tags


def _spans(tags: np.ndarray) -> Iterator[Span]:
    """Tagged runs that lie inside a window, not cut by its edges."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0) != 0)
    start = kind = None
    for at in edges.tolist():
        tag = int(tags[at]) if at < len(tags) else 0
        if start is not None and tag != 2 * kind + 2:
            if start > 0 and at < len(tags):
                yield kind, start, at
            start = None
        if tag % 2:
            start, kind = at, tag // 2


def rewritten(text: str, spans: list[Span], rnd: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its spans written in other ways that people use, and where they are now."""
    parts, moved, done, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < done:
            continue
        found, other = text[start:end], int(rnd.integers(3))
        if KINDS[kind] == "email":
            found = found.replace("@", (" @ ", "[@]", " @")[other])
        elif KINDS[kind] == "ip":
            found = found.replace(".", ("[.]", " . ", ",")[other])
        elif KINDS[kind] == "card":
            digits = digits_of(found)
            found = (".", "/", "  ")[other].join(digits[i : i + 4] for i in range(0, len(digits), 4))
        else:
            found = (found[1:], "00" + found[1:], found[1:].replace(" ", "/"))[other]
        parts += [text[done:start], found]
        length += start - done
        moved.append((kind, length, length + len(found)))
        length, done = length + len(found), end
    return "".join([*parts, text[done:]]), moved


def labelled_spans(text: str) -> list[Span]:
    """Spans to learn from. Digits of a card's length count as a card: the check sum is tested afterwards."""
    found = [(k, a, b) for k, a, b in pattern_spans(text) if (13 <= len(digits_of(text[a:b])) <= 19 if k == 2 else is_plausible(k, text[a:b]))]
    taken: list[Span] = []
    for span in sorted(found, key=lambda s: (s[0] == 2, s[1])):
        if all(span[2] <= a or span[1] >= b for _, a, b in taken):
            taken.append(span)
    return taken


def train_tagger(snippets: list[str], steps: int = 250, seed: int = 3) -> CharacterTagger | None:
    """A tagger fitted on snippets of text, as they are and rewritten; None if they hold no personal data."""
    rnd, codes, tags = np.random.default_rng(seed), [], []
    for text in snippets:
        spans = labelled_spans(text)
        for version, held in [(text, spans), *([rewritten(text, spans, rnd) for _ in range(2)] if spans else [])]:
            start = int(rnd.integers(-WIDTH // 4, max(len(version) - 3 * WIDTH // 4, 0) + 1))
            codes.append(window_codes(version, [start])[0])
            tags.append(_tags(held, start))
    if not any(t.any() for t in tags):
        return None
    return CharacterTagger(2 * len(KINDS) + 1).fit(np.stack(codes), np.stack(tags), steps, seed=seed)


def add_tagged(texts: list[str], found: list[list[Span]], tagger: CharacterTagger) -> None:
    """Add to the spans of each text what the tagger finds beside them."""
    places = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
    seen: dict[int, list[tuple[int, Span]]] = {}
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[at : at + WINDOWS_AT_ONCE]
        codes = np.concatenate([window_codes(texts[i][max(s, 0) : s + WIDTH], [min(s, 0)]) for i, s in part])
        for (i, s), tags in zip(part, tagger.decode(codes)):
            for kind, a, b in _spans(tags):
                span = (kind, s + a, min(s + b, len(texts[i])))
                if is_plausible(kind, texts[i][span[1] : span[2]]):
                    seen.setdefault(i, []).append((-min(a, WIDTH - b), span))
    for i, spans in seen.items():
        taken: list[tuple[int, int]] = []
        for a, b in sorted((a, b) for _, a, b in found[i]):
            if taken and a < taken[-1][1]:
                a, b = taken[-1][0], max(b, taken.pop()[1])
            taken.append((a, b))
        for _, (kind, a, b) in sorted(spans):
            near = bisect_left(taken, (a, b))
            if all(b <= c or a >= d for c, d in taken[max(near - 1, 0) : near + 1]):
                insort(taken, (a, b))
                found[i].append((kind, a, b))



def training_snippets(docs: DataFrame, key: str, text: str) -> list[str]:
    """Pieces of text around digits and at signs, of a bounded share of all documents chosen by hash."""
    count = docs.count()
    sample = docs.where(F.pmod(F.xxhash64(column(key), F.lit(5)), F.lit(-(-count // TRAINING_DOCUMENTS) or 1)) == 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content in batch.column(0).to_pylist():
                # Every other window, and at most 8 from one document.
                starts = list(windows(content))[::2][:8] if SIGNAL.search(content) else []
                found += [content[max(s - WIDTH // 4, 0) : s + 5 * WIDTH // 4] for s in starts]
            yield pa.record_batch({"snippet": pa.array(found, pa.string())})

    snippets = sample.select(text_or_empty(text).alias("text")).mapInArrow(cut, "snippet string").distinct()
    return [r[0] for r in snippets.orderBy(F.xxhash64("snippet"), "snippet").limit(TRAINING_WINDOWS).collect()]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``base`` and ``spans``, each an array of (kind, start, end).

    ``base`` holds what the rules find, ``spans`` that and what the tagger adds.
    Positions count characters, and ends are exclusive. Spans of one kind don't
    overlap; a card number may lie inside a phone number. Null and empty texts have
    no spans, repeated rows give repeated results, other columns are ignored, and an
    empty table gives an empty result. The tagger is fitted anew on a bounded sample
    of the documents; if it holds no personal data, the rules alone decide.
    """
    tagger = train_tagger(training_snippets(docs, key, text))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda found: pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)] for spans in found], span)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [rule_spans(t) for t in texts]
            base = as_rows(found)
            if tagger:
                add_tagged(texts, found, tagger)
            yield pa.record_batch([batch.column(0), base, as_rows(found)], ["key", "base", "spans"])

    rows = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    found = rows.mapInArrow(find, f"key {dict(rows.dtypes)['key']}, base {spans}, spans {spans}")
    return found.withColumnRenamed("key", key)
