"""Personal data: the rules against plain patterns, the tagger on text it hasn't seen. All names and numbers are made up."""

import random
import re
import time

import numpy as np

from handsetiq.llm import personal_data as pii
from handsetiq.llm.character_tagger import CharacterTagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DOCS = "doc_id long, text string, key string, spans string"


def plain_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                found.append((list(PATTERNS).index(kind), *m.span()))
    return found


def sentences(count, seed):
    """Made-up sentences, half of them with an invented contact in it."""
    rnd = random.Random(seed)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))

    def card():
        body = "4" + digits(14)
        return next(body + c for c in "0123456789" if pii.passes_luhn(body + c))

    contacts = [
        lambda: f"{rnd.choice(['ann', 'li.wei', 'jo'])}{digits(2)}@{rnd.choice(['mail', 'post'])}{digits(1)}.example.com",
        lambda: ".".join(str(rnd.randrange(256)) for _ in range(4)), card, lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        lambda: f"version {digits(1)}.{digits(1)}", lambda: f"in {digits(4)}",
    ]
    words = lambda: " ".join(rnd.choice(["the", "letter", "arrived", "late", "again", "über", "river"]) for _ in range(rnd.randrange(4, 14)))
    return [f"{words()} {rnd.choice(contacts)()} {words()}." for _ in range(count)]


def test_rules_match_plain_patterns():
    rnd = random.Random(4)
    pieces = ["a.b@c.d", "@", "+1 ", "1.2.3.4", "256.1.1.1.7", "4111 1111-1111 1111", "5", " ", "-", "(20)", "..", "é", "x_%", "+49 (30) 123456", "00", "\n"]
    for _ in range(4000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randrange(12)))
        assert sorted(pii.rule_spans(text)) == sorted(plain_spans(text)), text


def test_long_runs_take_linear_time():
    started = time.monotonic()
    for unit in ("1", "a", "@", "+1 ", "a@b", "1 ", "0"):
        assert pii.rule_spans("7" + unit * 400_000) == []
    assert len(pii.rule_spans("1." * 400_000)) == 100_000
    assert time.monotonic() - started < 60


def test_tagger_gradients():
    rnd, tagger = np.random.default_rng(0), CharacterTagger(4, 5, 6, dtype=np.float64)
    tagger.weights["moves"] = rnd.normal(size=(4, 4))
    codes, tags = rnd.integers(98, size=(3, 7)), rnd.integers(4, size=(3, 7))
    _, gradients = tagger.loss_and_gradients(codes, tags)
    for name, weights in tagger.weights.items():
        place = (codes[0, 2], 1) if name == "letters" else tuple(rnd.integers(n) for n in weights.shape)
        value, losses = weights[place], []
        for moved in (value + 1e-6, value - 1e-6):
            weights[place] = moved
            losses.append(tagger.loss_and_gradients(codes, tags)[0])
        weights[place] = value
        assert abs((losses[0] - losses[1]) / 2e-6 - gradients[name][place]) < 1e-6, name


def test_tagger_finds_other_spellings_in_new_text():
    tagger, rnd = pii.train_tagger(sentences(600, 1)), np.random.default_rng(5)
    there = hit = extra = 0
    for text in sentences(300, 2):
        spans = pii.rule_spans(text)
        ordinary = [list(spans)]
        pii.add_tagged([text], ordinary, tagger)
        extra += len(ordinary[0]) - len(spans)
        other, moved = pii.rewritten(text, pii.labelled_spans(text), rnd)
        found = [pii.rule_spans(other)]
        pii.add_tagged([other], found, tagger)
        there, hit = there + len(moved), hit + len(set(moved) & set(found[0]))
    assert there > 150 and hit / there > 0.7 and extra <= 3


def test_whole_table(spark):
    texts = sentences(300, 3) + ["", None, "no data here", "word " * 50_000 + "ann01@mail.example.com" + " word" * 50_000, "퟿@\U0001f600 1@2.3"]
    rows = [(i, t, "k", "s") for i, t in enumerate(texts)] + [(None, texts[0], "k", "s"), (0, texts[0], "k", "s")]
    found = pii.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    as_spans = lambda spans: [(pii.KINDS.index(s["kind"]), s["start"], s["end"]) for s in spans]
    for r in found:
        assert as_spans(r["base"]) == sorted(plain_spans(texts[r["doc_id"] or 0] or ""))
        assert set(as_spans(r["base"])) <= set(as_spans(r["spans"]))
    for none in ([], [(1, "nothing personal", "", "")]):
        assert [r["spans"] for r in pii.find_personal_data(spark.createDataFrame(none, DOCS)).collect()] == [[]] * len(none)
