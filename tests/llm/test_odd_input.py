"""Corpus operators on input that breaks naive code. All rows are made up."""

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from handsetiq.llm import neighbours, repeated_passages, simhash, tool_calls, word_tokens
from handsetiq.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_broken_tool_messages_are_malformed(spark):
    """Chat text that was cut off or corrupted on purpose."""
    deep = '{"id":"d","x":' + "[" * 5000 + "]" * 5000 + "}"
    broken = ['{"id":"a","x":"\\ud83d"}', deep, '{"id":"n","x":NaN}', '{"id":"i","x":1e999}', '{"id":"c","x":', "[1]", "", None]
    rows = [(1, i, "call", t) for i, t in enumerate(broken)] + [(1, 100 + i, "result", t) for i, t in enumerate(broken)] + [(1, 99, "user", "fine")]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {}).collect()
    assert len(found) == len(rows) and {r["status"] for r in found if r["role"] != "user"} == {"malformed"}
    assert all(json.loads(r["message"]) for r in found)
    fine = tool_calls.parsed_object('{"id":"\\ud83d\\ude00","n":[1.5,{"m":-0.0}]}')
    assert fine == {"id": "\U0001f600", "n": [1.5, {"m": -0.0}]}


def test_nearest_vectors_by_rank_score_and_key(spark):
    """With few rows every leaf is searched, so the answer is exact; equal vectors are ranked by key."""
    rnd = np.random.default_rng(8)
    vectors = rnd.normal(size=(60, 5)).round(1)
    vectors[40:] = vectors[:20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-1, None), (-2, [0.0] * 5), (-3, [float("nan")] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_by_inner_product(frame, F.col("vec_id") % 7 == 0, neighbours=6).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 60, 7):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:6]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [w[:3] for w in want]
    assert np.allclose([r["score"] for r in found], [w[3] for w in want], rtol=0, atol=1e-12)
    assert neighbours.nearest_by_inner_product(frame.limit(0), F.lit(True)).collect() == []


def test_fragments_do_not_depend_on_pieces(monkeypatch):
    rnd = np.random.default_rng(2)
    texts = [rnd.integers(97, 101, n).astype(np.uint8) for n in (700, 0, 49, 50, 1300, 3)]
    data, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])

    def strings():
        text, first, count, place, anchor = repeated_passages.fragments(data, ends)
        return {(t, f + i, p - i, a) for t, f, n, p, a in zip(*(x.tolist() for x in (text, first, count, place, anchor))) for i in range(n)}

    whole = strings()
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 64)
    assert strings() == whole and len(whole) == 651 + 1 + 1251


def test_merged_spans():
    spans = np.array([[5, 9], [0, 3], [3, 4], [6, 7], [20, 30], [8, 12]])
    assert repeated_passages.merged_spans(spans) == [(0, 4), (5, 12), (20, 30)] and repeated_passages.merged_spans(spans[:0]) == []


def test_texts_are_encoded_together_up_to_a_size(monkeypatch):
    sizes = lambda texts: [part.num_rows for part in word_tokens.slices(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}))]
    assert sizes(["a b"] * 5000) == [5000] and sizes([]) == []
    monkeypatch.setattr(word_tokens, "SLICE_BYTES", 10)
    assert sizes(["abcdef", None, "abcdef", "", "x" * 50, "y"]) == [3, 2, 1]


def test_long_text_is_encoded_in_pieces(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one two, three\nfour " * 40, "x" * 90, None, "", "a " * 31]
    whole = word_tokens.WordTokenizer(path, 2).encode(texts)
    monkeypatch.setattr(word_tokens, "PIECE", 30)
    assert word_tokens.WordTokenizer(path, 2).encode(texts) == whole
    with pytest.raises(ValueError, match="word by word"):
        word_tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)


def test_new_words_are_encoded_many_at_once(monkeypatch):
    class Counting:
        def __init__(self, tokenizer):
            self._tokenizer, self.texts = tokenizer, 0

        def __getattr__(self, name):
            def encode(texts, **options):
                self.texts += len(texts)
                return getattr(self._tokenizer, name)(texts, **options)

            return encode

    encoder = word_tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    plain, encoder._tokenizer = encoder._tokenizer, Counting(encoder._tokenizer)
    # Made-up words, some with characters that the vocabulary composes, splits or drops.
    texts = [" ".join(f"w{i}x{i * j}" for j in range(50)) for i in range(40)] + ["e\u0301 \u0344a \u0130s\t\u0958  \u200b\n\u1e9b\u0323 it's<|endoftext|>so", "\t", " ", ""]
    want = [np.array([*found.ids, 2], np.uint32).tobytes() for found in plain.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want and 0 < encoder._tokenizer.texts < 40
    known = encoder._tokenizer.texts
    assert encoder.encode(texts[::-1]) == want[::-1] and encoder._tokenizer.texts == known
    monkeypatch.setattr(word_tokens, "REMEMBERED_WORDS", 10)
    for text, ids in zip(texts * 2, want * 2):
        assert encoder.encode([text]) == [ids]


def test_exact_copies_match_brute_force(spark):
    rnd = np.random.default_rng(6)
    rows = [(i, "".join(rnd.choice(["a", "b", " ", "\t", "é"], size=rnd.integers(0, 5)))) for i in range(200)] + [(200, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = {}
    for i, t in rows:
        groups.setdefault(plain[i], []).append((-len(t or ""), i))
    want = {(i, min(groups[p])[1], len(groups[p]), min(groups[p])[1] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in plain.items()}
    assert {tuple(r) for r in exact_duplicates(frame).collect()} == want
    assert {r["doc_id"] for r in drop_exact_duplicates(frame).collect()} == {w[1] for w in want}


def test_fingerprints_match_bit_by_bit_count(spark):
    import xxhash

    texts = ["One two THREE four five", "one two", "", "É é\tx y\nz", "a a a a a a"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint_of(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", i, i) for i in range(50)], "doc_id long, text string, source string, Copy int, `a.b` int")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and all(r["doc_id"] == r["Copy"] == r["a.b"] for r in mixed.collect())


def test_pipeline_from_start_to_end(spark, tmp_path):
    text = lambda i: " ".join(f"word{(i * 31 + j * j) % 997}" for j in range(40)) + (" you awful idiot" if i % 4 == 0 else "")
    rows = [(i, text(i), "en", "web" if i % 3 else "book", 1) for i in range(200)]
    rows += [(1000 + i, text(i) + "  ", "en", "web", 1) for i in range(1, 40, 2)] + [(2000, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert sum(i % 4 != 0 for i in kept) > 60 and sum(i % 4 == 0 for i in kept if i < 200) < 10
    # Of two copies, the one with more white space is the longer and stays.
    assert not kept & set(range(1, 40, 2)) and kept & {1000 + i for i in range(1, 40, 2)}
