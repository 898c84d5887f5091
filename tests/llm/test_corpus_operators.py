"""Corpus operators against brute-force versions and round trips on small made-up rows, odd ones included."""

import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from handsetiq.llm import neighbours, repeated_passages, simhash, token_files, tool_calls, toxicity, warc
from handsetiq.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from handsetiq.llm.mixing import mix_sources
from handsetiq.llm.packing import pack_documents
from handsetiq.session import new_work_dir

DOCS = "doc_id long, text string, row string, key string"
PASSAGE = "this made up passage is long enough to be found again in several other texts of the table"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], DOCS)


def odd_documents(spark):
    words = " ".join(f"word{i % 97}x{i % 13}" for i in range(6000))
    texts = [(1, "a b  c"), (2, "a b c "), (2, "a b c "), (3, None), (4, ""), (None, "alone"), (5, words), (6, "é" * 60), (7, PASSAGE), (8, "start " + PASSAGE + " end"), (9, PASSAGE)]
    return documents(spark, texts), texts


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(text):
    return np.array(Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_exact_duplicates(spark):
    docs, texts = odd_documents(spark)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()}
    assert {(1, 1, 3, True), (2, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False), (None, None, 1, True), (7, 7, 2, True), (9, 7, 2, False)} <= got
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 7
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_simhash_groups(spark):
    base = np.random.default_rng(1).integers(0, 1 << 62, 40)
    values = sorted({int(b) ^ flip for b in base for flip in (0, 1, 3, 7, 15, 1 << 40, 5 << 20)})
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links.collect():
        parent[find(a)] = find(b)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                assert find(a) == find(b)
    docs, texts = odd_documents(spark)
    got = simhash.near_duplicates(docs)
    found = {(r["doc_id"], r["component_id"]) for r in got.collect()}
    assert got.count() == len(texts) and {(3, 3), (4, 3), (7, 7), (9, 7), (2, 1)} <= found
    assert simhash.drop_near_duplicates(docs).count() == len({r["component_id"] for r in got.collect()})


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    mixed = mix_sources(docs, weights={"a": 3.0, None: 1.0, "unused": 5.0}, epochs=2)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", None}
    assert math.isclose(counts["a"], 9000, rel_tol=0.06) and math.isclose(counts[None], 3000, rel_tol=0.1)
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(spark):
    docs, texts = odd_documents(spark)
    pieces = pack_documents(docs.where("doc_id != 2"), vocabulary(), 2, capacity=256, slack=4).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for key, text in texts:
        if key not in (None, 2):
            assert b"".join(bytes(p["ids"]) for p in sorted(by_doc[key], key=lambda p: p["start"])) == encoded(text).tobytes()
    for sequence in by_sequence.values():
        ends = np.cumsum([p["length"] for p in sorted(sequence, key=lambda p: p["offset"])])
        assert ends[-1] <= 256 and [p["offset"] for p in sorted(sequence, key=lambda p: p["offset"])] == [0, *ends[:-1].tolist()]


def test_pipeline_ends_with_training_sequences(spark):
    docs, texts = odd_documents(spark)
    pieces = corpus_pipeline.pack(spark, docs.where("doc_id in (1, 5, 6)"), "").collect()
    for key, text in texts:
        if key in (1, 5, 6):
            own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
            assert b"".join(bytes(p["ids"]) for p in own) == encoded(text).tobytes()
    assert all(p["ids_crc32"] == zlib.crc32(p["ids"]) for p in pieces)


def test_token_files_round_trip(spark):
    docs, texts = odd_documents(spark)
    path = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, vocabulary(), 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    keys = [r["key"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert sorted(zlib.crc32(r["ids"]) for r in rows) == sorted(zlib.crc32(encoded(t).tobytes()) for _, t in texts)
    assert [bytes(r["ids"]) for r in token_files.read_token_files(spark, path, [5]).collect()] == [encoded(texts[6][1]).tobytes()]


def test_repeated_passages(spark):
    docs, texts = odd_documents(spark)
    got = {(r["doc_id"], r["n_removed"], bytes(r["kept"]).decode()) for r in repeated_passages.remove_repeated_passages(docs, parts=3).collect()}
    assert {(7, 0, PASSAGE), (8, len(PASSAGE), "start  end"), (9, len(PASSAGE), ""), (3, 0, ""), (None, 0, "alone"), (6, 0, "é" * 60)} <= got


def without_repeats(texts):
    """Bytes removed, runs of them, and the bytes left of every text, by comparing all strings."""
    seen, want = {}, {}
    for i, text in texts:
        data = text.encode()
        starts = [at for at in range(len(data) - 49) if seen.get(data[at : at + 50], i) < i]
        for at in range(len(data) - 49):
            seen.setdefault(data[at : at + 50], i)
        gone = {b for at in starts for b in range(at, at + 50)}
        want[i] = (len(gone), sum(b - 1 not in gone for b in gone), bytes(b for at, b in enumerate(data) if at not in gone))
    return want


def test_repeated_passages_match_brute_force(spark):
    """Made-up texts that share phrases of all lengths, some periodic."""
    random = np.random.default_rng(8)
    phrases = ["".join(random.choice(list("ab é"), n)) for n in random.integers(5, 90, 12)] + ["ab" * 40, "a" * 70]
    texts = [(i, "".join(random.choice(phrases, random.integers(1, 8)))) for i in range(60)]
    got = repeated_passages.remove_repeated_passages(documents(spark, texts), parts=3).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == without_repeats(texts)


def test_a_passage_in_most_texts_is_spread_over_tasks(spark):
    """Made-up texts that hold one passage, each between words of its own."""
    random = np.random.default_rng(5)
    words = lambda: "".join(random.choice(list("abcdefgh "), 60))
    texts = [(i, words() + PASSAGE + words()) for i in range(8000)]
    docs = documents(spark, texts).repartition(4)
    got = repeated_passages.remove_repeated_passages(docs, parts=40).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == without_repeats(texts)
    rows = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("row"), F.encode("text", "UTF-8").alias("bytes"))
    sizes = [r["size"] for r in repeated_passages.dealt_fragments(rows, rows, 40).groupBy("part").agg(F.sum(F.length("held") + F.length("settled")).alias("size")).collect()]
    assert len(sizes) == 40 and max(sizes) < 2 * np.median(sizes)


def test_archives_round_trip(spark):
    long = "<p>" + "made up page " * 20
    pages = spark.createDataFrame([(3, "u", long), (1, "u\r\nX: y", long), (2, None, None), (4, "v", "short"), (5, "v", "short")], "page_id long, url string, html string")
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.page_records(pages), path)
    rows = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == 5 and bytes(rows["<urn:page:1>"]["payload"]).decode() == long
    assert (rows["<urn:page:3>"]["record_type"], rows["<urn:page:3>"]["refers_to"], rows["<urn:page:3>"]["payload_bytes"]) == ("revisit", "<urn:page:1>", len(long))
    only = warc.read_archives(spark, path).where("record_type = 'revisit'")
    assert [r["record_id"] for r in only.collect()] == ["<urn:page:3>"]
    assert "Filter" not in only._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(4)
    data = random.normal(size=(600, 12)) * random.uniform(0.5, 2, (600, 1))
    data[100:180] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (None, [1.0] * 12)]
    got = neighbours.nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        scores = (data * data[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        hits += len(found[q] & set(order))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.95 * 600


def test_toxicity_held_out(spark):
    """Made-up insults among neutral words; the held-out texts misspell them."""
    random = np.random.default_rng(0)
    neutral = [f"{a}{b}" for a in ("lam", "sor", "tin", "vel", "mup") for b in ("ane", "ort", "il", "edo", "ust")]
    write = lambda insult: " ".join(random.permutation([*random.choice(neutral, 40), *([insult] * 3 if insult else [])]))
    rows = [(i, write("blockhead" if i % 3 == 0 else None)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(spark, rows), labels)
    bad, good = [model.score(write("bl0ckhead")) for _ in range(30)], [model.score(write(None)) for _ in range(30)]
    assert min(bad) > max(good) and np.mean(np.array(good) < 0.5) == 1 and 0 <= model.score(None) <= 1


def test_tool_calls(spark):
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    turns = [(1, 0, "user", "hi"), (1, 1, "call", '{"id":"x","name":"add","arguments":{"a":1}}'), (1, 2, "call", '{"id":"y","name":"add","arguments":{"a":"1"}}'), (1, 3, "result", '{"id":"x","content":2}'), (1, 4, "result", '{"id":"z"}'), (1, 5, "call", "no json"), (None, None, None, None)]
    got = {r["turn"]: r for r in tool_calls.link_tool_calls(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tools).collect()}
    assert [got[t]["status"] for t in (0, 1, 2, 3, 4, 5)] == [None, "linked", "invalid", "linked", "orphan", "malformed"]
    assert got[3]["after"] == 1 and got[1]["message"] == '{"arguments":{"a":1},"id":"x","name":"add","role":"call"}'


def test_tool_results_follow_calls_stored_after_them(spark):
    """Made-up turns in which a result was stored before its call."""
    turns = [(1, 5, "result", '{"id":"x","content":2}'), (1, 7, "user", "hi"), (1, 8, "call", '{"id":"x","name":"add","arguments":{}}'), (1, 9, "user", "thanks")]
    got = tool_calls.link_tool_calls(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), {"add": {}})
    assert [r["turn"] for r in got.orderBy("after", "step", "turn").collect()] == [7, 8, 5, 9]


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": ["string", "null"]}, ["a", None], [1, True]),
        ({"type": "integer", "minimum": 1, "exclusiveMaximum": 5}, [1, 4.0], [0, 5, 1.5, True]),
        ({"multipleOf": 0.1}, [0.3, "a"], [0.35]),
        ({"pattern": "^a+$", "maxLength": 3}, ["aa", 5], ["b", "aaaa"]),
        ({"const": 1}, [1, 1.0], [True, 2]),
        ({"enum": [[1], None]}, [[1], None], [[True], 0]),
        ({"items": {"type": "integer"}, "minItems": 1, "uniqueItems": True}, [[1, 2]], [[], [1, 1.0], ["a"]]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, ["a", 3], [2]),
        ({"oneOf": [{"minimum": 3}, {"maximum": 5}]}, [2, 6], [4]),
        ({"not": {"type": "null"}}, [0], [None]),
        ({"properties": {"a": False}, "patternProperties": {"^x": {"type": "string"}}, "additionalProperties": {"type": "integer"}}, [{"x1": "b", "c": 1}], [{"a": 1}, {"x1": 1}, {"c": "b"}]),
        ({"$ref": "#/$defs/tree", "$defs": {"tree": {"type": "object", "properties": {"next": {"$ref": "#/$defs/tree"}}}}}, [{"next": {}}], [{"next": {"next": 1}}]),
    ],
)
def test_argument_schemas(schema, good, bad):
    tool_calls.check_schema(schema)
    assert [tool_calls.argument_errors(v, schema) for v in good] == [[]] * len(good)
    assert all(tool_calls.argument_errors(v, schema) for v in bad)


@pytest.mark.parametrize("schema", [{"properties": {"a": {"format": "date"}}}, {"type": "text"}, {"$ref": "other.json"}, {"$ref": "#"}, {"items": [{}]}, {"exclusiveMinimum": True}])
def test_schemas_that_cannot_be_checked_are_refused(spark, schema):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    with pytest.raises(ValueError, match="schema of tool add"):
        tool_calls.link_tool_calls(turns, {"add": schema})
