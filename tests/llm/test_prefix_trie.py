"""The prefix trie against one built turn by turn, on made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256

from handsetiq.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_force(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        below = children[p]
        leaves[p] = sum(leaves[q] for q in below) or 1
        saved[p] = sum(saved[q] for q in below) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    joined = lambda ids: sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p], joined(ends[p]))
        for p in members
    }


def check(spark, conversations, extra=(), band=2):
    rows = [(c, i, r, t, "n", "d") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, band=band).collect()
    got = {tuple(r) for r in found}
    assert len(found) == len(got)
    assert got == brute_force(conversations | {c: [] for c in extra})


def test_matches_trie_built_turn_by_turn(spark):
    rnd = random.Random(7)
    turn = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["é", "yes", ""]))
    conversations = {c: [turn() for _ in range(rnd.randrange(1, 12))] for c in range(-5, 60)}
    conversations |= {100 + c: conversations[c][: rnd.randrange(1, 12)] for c in range(30)}
    check(spark, conversations, extra=[-9, 500])


def test_many_equal_conversations_and_a_long_one(spark):
    turns = [("user", "hello"), ("assistant", "hi")]
    conversations = {c: turns for c in range(5000)} | {9000: turns * 150}
    check(spark, conversations, band=16)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", "", ""), (1, 3, "user", None, "", ""), (1, 0, "", "a", "", ""), (2, 5, "", "b", "", ""), (2, 5, "", "b", "", ""), (None, 1, "user", "lost", "", "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == brute_force({1: [("", "b"), ("", "a"), ("user", "")], 2: [("", "b"), ("", "b")]})


def test_empty_tables_give_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == [] and prefix_trie(none, none.select("conv_id")).collect() == []
