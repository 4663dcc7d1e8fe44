"""The prefix tree against prefixes gathered one by one."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from supplystar.llm import conversation_tree as module
from supplystar.llm.conversation_tree import conversation_tree, with_end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn int, role string, text string, node string"


def prefixes(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node in list(members):
        ids = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below(node) if n)
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            sum(not children[n] for n in below(node)), saved, sha256(ids.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("block_turns", [200_000, 7])
def test_nodes_are_those_gathered_one_by_one(spark, monkeypatch, block_turns):
    """One block or many give the same tree. The turns are made up for the test."""
    monkeypatch.setattr(module, "BLOCK_TURNS", block_turns)
    rnd = random.Random(8)
    texts = ["hello there", "", "a b c", "été x y"]
    convs = {i: [(rnd.choice("ua"), rnd.choice(texts)) for _ in range(rnd.randint(0, 5))] for i in range(60)}
    convs |= {i: [("u", "same"), ("a", "answer of words")] for i in range(100, 140)}
    convs |= {200: [("u", "long " * 5)] * 60, 201: [("u", "long " * 5)] * 61, 202: []}
    rows = [(c, i if i else None, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "u", "nobody", "x")]
    rnd.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = with_end_digests(conversation_tree(spark.createDataFrame(rows, TURNS), everyone)).select(*COLUMNS).collect()
    assert {tuple(r) for r in found} == prefixes(convs)
    assert len(found) == len({tuple(t[:d]) for t in convs.values() for d in range(len(t) + 1)})


def test_null_turns_are_empty_ones_and_no_conversations_give_no_nodes(spark):
    rows = [(1, 2, None, None, ""), (1, None, "u", "first", ""), (2, 1, "u", "first", ""), (2, 5, "", "", ""), (2, 5, "", "", "")]
    nodes = conversation_tree(spark.createDataFrame(rows, TURNS)).nodes.select("depth", "conv_id", "n_convs").collect()
    assert sorted(map(tuple, nodes)) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]
    assert with_end_digests(conversation_tree(spark.createDataFrame([], TURNS))).collect() == []
