import os
import random
import zlib
from functools import partial
from itertools import islice

import numpy as np

import corpus_pipeline
from mediaspend.llm import mixing, packing, tool_calls
from mediaspend.session import stored

TOKENIZER = "word_bpe_49k.json"


def test_chunks_give_the_tokenizers_ids():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    draw = random.Random(2)
    parts = ["a", "B", "'s", "'", ".", ",", " ", "\n", "_", "1", "é", "É", "é", "İ", "Σ", "ß", "<|startoftext|>",
             "<|STARTOFTEXT|>", "\x1c", " ", "中", "!", "don't"]
    for _ in range(3_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert next(encoder.encode([text])).tolist() == expected, text


def test_packing_is_whole_and_tight(corpus):
    draw = random.Random(1)
    rows = [(i, "cat " * draw.randint(0, 90)) for i in range(400)] + [(900, None), (901, ""), (902, "dog " * 1000), (902, "x")]
    found = packing.pack(corpus(rows), TOKENIZER, length=100).collect()
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    expected = []
    for (i, _), ids in zip(rows, encoder.encode([t for _, t in rows])):
        ids = np.append(ids, 0).astype("<u4")
        expected += [(i, k, s, len(ids[s : s + 100]), zlib.crc32(ids[s : s + 100].tobytes())) for k, s in enumerate(range(0, len(ids), 100))]
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    at_once = packing.best_fit([(r["length"], [r]) for r in found], 100)
    assert len(sequences) <= 1.05 * len(at_once)
    assert packing.pack(corpus([]), TOKENIZER).count() == 0


def test_first_sequences_hold_the_sources_in_their_weights(spark, corpus, monkeypatch):
    # Two sources with equally much text, in long and in short documents.
    monkeypatch.setattr(mixing, "in_mixed_order", partial(mixing.in_mixed_order, block_chars=20_000))
    source = lambda i: "short" if i % 11 else "long"
    docs = corpus([(i, "dog " * 90 if i % 11 else "cat " * 900) for i in range(1, 3_521)], source=source).repartition(5)
    mixed = stored(corpus_pipeline.mixed_sources(spark, docs, ""), "test/mixed")
    pieces = corpus_pipeline.packed(spark, mixed, "").collect()
    assert sorted(r["doc_id"] for r in pieces) == list(range(1, 3_521))
    ids = sorted({r["sequence_id"] for r in pieces})
    for part in (4, 3, 2):
        early = [r for r in pieces if r["sequence_id"] < ids[len(ids) // part]]
        long = sum(r["length"] for r in early if source(r["doc_id"]) == "long")
        assert abs(long / sum(r["length"] for r in early) - 0.5) < 0.1
    assert len(ids) <= 1.05 * len(packing.best_fit([(r["length"], [r]) for r in pieces]))


def test_every_source_stays_within_one_block_of_its_weight():
    draw = random.Random(5)
    mixtures = [([0.8, 0.15, 0.05], 100_000), ([1.0, 0.0001, 0.3], 100_000)]
    mixtures += [([draw.random() ** 3 + 1e-4 for _ in range(draw.randint(1, 12))], 3_000) for _ in range(60)]
    for weights, slots in mixtures:
        dealt = np.array([s for s, _ in islice(mixing.deal([slots] * len(weights), weights), slots)])
        for s, weight in enumerate(weights):
            target = weight / sum(weights) * np.arange(1, slots + 1)
            assert np.abs(np.cumsum(dealt == s) - target).max() < 1 + 1e-6


def test_all_blocks_are_dealt_in_order_when_sources_run_out():
    draw = random.Random(6)
    for _ in range(200):
        blocks = [draw.choice([0, 1, 2, 30]) for _ in range(draw.randint(1, 6))]
        dealt = list(mixing.deal(blocks, [draw.random() + 0.01 for _ in blocks]))
        for s, n in enumerate(blocks):
            assert [block for source, block in dealt if source == s] == list(range(n))


def test_every_document_has_a_place_in_the_mixture(corpus):
    rows = [(i, "x" * (i % 90)) for i in range(600)] + [(700, None), (701, "y" * 5_000)]
    docs = corpus(rows, source=lambda i: None if i % 10 == 9 else "big" if i % 3 else "small")
    found = mixing.mix(docs, {None: 1, "big": 1, "small": 2}, block_chars=300).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, _ in rows)
    assert len({(r["source"], r["block"]) for r in found}) == len({r["slot"] for r in found})
    first = {r["slot"]: r["source"] for r in found if r["slot"] < 16}
    assert abs(sum(s == "small" for s in first.values()) - 8) <= 1
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns and calls.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, None, None)], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame(
        [
            (1, 1, "c", "add", '{"b": 2, "a": 1.5}', ["b"]), (1, 1, "b", "add", '{"a": "x", "b": 1}', ["a"]),
            (1, 1, "a", "add", '{"a": 1, "z": 1}', None), (1, 1, "d", "gone", "{}", ["e"]), (1, 1, "e", "add", "{", ["d"]),
            (1, 1, None, "add", None, ["nowhere"]),
        ],
        "conv_id long, turn int, call_id string, tool string, arguments string, uses array<string>",
    )
    results = spark.createDataFrame(
        [
            (1, 2, "c", "3.5"), (1, 3, "c", "4"), (1, 2, "q", "lost"), (1, 2, "b", None), (1, 2, None, "x"),
            (1, 2, None, "y"), (1, 3, "c", "4"),
        ],
        "conv_id long, turn int, call_id string, content string",
    )
    tools = spark.createDataFrame(
        [("add", [("a", "number", True), ("b", "integer", True)])],
        "tool string, parameters array<struct<name: string, type: string, required: boolean>>",
    )
    found = tool_calls.format_chat(messages, calls, results, tools).collect()
    assert len(found) == 2 + 6 + 7
    made = {r["call_id"]: r for r in found if r["part"] == 1}
    assert made["c"]["json"] == '{"arguments":{"a":1.5,"b":2},"id":"c","tool":"add"}' and made["c"]["faults"] == []
    assert [made[c]["step"] for c in "abc"] == [0, 1, 2]
    assert made["a"]["faults"] == ["missing:b", "unknown:z", "no_result"] and made["b"]["faults"] == ["type:a"]
    assert "uses_itself" in made["d"]["faults"] and "unknown_tool" in made["d"]["faults"]
    assert {"bad_arguments", "uses_itself"} <= set(made["e"]["faults"])
    results_of = lambda c: sorted((r["turn"], r["json"], r["faults"]) for r in found if r["part"] == 2 and r["call_id"] == c)
    later = (3, '{"content":"4","id":"c","tool":"add"}', ["repeated_result"])
    assert results_of("c")[1:] == [later, later]
    assert results_of(None) == [(2, '{"content":"x"}', ["no_call"]), (2, '{"content":"y"}', ["no_call"])]
    answers = {r["call_id"]: r for r in sorted(found, key=lambda r: -r["turn"]) if r["part"] == 2}
    assert answers["c"]["json"] == '{"content":"3.5","id":"c","tool":"add"}' and answers["c"]["faults"] == ["repeated_result"]
    assert answers["q"]["faults"] == ["no_call"] and answers["c"]["step"] == 2
    empty = tool_calls.format_chat(messages.limit(0), calls.limit(0), results.limit(0), tools)
    assert empty.count() == 0


def test_arguments_are_canonical_and_only_circles_use_themselves(spark):
    # Made-up calls: a and b wait for each other, c waits for b, and d for c.
    written = {"a": '{"n": 1e2}', "b": '{"n": 100.0, "s": "1.0 \\" 2.0"}', "c": '{"n": 100', "d": '{"n": -0.5}'}
    uses = {"a": ["b"], "b": ["a"], "c": ["b"], "d": ["c"]}
    calls = spark.createDataFrame(
        [(1, 1, i, "t", text, uses[i]) for i, text in written.items()],
        "conv_id long, turn int, call_id string, tool string, arguments string, uses array<string>",
    )
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string")
    tools = spark.createDataFrame([], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    found = {r["call_id"]: r for r in tool_calls.format_chat(messages, calls, results, tools).collect()}
    assert {i for i, r in found.items() if "uses_itself" in r["faults"]} == {"a", "b"}
    assert {i: r["json"].split(',"id"')[0] for i, r in found.items()} == {
        "a": '{"arguments":{"n":100}', "b": '{"arguments":{"n":100,"s":"1.0 \\" 2.0"}', "c": '{"arguments":"{\\"n\\": 100"', "d": '{"arguments":{"n":-0.5}',
    }
