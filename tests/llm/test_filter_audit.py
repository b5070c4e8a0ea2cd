import random
import re
from collections import Counter
from itertools import permutations

from mediaspend.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, part string"


def by_hand(rows, labels):
    """The audit of (doc_id, text, source) rows, one filter after the other."""
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = (source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        })
    found = {}
    for part in {p for p, _ in fails.values()}:
        mine = {i: f for i, (p, f) in fails.items() if p == part}
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if mine[i][f]}
                failing = {i for i in mine if mine[i][f]}
                left -= removed
                shapley[f] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), len(failing - removed), sum(sum(mine[i].values()) == 1 for i in failing),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
        for key in found:
            if key[0] == part:
                found[key].append(shapley[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in found.items()}


def test_audit_equals_running_every_order(spark, corpus):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "é" * 30), (5, "#")]
    for i in range(6, 150):
        text = " ".join(draw.choices(words[: draw.choice([20, 200])], k=draw.choice([30, 49, 50, 80])))
        rows.append((i, text.upper() if i % 7 == 0 else text + " 5 %" if i % 5 == 0 else rows[-3][1] if i % 4 == 0 else text))
    source = lambda i: None if i % 3 == 0 else f"s{i % 2}"
    labels = {i: (i % 2, int(i % 11 == 0)) for i in range(1, 120)}
    table = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()] + [(3, None, None, None)], LABELS)
    found = filter_audit.audit(corpus(rows, source), table).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == by_hand([(i, t, source(i)) for i, t in rows], labels)


def test_audit_without_documents_or_ids(spark, corpus):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(corpus([]), labels).count() == 0
    found = filter_audit.audit(corpus([(None, "a"), (None, None), (1, "a")]), labels).where("step = 1").collect()
    assert {(r["filter_order"][0], r["removed"]) for r in found if r["part"] == "s0"} == {("A", 2), ("B", 0), ("C", 0), ("D", 0), ("E", 0)}
