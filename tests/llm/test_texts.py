import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from mediaspend.llm import compression_lm, language_id, licence_scan, personal_data, quality_rules

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern in (("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if (12 <= len(digits) <= 19 and luhn(digits)) if kind == "card" else 9 <= len(digits) <= 15:
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_base_spans_match_patterns():
    draw, automaton = random.Random(1), personal_data.anchors()
    for i in range(20_000):
        text = "".join(draw.choice(("0123456789.+-@ ()aé%\n", "01.+-@ a5")[i % 2]) for _ in range(draw.randint(0, 40)))
        found = [s for s in personal_data.find_spans(text, automaton) if s[0] in personal_data.BASE_KINDS]
        assert found == plain_spans(text), text


def test_addresses_and_accounts():
    # Made-up people and numbers; the IBAN is the usual specimen.
    text = "İ mailto:ann.b@example.org, IBAN: GB82 WEST 1234 5698 7654 32 https://joe:pw@h.example.org/x http://example.org/"
    found = [(k, text[a:b]) for k, a, b in personal_data.find_spans(text)]
    assert ("address", "mailto:ann.b@example.org") in found and ("account", "GB82 WEST 1234 5698 7654 32") in found
    assert ("address", "https://joe:pw@h.example.org/x") in found
    assert not [v for k, v in found if v.startswith("http://")]
    assert personal_data.find_spans("the token of my account is nice") == []


def test_tokens_are_covered_whole():
    # Made-up tokens and keys.
    web, key = ".".join(["eyJhbGciOi1", "eyJzdWIiOi-_" * 90, "-c2ln" * 60]), "k3y/" * 500
    text = f"token = {web}. Then secret: '{key}' and user id: ab12345.The end, password is x1y2z3."
    assert [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "account"] == [web, key, "ab12345", "x1y2z3"]


@pytest.mark.parametrize("part", ["http://", "token/", "token=", "token.secret-", "token a.user id/", "1", "a", "+1 ", "1.", "@a", "x@"])
def test_long_texts_take_linear_time(part):
    personal_data.find_spans(part * 200_000)


def repeats(words):
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)})


def test_measures_match_plain_counts():
    draw = random.Random(2)
    for _ in range(2_000):
        text = "".join(draw.choice(["a ", "b ", "B", "ß", "é", "#", "\n", " ", " ", "\x0b", "İ", "1"]) for _ in range(draw.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
        assert m["n_words"] == len(words) and m["word_chars"] == sum(map(len, words))
        assert m["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        assert m["n_repeat_words"] == repeats(words)
        if words:
            assert m["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_ledger_policies_and_ablation(corpus):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)) + "."
    docs = corpus([(1, prose), (2, None), (3, "###"), (4, prose.upper()), (5, "a b c d e " * 9), (5, prose)])
    ledger = quality_rules.ledger(docs)
    policy = quality_rules.CLEAN_PROSE
    kept = {(r["doc_id"], r["k"]) for r in ledger.select("doc_id", quality_rules.passes(policy).alias("k")).collect()}
    assert kept == {(1, True), (2, False), (3, False), (4, False), (5, False), (5, True)}
    found = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger, policy).collect()}
    assert found["capitals"] == (1, 1) and found["few_words"][0] == 2
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_prose_rules_hold_at_every_length_and_in_every_script(corpus):
    draw = random.Random(3)
    few = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100)]
    many = [a + b for a in few for b in few[:50]]
    clean = [
        "春天来了，河边的柳树慢慢变绿。孩子们在草地上放风筝，老人坐在长椅上聊天。",
        "朝早く起きて、庭の花に水をやりました。それから友だちと一緒に駅まで歩きました。",
        "ذهب الأولاد إلى الحديقة في الصباح ولعبوا بالكرة حتى عادوا إلى البيت وقت الغداء",
        "הילדים הלכו לגן בבוקר ושיחקו בכדור עד שחזרו הביתה לאכול ארוחת צהריים עם המשפחה",
        "बच्चे सुबह बगीचे में गए और दोपहर के खाने तक गेंद से खेलते रहे फिर घर लौट आए",
        " ".join(draw.choices(many, k=20_000)),
    ]
    poor = [" ".join(draw.choices(few, k=n)) for n in (5_000, 5_001, 20_000)] + ["中文", "１２３ ４５６ " * 9]
    ledger = quality_rules.ledger(corpus(list(enumerate(clean + poor))))
    kept = ledger.where(quality_rules.passes(quality_rules.CLEAN_PROSE)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(len(clean)))


def test_languages_of_held_out_texts(spark):
    # Invented words with the endings of two languages.
    draw = random.Random(4)
    parts = {"aa": ["ung", "keit", "sch", "ver"], "bb": ["tion", "eau", "oux", "elle"]}
    text = lambda lang: " ".join(draw.choice(parts[lang]) + draw.choice(parts[lang]) for _ in range(draw.randint(3, 60)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "123", "bb"), (902, text("aa"), None)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50, 8)
    tests = ["aa", "bb"] * 50
    found, score = model.predict([text(t) for t in tests] + [None, "", "42 !", "x" * 500_000])
    assert np.mean([f == t for f, t in zip(found, tests)]) > 0.97
    assert found[100:103] == ["und"] * 3 and found[103] != "und" and ((score >= 0) & (score <= 1)).all()
    nothing = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict(["abc"])[0] == ["und"]


def plain_ppm(taught, text, order=compression_lm.ORDER):
    """The log10 probability of a text, one byte and one context after the other."""
    stream = lambda t: b" " * order + b"".join(w + b" " for w in compression_lm.words(t)) + b"\n"
    followers = {}
    for data in map(stream, taught):
        for i in range(order, len(data)):
            for k in range(order + 1):
                followers.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, total = stream(text), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for k in range(order, -1, -1):
            seen = {b: n for b, n in followers.get(data[i - k : i], {}).items() if b not in excluded}
            if seen:
                share = sum(seen.values()) + len(seen)
                total += np.log10((seen.get(data[i]) or len(seen)) / share)
                if data[i] in seen:
                    break
                excluded |= set(seen)
        else:
            total -= np.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("common", [0, 50, 10**6])
def test_language_model_scores_equal_a_plain_computation(corpus, monkeypatch, common):
    monkeypatch.setattr(compression_lm, "BYTES_AT_ONCE", 7)
    texts = ["the cat the dog", "The hen\tthen", None, "", "a cat é", "dog the cat the", "the cat the dog"]
    docs = corpus(list(enumerate(texts)))
    found = {r["doc_id"]: r for r in compression_lm.score(docs, F.col("doc_id") < 4, common_words=min(common, 4), common=common).collect()}
    counts = Counter(w for t in texts[:4] for w in [*compression_lm.words(t), b"\n"])
    n, v = counts.total(), len(counts)
    for i, text in enumerate(texts):
        tokens = [*compression_lm.words(text), b"\n"]
        assert found[i]["n_tokens"] == len(tokens) and found[i]["train_tokens"] == n
        assert found[i]["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert found[i]["score"] == pytest.approx(plain_ppm(texts[:4], text))
    assert found[5]["score"] != found[6]["score"]  # the order of words counts


def test_language_model_without_documents_or_training(corpus):
    assert compression_lm.score(corpus([]), F.lit(True)).count() == 0
    found = compression_lm.score(corpus([(1, "ab")]), F.lit(False)).first()
    assert found["score"] == pytest.approx(-4 * np.log10(256))


def test_licences_are_told_from_their_neighbours():
    scanner = licence_scan.Scanner()
    for name, template in licence_scan.TEMPLATES:
        assert [m.licence for m in scanner.find("Some words before. " + template + " And more text.")] == [name], template
    found = lambda text: [m.licence for m in scanner.find(text)]
    assert found("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert found("This work is licensed under the GNU General Public License, version 2.0 or later.") == ["GPL-2.0-or-later"]
    assert found("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.") == ["CC-BY-NC-4.0"]
    assert found("This work is licensed under the GNU General Public License, version 7.") == []
    assert found("Licensed under CC BY 2.1.") == []


def test_every_template_is_found_inside_text(corpus):
    scanner = licence_scan.Scanner()
    for name, template in licence_scan.TEMPLATES:
        text = "some words before the notice. " + template + " and more of the text after it"
        assert scanner.find(text)[0].licence.startswith(name.split("-")[0]), template
    assert scanner.find("the text of the license is under the table " * 50) == []
    rows = licence_scan.licences(corpus([(1, None), (2, ""), (3, "Released under the MIT License.")])).collect()
    assert {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in rows} == {1: [], 2: [], 3: ["MIT"]}


def plain_licences(text, templates):
    """Every passage compared in full with every template."""
    scan, tokens, found = licence_scan, licence_scan.words(text), []
    for i, (name, template) in enumerate(templates):
        own = scan.words(template)
        pairs, said, numbers = Counter(pairwise(own)), scan.telling(own, 0, len(own)), scan.versions(own)
        free = 0
        for start in range(len(tokens) - 1):
            best = None
            for end in range(start + 2, min(len(tokens), start + 2 * len(own)) + 1):
                passage = Counter(pairwise(tokens[start:end]))
                alike = 2 * (passage & pairs).total() / (passage.total() + pairs.total())
                ends_known = tuple(tokens[start : start + 2]) in pairs and tuple(tokens[end - 2 : end]) in pairs
                agrees = said == scan.telling(tokens, start, end) and (
                    not numbers or numbers == scan.versions(tokens[start:end]) and (own[-1] != "0" or tokens[end - 1] == "0")
                )
                if start >= free and ends_known and alike >= scan.LIKENESS and agrees and (not best or alike > best[0]):
                    best = (alike, end)
            if best:
                found.append((-best[0], -pairs.total(), i, start, best[1], name))
                free = best[1] - 1
    taken = []
    for *_, start, end, name in sorted(found):
        if all(end <= t[0] or start >= t[1] for t in taken):
            taken.append((start, end, name))
    return sorted(taken)


def test_licences_match_a_plain_search():
    draw, odd = random.Random(8), ["2.0", "version", "the", "or later", "3", "2.1", "lesser", "0", "license"]
    short = [t for t in licence_scan.TEMPLATES if len(t[1]) < 120]
    for _ in range(60):
        templates, text = draw.sample(short, 8), []
        for _ in range(draw.randint(1, 4)):
            notice = draw.choice(templates)[1].split()
            for _ in range(draw.randint(0, 2)):
                notice[draw.randrange(len(notice))] = draw.choice(odd)
            text += notice
        found = licence_scan.Scanner(templates).find(" ".join(text))
        assert [(m.start, m.end, m.licence) for m in found] == plain_licences(" ".join(text), templates), text


def test_long_texts_of_near_matches_are_searched_whole():
    near = "This work is licensed under the GNU General Public License, version 7. "
    found = licence_scan.Scanner().find(near * 3000 + "SPDX-License-Identifier: Apache-2.0 " + near * 10 + "Licensed under GPL-2.0+")
    assert [m.licence for m in found] == ["Apache-2.0", "GPL-2.0-or-later"]
