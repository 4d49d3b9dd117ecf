"""Quality rules, spelling variants and importance resampling against plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shopsight.llm import importance, quality_rules, secrets, spelling

DOCS = ("doc_id long, text string, lang string, source string, n long, word string, words string, total long, of string, "
        "place long, rank long, part long, weight long, near string, kept boolean, line string, common string, lines string")


def _docs(spark, texts, langs=None):
    """Texts with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(k, t, langs[k] if langs else None, *[None] * 15) for k, t in enumerate(texts)], DOCS)


def _texts():
    r = random.Random(11)
    words = ["".join(r.choice("abcdeilnorstéß") for _ in range(r.randint(1, 12))) for _ in range(200)]
    line = lambda n: " ".join(r.choices(words, k=n))
    shared = [line(n) for n in (1, 2, 9)]
    texts = ["\n".join(r.choice([line(r.randint(0, 3)), line(30), *shared]) for _ in range(r.randint(1, 12))) for _ in range(60)]
    long_line = line(6000)
    return [*texts, texts[3], texts[3], None, "", " \n\t ", "One", "a\n\nb\n \nc", "x" * 30_000, "$$$ %% # a a a a a",
            "Z\x1cÀ-9 \x85 𝒳𝒳 ok", long_line, " ".join(["same old words"] * 40), "a b\r\na b\r\n\r\na b"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


def test_rule_counts_equal_plain_loops(spark, texts):
    langs = ["xx" if k % 3 else None for k in range(len(texts))]
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(_docs(spark, texts, langs)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        row = got[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and row["kept"])


def test_texts_unlike_their_language_are_rejected(spark):
    r = random.Random(3)
    common = ["the", "of", "and", "to", "in", "is"]
    rare = ["".join(r.choices("abcdefghilmnoprstu", k=7)) for _ in range(2000)]
    plain = [" ".join(r.choice(common if r.random() < 0.5 else rare) for _ in range(200)) for _ in range(100)]
    keywords, codes = " ".join(r.sample(rare, 200)), " ".join(f"{w[:2].upper()}{r.randrange(10**6)}%" for w in r.sample(rare, 200))
    rows = quality_rules.quality_rules(_docs(spark, [*plain, keywords, codes, keywords[:300]], ["en"] * 103)).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept == set(range(100))
    far = {r["doc_id"]: (r["char_distance"], r["word_distance"]) for r in rows}
    assert far[100][1] > 0.5 > far[0][1] and far[101][0] > 0.25 > far[0][0]
    assert far[102][1] is None  # too short to compare


def test_jensen_shannon_distance(spark):
    array = lambda x: "array(" + ",".join(f"{v}D" for v in x) + ")"
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    from pyspark.sql import functions as F
    got = spark.range(1).select(*(quality_rules.jensen_shannon_distance(F.expr(array(a)), F.expr(array(b)))
                                  for a, b in ((p, q), (p, p), ([1, 0], [0, 1])))).first()
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda a: sum(x * math.log2(x / m) for x, m in zip(a, mean) if x)
    assert list(got) == pytest.approx([math.sqrt((kl(p) + kl(q)) / 2), 0, 1])


def _expected_variants(texts):
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 2 and len(w) >= 7}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    out, form = {}, {}
    for w in n:
        close = [v for v in n if v != w and abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[w]:
            form[w] = best
        out[w] = [w, form.get(w), None, n[w], len(close), n[best] if w in form else None]
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w][2] = root
    return {w: tuple(v) for w, v in out.items()}


@pytest.mark.parametrize("group_words", [4096, 7])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    r = random.Random(7)
    words = ["".join(r.choice("abé") for _ in range(r.choice([7, 8, 9]))) for _ in range(120)]
    texts = [" ".join(r.choices(words, k=60)) for _ in range(20)]
    texts += ["remember " * 300, "remembr " * 20, "remebr " * 2, "Remembers-REMEMBER remembers", "ÀÉÎõüßÿ àÉÎõüßÿ " * 2,
              "q" * 20_000 + " " + "q" * 19_999, "q" * 20_000 + "." + "q" * 19_999, None, "", "short words only"]
    got = {r["word"]: tuple(r) for r in spelling.spelling_variants(_docs(spark, texts)).collect()}
    expected = _expected_variants(texts)
    assert got == expected
    assert got["remembr"][1] == "remember"


def test_importance_sample_equals_plain_counting(spark, texts):
    target = texts[5:9]
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        found = words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [zlib.crc32(" ".join(found[i:i + k]).encode()) % 10000
                            for k in (1, 2, 3) for i in range(len(found) - k + 1)]

    each = [features(t) for t in texts]
    s, t = (Counter(b for _, f in side for b in f) for side in (each, map(features, target)))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
    rows = {}
    for k, (_, f) in enumerate(each):
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[k] = [k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k in rows if each[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    for place, k in enumerate(able[:30 * len(able) // 100]):
        rows[k][4] = place + 1
    got = importance.importance_sample(_docs(spark, texts), _docs(spark, target), percent=30).collect()
    assert {r["doc_id"]: list(r) for r in got} == rows


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, [])
    for found in (quality_rules.quality_rules(none), spelling.spelling_variants(none), importance.importance_sample(none, none)):
        assert found.count() == 0


def test_long_names_joined_by_signs_are_no_secret(spark):
    texts = ["a-" * 200_000, "a-" * 4_000 + "A", "see " + "my-long-name-" * 3 + "end"]
    found = {r["doc_id"]: r["secrets"] for r in secrets.secret_spans(_docs(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: []}
