"""Text quality, spelling variants and conversation tries against plain versions, on
small texts and chat turns made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import spelling
from strata.llm.prefix_trie import prefix_trie
from strata.llm.spelling import count_words, one_edit_pairs, spelling_variants
from strata.llm.text_quality import judge_texts

ODD = [None, "", " \t\n", "one", "a b c d", "é ü x\x0by\x0cz\r\n", "w" * 5000, "\n\n a\n a\na\na\n"]


def documents(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, "k", 1, 2) for i, text in enumerate(texts)],
                                 "doc_id long, text string, word string, n int, row_id int")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_text_counts(spark):
    draw = random.Random(3)
    texts = [*ODD, *ODD] + ["".join(draw.choice(["ab ", "c", "é", "#", "\n", " x", "漢 "]) for _ in range(size))
                            for size in (5, 40, 300, 300, 3000)]
    rows = judge_texts(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert judge_texts(documents(spark, texts).limit(0)).count() == 0


def test_only_text_that_compresses_like_language_is_kept(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("etaoinshrdlucmfw") for _ in range(draw.randint(2, 9))) for _ in range(2000)]

    def prose(words):
        return " ".join(vocabulary[min(int(draw.expovariate(0.004)), 1999)] for _ in range(words))

    def encoded(size):
        # Eleven blobs, so that the text has enough words.
        return " ".join(base64.b64encode(draw.randbytes(size // 11)).decode() for _ in range(11))

    counted = " ".join(f"item{i} costs" for i in range(3000))
    good = [prose(n) for n in (12, 60, 400, 3000, 30000)]
    bad = [encoded(6000), encoded(60000), counted, prose(2000) + " " + encoded(8000), *ODD]
    kept = {r.doc_id: r.kept for r in judge_texts(documents(spark, good + bad)).collect()}
    assert [kept[i] for i in range(len(kept))] == [True] * len(good) + [False] * len(bad)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) if len(long) - len(short) == 1 else False


def test_one_edit_pairs():
    draw = random.Random(1)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(0, 6))) for _ in range(150)}
    pairs = [tuple(sorted(pair)) for pair in one_edit_pairs(words)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if a < b and near(a, b)}


@pytest.mark.parametrize(("group", "longest"), [(5000, 64), (3, 2)])
def test_spelling_variants(spark, monkeypatch, group, longest):
    monkeypatch.setattr(spelling, "GROUP", group)
    monkeypatch.setattr(spelling, "LONGEST", longest)
    draw = random.Random(2)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(3, 7))) for _ in range(250)}
    words |= {"x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150}
    counts = {w: int(5 ** (1 + draw.random() * 5)) for w in words}
    found = spelling_variants(spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long"), min_chars=4)
    counts = {w: n for w, n in counts.items() if len(w) >= 4}
    forms, met = {}, {}
    for w in counts:
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w], met[w] = best if best and counts[best] >= 5 * counts[w] else None, len(others)

    def root(w):
        return root(forms[w]) if forms[w] else w

    want = {(w, forms[w], root(w), n, met[w], counts.get(forms[w])) for w, n in counts.items()}
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(want) and set(rows) == want
    assert any(forms[w] != root(w) for w in counts if forms[w])


def test_count_words(spark):
    texts = ["Ärger ÄRGER Straße2straße", "don't DON'T x×y÷z", "a" * 70000, *ODD, "Ÿ ā naïve"]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = count_words(documents(spark, texts), min_chars=1)
    assert dict(map(tuple, found.collect())) == want
    assert spelling_variants(count_words(documents(spark, texts).limit(0))).count() == 0


def plain_trie(paths):
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
        ends[tuple(path)].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, below in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(below) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize(("shard", "band"), [(4096, 256), (4, 3)])
def test_prefix_trie(spark, shard, band):
    draw = random.Random(4)
    paths = {c * 3: [(draw.choice(["user", ""]), draw.choice(["hi", "é", ""])) for _ in range(draw.randrange(9))]
             for c in range(40)}
    paths |= {c: [("user", "same")] * 12 for c in range(1000, 1015)}
    turns = [(c, i or None, role or None, text or None, 1) for c, path in paths.items()
             for i, (role, text) in enumerate(path)]
    draw.shuffle(turns)
    turns = spark.createDataFrame([*turns, (None, 1, "user", "no conversation", 1)],
                                  "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    found = prefix_trie(turns, ids, shard_size=shard, band_size=band)
    assert sorted(found.fillna(-1).collect()) == plain_trie(paths)


def test_empty_and_repeated_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(2, 0, "user", "hi")], none.schema)
    turn = ("user", "hi")
    assert sorted(prefix_trie(twice).fillna(-1).collect()) == plain_trie({1: [turn, turn], 2: [turn]})
