"""Document operators against brute-force versions on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import lines, near_duplicates
from strata.llm.contamination import find_leaks
from strata.llm.lines import build_index, probe_index, remove_frequent_lines
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.sharding import assign_shards
from strata.llm.substrings import remove_repeated_passages
from strata.llm.toxicity import classify, fit_chain

SCHEMA = "doc_id long, text string, key string, size int"
ODD = [None, "", " \t\n", "one", "ONE  ", "a b c d", "é ü x\x0by\x0cz\r\n", "w" * 5000]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def table(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, "k", 1) for i, text in enumerate(texts)], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    passage = " ".join(str(draw.randrange(50)) for _ in range(60))
    found = [" ".join(draw.choice("ab") for _ in range(draw.randrange(40))) for _ in range(60)]
    found += [f"{i} start {passage[i:]} end {i}" for i in range(0, 40, 5)]
    return found + ["x " * 200, "x y " * 100, *ODD, *ODD]


def test_repeated_passages(spark, texts):
    for window in (8, 20):
        streams = [words(t) for t in texts]
        seen = Counter(tuple(w[i:i + window]) for w in streams for i in range(len(w) - window + 1))
        want = {}
        for number, w in enumerate(streams):
            gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                    for j in range(i, i + window)}
            kept = " ".join(x for i, x in enumerate(w) if i not in gone)
            want[number] = (len(w), len(gone), sha(kept), kept)
        got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(table(spark, texts), window=window).collect()}
        assert got == want
    assert remove_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_frequent_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 5)
    monkeypatch.setattr(lines, "LOOKUPS", 7)
    texts = [f"Share \n\n x{i % 9}\nSHARE\n own {i}" for i in range(40)] + ["\n", "share"] + ODD
    keys = [[fold(line.strip(" \t\n\x0b\x0c\r")) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for found in keys for k in set(found) if k)
    want = {}
    for number, (text, found) in enumerate(zip(texts, keys, strict=True)):
        kept = "\n".join(a for a, k in zip((text or "").split("\n"), found, strict=True) if docs[k] < 10)
        want[number] = (len(found), sum(docs[k] >= 10 for k in found), sha(kept), kept)
    got = {r[0]: tuple(r)[1:] for r in remove_frequent_lines(table(spark, texts)).collect()}
    assert got == want


def test_perfect_hash_is_minimal():
    import numpy as np
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    sizes, bits, numbers = build_index(keys)
    assert sorted(numbers) == list(range(len(keys)))
    assert (probe_index(keys, sizes, bits) == numbers).all()


def test_near_duplicates(spark):
    draw, texts = random.Random(3), list(ODD) * 2
    for i in range(200):
        w = [str(j) for j in range(40)] if i % 2 else [f"Q{j}" for j in range(30)]
        for _ in range(draw.randrange(5)):
            w[draw.randrange(len(w))] = draw.choice("xyz")
        texts.append(" ".join(w))
    sets = []
    for text in texts:
        w = words(fold(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_shingles_of_a_few_dozen_documents_come_last(spark):
    """Counts made up for the test: about 100 rare shingles a cell, and some cells with a passage of 40 documents."""
    counts = np.random.default_rng(1).poisson(100, 1 << near_duplicates.SKETCH_BITS)
    shared = np.arange(0, len(counts), 1000)
    counts[shared] += 40
    sketches = spark.createDataFrame([(i, bytearray(part.tobytes())) for i, part in enumerate(
        np.split(counts, near_duplicates.SLICES))], "part int, counts binary")
    levels = near_duplicates.frequency_levels(sketches)
    # A prefix is a quarter of a set.
    assert np.mean(levels[shared] > np.quantile(levels, 0.25)) > 0.99


def test_sketches_of_many_tasks_need_little_memory():
    text = " ".join(map(str, range(1000)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array([text] * 300)], ["row_id", "text"])
    slices = [r for b in near_duplicates._set_rows(iter([batch])) for r in b.to_pylist() if r["part"] is not None]
    # Spark hands over up to 10,000 rows at once.
    assert 10_000 * max(len(r["counts"]) for r in slices) < 64 << 20
    rows = pa.RecordBatch.from_pylist([{"part": r["part"], "counts": r["counts"]} for r in slices * 2])
    [sums] = near_duplicates._sum_rows(iter([rows]))
    assert sum(np.frombuffer(c, np.int64).sum() for c in sums.column(1).to_pylist()) == 2 * 300 * 996


def test_leaks(spark):
    item = " ".join(f"w{i}" for i in range(30))
    texts = [f"before {item} after", item.upper(), item.replace("w29", "other"), " ".join(item.split()[:15]),
             "nothing of it at all here", *ODD]
    items = spark.createDataFrame([(7, item, "x"), (8, "too short", "x"), (9, None, "x")],
                                  "item_id long, text string, run string")
    found = find_leaks(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(0, 7, 1), (1, 7, 0), (2, 7, 0)]


def plain_similarity(a, b):
    """Weighted Jaccard similarity of two texts' five-word shingles."""
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common)


def test_leaks_are_those_of_all_windows(spark):
    draw = random.Random(2)
    items = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(n)] for n in (5, 12, 25, 25, 60)]
    docs = []
    for number in range(60):
        item = list(items[number % len(items)])
        for _ in range(draw.randrange(4)):
            item[draw.randrange(len(item))] = "changed"
        docs.append([*"xyz"[:number % 4], *item[draw.randrange(3):], *(["after"] * draw.randrange(9))])
    want = {}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            windows = [doc[at:at + len(item)] for at in range(max(1, len(doc) - len(item) + 1))]
            best = max((plain_similarity(w, item) for w in windows if len(w) >= 5), default=0)
            if best >= 0.75:
                want[i, j] = pytest.approx(best)
    found = find_leaks(table(spark, [" ".join(d) for d in docs]), spark.createDataFrame(
        [(j, " ".join(item)) for j, item in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == want and len(want) > 10


def test_very_long_and_very_short_items(spark):
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(70_000))
    items = spark.createDataFrame([(1, long), (2, "two words"), (3, None)], "item_id long, text string")
    found = find_leaks(table(spark, ["start " + long, "Two  words", "two words more", None]), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2)}


def test_shards(spark):
    docs = spark.createDataFrame([(i, None if i % 7 else "s") for i in range(500)] + [(None, "n")] * 2,
                                 "doc_id long, slot string")
    rows = assign_shards(docs, shards=6).collect()
    assert len(rows) == 502 and {r.shard for r in rows} == set(range(6))
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {6} and len(moved) < 150


def test_mix(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], (i * 37) % 300) for i in range(400)] + [(900, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, targets = Counter(), {}
    per_doc = Counter()
    for r in mix_sources(docs, block=64).collect():
        taken[r.source] += r.taken
        per_doc[r.doc_id] += r.taken
        targets[r.source] = r.target
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 3 * sizes[s] for s in sizes)
    assert targets["tiny"] == 9 and set(per_doc) == {r[0] for r in rows}
    assert all(per_doc[i] <= 3 * size for i, _, size in rows)


def test_chain_learns_the_bad_words(spark):
    draw = random.Random(2)
    rows = []
    for i in range(900):  # Made-up texts; "zork" and "blarg" stand for abusive words.
        toxic = i % 5 == 0
        w = [f"w{draw.randrange(200)}" for _ in range(30)] + ([draw.choice(["Zork!", "blarg"])] if toxic else [])
        rows.append((i, " ".join(w), int(i % 9 == 0), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain, threshold = fit_chain(docs.filter("doc_id < 600"), ["junk", "toxic"])
    rest = classify(docs.filter("doc_id >= 600"), chain, threshold, ["junk", "toxic"]).collect()
    assert sum(r.rejected == (r.doc_id % 5 == 0) for r in rest) >= 0.98 * len(rest)
    odd = classify(table(spark, [None, ""]), chain, threshold, ["junk", "toxic"]).collect()
    assert [r.rejected for r in odd] == [False, False]


def test_chain_learns_from_few_labels(spark):
    # Made-up texts; each "zork" word stands for an abusive word and is in four of them.
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 60}" for j in range(20)) + (f" zork{i // 8 % 3}" if i % 8 == 0 else ""),
             0, int(i % 8 == 0)) for i in range(96)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain, threshold = fit_chain(docs, ["junk", "toxic"])
    odds = {r.doc_id: r.toxic for r in classify(docs, chain, threshold, ["junk", "toxic"]).collect()}
    assert min(odds[i] for i in odds if i % 8 == 0) > max(odds[i] for i in odds if i % 8)


def test_rows_without_an_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, "a b")], "doc_id long, text string")
    groups = near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, groups), key=str) == [(1, 46, 1), (2, 46, 1), (None, 1, None), (None, 46, None)]
    kept = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, 50, 50, ""), (2, 50, 50, ""), (None, 2, 0, "a b"), (None, 50, 0, text)]
