"""The corpus queries over whole sample tables, against plain versions or the laws of their results."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm.html_text import pages_as_text
from strata.llm.lines import frequent_lines_removed
from strata.llm.mixing import documents_mixed
from strata.llm.near_duplicates import documents_grouped
from strata.llm.sharding import documents_in_shards
from strata.llm.substrings import repeated_passages_removed
from strata.llm.text_quality import documents_judged
from strata.llm.toxicity import documents_by_toxicity


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_passages(spark, folder, docs):
    streams = {i: words(r.text) for i, r in docs.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in streams.values() for i in range(len(w) - 34))
    want = {}
    for doc, w in streams.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    assert {r[0]: tuple(r)[1:4] for r in repeated_passages_removed(spark, folder).collect()} == want


def test_lines(spark, folder, docs):
    lines = {i: (r.text or "").split("\n") for i, r in docs.items()}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    held = Counter(k for own in lines.values() for k in {key(line) for line in own} - {""})
    want = {}
    for doc, own in lines.items():
        kept = [line for line in own if held[key(line)] < 10]
        want[doc] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:4] for r in frequent_lines_removed(spark, folder).collect()} == want


def test_groups(spark, folder, docs):
    sets, holders = {}, defaultdict(set)
    for doc, r in docs.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        for shingle in sets[doc]:
            holders[shingle].add(doc)
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc, own in sets.items():
        for other, both in Counter(o for shingle in own for o in holders[shingle] if o < doc).items():
            if 100 * both >= 75 * (len(own) + len(sets[other]) - both):
                low, high = sorted((find(doc), find(other)))
                root[high] = low
    want = {doc: (len(own), find(doc)) for doc, own in sets.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in documents_grouped(spark, folder).collect()} == want


def test_shards(spark, folder, docs):
    rows = documents_in_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for i, r in docs.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
    assert len(rows) == len(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def plain_targets(sizes):
    """Shares by weights 5, 2, 1; what exceeds three times a source's size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        unit = left / (sum(weights[s] for s in order if s not in full) or 1)
        over = {s for s in order if s not in full and weights[s] * unit > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weights[s] * unit for s in order}
        full |= over


def test_mix(spark, folder, docs):
    rows = documents_mixed(spark, folder).collect()
    sizes, taken = Counter(), Counter()
    for r in docs.values():
        sizes[r.source] += len(words(r.text))
    targets = plain_targets(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (len(words(docs[r.doc_id].text)), sizes[source])
        assert r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(rows) == len(docs)
    assert all(taken[s] == pytest.approx(targets[s], rel=0.02, abs=2) for s in sizes)
    assert sorted(rows) == sorted(documents_mixed(spark, folder).collect())


def test_toxicity(spark, folder, docs):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = {r.doc_id: r.rejected for r in documents_by_toxicity(spark, folder).collect()}
    assert rows.keys() == docs.keys()
    toxic, clean = ([rows[i] for i, label in labels.items() if label == side and i in rows] for side in (1, 0))
    assert sum(clean) <= 0.05 * len(clean) and sum(toxic) >= 0.4 * len(toxic)


def test_pages_and_quality(spark, folder, docs):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = pages_as_text(spark, folder).collect()
    assert Counter((r.page_id, r.url) for r in found) == Counter((r.page_id, r.url) for r in pages)
    assert all(len(r.text) == r.n_chars for r in found)
    judged = {r.doc_id: r for r in documents_judged(spark, folder).collect()}
    assert {i: r.n_words for i, r in judged.items()} == {i: len(words(r.text)) for i, r in docs.items()}
    assert not any(r.kept and r.base_failed for r in judged.values())
