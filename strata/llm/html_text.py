"""Extract the main text of web pages.

Markup decides first: scripts, styles, navigation, headers, footers, sidebars,
forms, notices, adverts and reader comments are left out, and if a page marks its
article (``article`` or ``main``), that is its text.

Other pages still hold boilerplate in plain blocks.  For them, the token streams
of a host's pages are searched for long runs that stand on several pages: every
suffix of the streams is keyed by its first ``RUN`` words, which brings together
what would be neighbours in the host's suffix array.  Words covered by such runs
are removed, and what is unique to the page stays.

A run is boilerplate only if it stands on two pages that otherwise differ.  Of equal
pages one counts, and pages with hardly a word of their own, such as an article's
second copy with another date, do not count.  So an article on several pages stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import Rolling, row_of, text_blocks
from strata.session import checkpoint_dir

RUN = 12
OWN_PERCENT = 10

INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("button iframe noscript object script select style svg template textarea title".split())
SKIPPED = frozenset("aside dialog footer form nav".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
SKIPPED_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
cookie cookies disqus footer menu menus nav navbar navigation newsletter notice notices popup promo related
share sidebar social sponsored subscribe toolbar""".split())
OTHERS_NAMES = frozenset("comment comments disqus related".split())
# Says of an element that it has or lacks a part, not that it is one.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
# Why an element is left out, weakest first.
PART, OTHERS, UNSEEN = 1, 2, 3
# Where a block stands: in an article inside a part that is left out, in ``main``, or in the article.
WRAPPED, IN_MAIN, IN_ARTICLE = 1, 2, 3
# By start tag: the open elements that it ends, looked for up to the nearest of some others.
ENDS = {tag: (frozenset(ended.split()), frozenset(limits.split())) for tags, ended, limits in (
    ("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form
     h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul""",
     "p", "button caption object table td template th"),
    ("li", "li", "article main menu ol table td th ul"),
    ("dd dt", "dd dt", "article dl main table td th"),
    ("td th", "caption colgroup td th", "table"),
    ("tr", "caption colgroup td th tr", "table"),
    ("tbody tfoot thead", "caption colgroup tbody td tfoot th thead tr", "table")) for tag in tags.split()}
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class _Blocks(HTMLParser):
    """Collects a page's text blocks, each with where it stands.

    Elements end where HTML ends them, also without an end tag.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self._text: list[str] = []
        # Each open element's tag, and the two values below as they were before it.
        self._open: list[tuple[str, int, int]] = []
        self._skipped, self._article = 0, 0

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append((self._article, text))
        self._text = []

    def _leave_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in UNSEEN_TAGS:
            return UNSEEN
        if tag in ("article", "main"):
            return 0
        found = PART if tag in SKIPPED or (tag == "header" and not self._article) else 0
        for name, value in attrs:
            if name == "hidden" or (name == "role" and value in SKIPPED_ROLES):
                found = max(found, PART)
            elif name in ("class", "id") and value:
                # Inside an article, "related-work" is a section: only a whole name counts.
                names = value.lower().split() if self._article else re.split(
                    r"[^a-z]+", LAYOUT_NAME.sub(" ", value.lower()))
                if not SKIPPED_NAMES.isdisjoint(names):
                    found = max(found, PART if OTHERS_NAMES.isdisjoint(names) else OTHERS)
        return found

    def _close(self, place: int) -> None:
        """End an open element and all inside it."""
        if not self._skipped:
            self.flush()
        _, self._skipped, self._article = self._open[place]
        del self._open[place:]

    def _end_before(self, tag: str) -> None:
        ended, limits = ENDS[tag]
        last = None
        for place in range(len(self._open) - 1, -1, -1):
            name = self._open[place][0]
            if name in ended:
                last = place
            elif name in limits:
                break
        if last is not None:
            self._close(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS and self._skipped < UNSEEN:
            self._end_before(tag)
        if not self._skipped:
            if tag not in INLINE:
                self.flush()
            elif tag == "br":
                self._text.append(" ")
        if tag in VOID or tag in ("html", "head", "body"):
            return
        before = (tag, self._skipped, self._article)
        if not self._skipped:
            self._skipped = self._leave_out(tag, attrs)
            if tag in ("article", "main") and self._article != WRAPPED:
                self._article = max(self._article, IN_ARTICLE if tag == "article" else IN_MAIN)
        elif (tag == "article" and self._skipped < OTHERS) or (
                tag == "main" and self._skipped < UNSEEN and not self._article):
            self.flush()
            self._skipped, self._article = 0, WRAPPED if tag == "article" else IN_MAIN
        else:
            self._skipped = max(self._skipped, self._leave_out(tag, attrs))
        if tag not in INLINE or self._skipped:
            self._open.append(before)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._skipped and (tag not in INLINE or tag == "br"):
            self.handle_starttag("br" if tag == "br" else "hr", attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self._skipped and tag not in INLINE:
            self.flush()
        for place in range(len(self._open) - 1, -1, -1):
            name, skipped, _ = self._open[place]
            if name == tag:
                # An inline end tag does not end blocks, unless the text left out began with it.
                if tag not in INLINE or not skipped or place == len(self._open) - 1:
                    self._close(place)
                return
            if name in ("article", "main") and tag not in ("article", "main"):
                return

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append(data)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The text blocks that may be the article, and whether the page marked them.

    An article inside a part that is left out is the page's own if no other is marked
    and it is longer than the text outside: then the part is a wrapper, not a sidebar
    with other pages' articles.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    wrapped = [text for place, text in parser.blocks if place == WRAPPED]
    marked = [text for place, text in parser.blocks if place > WRAPPED]
    others = marked or [text for place, text in parser.blocks if not place]
    if all(place < IN_ARTICLE for place, _ in parser.blocks) and sum(map(len, wrapped)) > sum(map(len, others)):
        return wrapped, True
    return others, bool(marked)


def _parsed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(html or "") for html in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(["\n\n".join(blocks) for blocks, _ in pages], pa.string()),
             pa.array([marked for _, marked in pages], pa.bool_())], ["row_id", "url", "text", "marked"])


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place and first words of every suffix that has ``RUN`` words."""
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            starts, stops, offsets = block.words()
            at = np.arange(len(starts))
            at = at[at + RUN <= offsets[1:][row_of(offsets)]]
            head = Rolling(block.hash_spans(starts, stops)).ranges(at, at + RUN)
            row = np.searchsorted(offsets, at, side="right") - 1
            where = pa.array(block.first + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(where), batch.column(1).take(where), pa.array(at - offsets[row], pa.int32()),
                 pa.array(head.view(np.int64))], ["row_id", "host", "place", "head"])


def _own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of which at least ``OWN_PERCENT`` of the words are in no run at the given places."""
    for batch in batches:
        keep = []
        for text, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            words = len(WORD.findall(text)) if places else 0
            covered = {word for place in places or () for word in range(place, place + RUN)}
            keep.append(not places or 100 * (words - len(covered)) >= OWN_PERCENT * words)
        yield batch.select([0, 1, 2]).filter(pa.array(keep, pa.bool_()))


def _unique_text(text: str, places: list[int]) -> str:
    """The text without the runs that begin at the given words."""
    covered = {word for place in places for word in range(place, place + RUN)}
    kept, number = [], 0
    for block in text.split("\n\n"):
        words = WORD.findall(block)
        stay = [word for i, word in enumerate(words, number) if i not in covered]
        number += len(words)
        if stay:
            kept.append(" ".join(stay))
    return "\n\n".join(kept)


def _unique_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_unique_text(text, places) if places else text for text, places in
                 zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(texts, pa.string())],
                                         ["row_id", "url", "text"])


def _repeated_runs(suffixes: DataFrame) -> DataFrame:
    """The runs (host, head) that stand on several pages of a host."""
    return suffixes.groupBy("host", "head").agg(F.min("row_id").alias("low"), F.max("row_id").alias("high")
                                                ).filter("low < high").select("host", "head")


def _run_places(suffixes: DataFrame, runs: DataFrame) -> DataFrame:
    """Where the given runs begin on each page."""
    return suffixes.join(runs, ["host", "head"], "left_semi").groupBy("row_id").agg(
        F.collect_list("place").alias("places"))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """Each page's id, url and main ``text``: its blocks, in page order, two line feeds between.

    White space inside a block becomes one space and character references are
    decoded.  Null and empty pages have an empty text.  Pages without a url share a
    host.  Ids must be unique and not null; other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("row_id"), F.col(html_column).alias("html"),
                        F.col(url_column).cast("string").alias("url"))
    kind = rows.schema["row_id"].dataType.simpleString()
    parsed = rows.mapInArrow(_parsed_rows, f"row_id {kind}, url string, text string, marked boolean").checkpoint()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    unmarked = parsed.filter("not marked and text != ''")
    plain = unmarked.select("row_id", host.alias("host"), "text")

    def suffixes(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_suffix_rows, f"row_id {kind}, host string, place int, head long")

    first = plain.groupBy("host", F.xxhash64("text")).agg(F.min("row_id").alias("row_id")).select("row_id")
    different = plain.join(first, "row_id", "left_semi")
    shared = _run_places(suffixes(different), _repeated_runs(suffixes(different)))
    own = different.join(shared, "row_id", "left").mapInArrow(_own_rows, f"row_id {kind}, host string, text string")
    places = _run_places(suffixes(plain), _repeated_runs(suffixes(own)))
    unique = unmarked.select("row_id", "text", "url").join(places, "row_id", "left").select(
        "row_id", "text", "places", "url").mapInArrow(_unique_rows, f"row_id {kind}, url string, text string")
    texts = parsed.filter("marked or text = ''").select("row_id", "url", "text").unionByName(unique)
    return texts.withColumnsRenamed({"row_id": id_column, "url": url_column})


def pages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
