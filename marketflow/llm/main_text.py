"""Main text of web pages, with repeated runs found by suffix arrays per host.

Markup tells articles from menus, headers and the like. The token streams of
a host's pages are concatenated and sorted by suffix. Runs that several pages
repeat are boilerplate in text outside articles; inside articles, which may
share passages, those that half of the host's pages repeat. Blocks that such
runs cover are removed.

Only hashed tokens travel to the host's comparison. What comes back are the
covered blocks of the few pages that have any; texts are then taken from the
pages where they lie.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import read_table, stored

# Pages of one host that are compared in one go, about.
GROUP_PAGES = 500
MAX_LARGE_HOSTS = 1_000_000
MAX_KNOWN = 1_000_000  # words whose hashes a task remembers
# A run of this many tokens (a power of two) on this many pages is boilerplate; a block goes when this share of it is covered.
RUN_TOKENS = 8
RUN_PAGES = 3
COVERED = 0.5
# Inside articles, a run must be on this share of the host's pages, and on more than a few articles may share.
SITE_SHARE = 0.5
SITE_PAGES = 5

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|title|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
CHROME = frozenset("nav footer aside form button menu head dialog".split())
# Class names are compared whole, with common words before and after them.
_AROUND = r"(?:(?:site|page|main|top|post|user|reader|global)[-_])?(?:{})(?:[-_]?(?:\d+|area|articles|bar|block|box|buttons|container|" \
    r"form|icons|links|list|posts|section|slot|stories|unit|wrapper))*"
CHROME_NAME = re.compile(_AROUND.format(
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|login|menu|modal|nav|navbar|navigation|newsletter|"
    "pagination|pop-?up|promo|recommended|recommendations|related|replies|respond|share|sharing|side-?bar|signup|skip|social|sponsor|sponsored|"
    "subscribe|toolbar|widget"), re.I)
# These may name parts of an article as well, so they count outside articles only.
OPEN_NAME = re.compile(_AROUND.format("copyright|footer|header|legal|masthead|notice|search|tags"), re.I)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
CHROME_ROLE = re.compile(r"\b(?:navigation|contentinfo|complementary|search|dialog|alert)\b", re.I)
ARTICLE, OPEN, OUTSIDE = 2, 1, 0
WRAPPED, INNER = -1, -2  # inside a block that only its class name marks, and an article in there


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """(zone, text) of each block in page order: in an article, in the open, or in menus and the like."""
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    page, zone, last = page or "", OPEN, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((zone, text))

    for tag in TAG.finditer(page):
        parts.append(page[last : tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if not name or name in EMPTY and name != "hr":
            continue
        if name in BLOCKS or name in CHROME:
            end_block()
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    zone = stack[depth][1]
                    del stack[depth:]
                    break
        elif name in BLOCKS or name in CHROME or tag[4]:
            stack.append((name, zone))
            marked = chrome_mark(name, tag[4], zone)
            if marked == OUTSIDE:
                zone = OUTSIDE
            elif name in ("article", "main"):
                zone = {OPEN: ARTICLE, WRAPPED: INNER}.get(zone, zone)
            elif marked == WRAPPED:
                zone = WRAPPED if zone == OPEN else OUTSIDE if zone in (ARTICLE, INNER) else zone
    parts.append(page[last:])
    end_block()
    # An article in a wrapper is the page's own only if there is no other.
    inner = OUTSIDE if any(zone == ARTICLE for zone, _ in blocks) else ARTICLE
    return [(inner if zone == INNER else max(zone, OUTSIDE), text) for zone, text in blocks]


def chrome_mark(name: str, attributes: str, zone: int) -> int | None:
    """OUTSIDE for menus and the like, WRAPPED if only a class name says so, else None."""
    if name in CHROME or name == "header" and zone not in (ARTICLE, INNER) or HIDDEN.search(attributes):
        return OUTSIDE
    if "=" not in attributes or name in ("html", "body"):
        return None
    names = " ".join(NAMED.findall(attributes))
    if name not in ("article", "main") and CHROME_ROLE.search(names):
        return OUTSIDE
    whole = names.replace('"', " ").replace("'", " ").split()
    found = any(CHROME_NAME.fullmatch(n) or zone not in (ARTICLE, INNER) and OPEN_NAME.fullmatch(n) for n in whole)
    return WRAPPED if found else None


def hashed_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Zones, sizes and hashed tokens of each page's blocks, in page order."""
    known: dict[str, int] = {}
    for batch in batches:
        rows = []
        for page in batch["html"]:
            blocks = page_blocks(page)
            words = [text.split() for _, text in blocks]
            for block in words:
                for word in block:
                    if word not in known:
                        known[word] = crc32(word.encode()) - 2**31
            tokens = np.fromiter((known[word] for block in words for word in block), np.int32)
            rows.append(([zone for zone, _ in blocks], [len(block) for block in words], tokens))
            if len(known) > MAX_KNOWN:
                known.clear()
        yield batch.drop(columns="html").assign(**dict(zip(("zones", "sizes", "tokens"), zip(*rows, strict=True), strict=True)))


def token_streams(pages: pd.DataFrame) -> list[np.ndarray]:
    """Two streams of tokens per page, outside and inside its article."""
    streams = []
    for zones, sizes, tokens in pages[["zones", "sizes", "tokens"]].itertuples(index=False):
        inside = np.repeat(np.asarray(zones) == ARTICLE, sizes)
        streams += [np.asarray(tokens, np.int64)[~inside] + 2**31, np.asarray(tokens, np.int64)[inside] + 2**31]
    return streams


def joined_streams(streams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All streams in one, each ended by a separator of its own; each token's stream; and where a whole run begins."""
    lengths = np.array([len(s) + 1 for s in streams])
    joined = np.concatenate([np.append(s, -1 - i) for i, s in enumerate(streams)])
    left = np.repeat(np.cumsum(lengths) - 1, lengths) - np.arange(len(joined))
    return joined, np.repeat(np.arange(len(streams)), lengths), left >= RUN_TOKENS


def run_ranks(joined: np.ndarray) -> np.ndarray:
    """The suffixes ranked by their first 1, 2, 4, 8 tokens; equal ranks are equal runs."""
    rank = np.unique(joined, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < RUN_TOKENS:
        following = np.append(rank[width:], np.arange(-min(width, len(rank)), 0))
        rank = np.unique(rank * (2 * len(rank) + 2) + following + width, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return rank


def run_names(joined: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the run at each token, the same in every part of a host."""
    name, width = joined.astype(np.uint64), 1
    while width < RUN_TOKENS:
        name = (name ^ (name >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        name = name * np.uint64(0x9E3779B97F4A7C15) + np.append(name[width:], np.zeros(min(width, len(name)), np.uint64))
        width *= 2
    return (name ^ (name >> np.uint64(32))).view(np.int64)


def covered_blocks(pages: pd.DataFrame, of: np.ndarray, starts: np.ndarray) -> list[list[int] | None]:
    """The blocks of each page that repeated runs, which begin at ``starts``, cover; None for a page without any."""
    covered = np.append(0, np.cumsum(np.convolve(starts, np.ones(RUN_TOKENS, np.int64))[: len(starts)] > 0))
    begins, out = np.searchsorted(of, np.arange(2 * len(pages))), []
    for i, (zones, sizes) in enumerate(zip(pages["zones"], pages["sizes"], strict=True)):
        at, found = [begins[2 * i], begins[2 * i + 1]], []
        for k, (zone, size) in enumerate(zip(zones, sizes, strict=True)):
            inside = int(zone == ARTICLE)
            if zone != OUTSIDE and covered[at[inside] + size] - covered[at[inside]] >= COVERED * size:
                found.append(k)
            at[inside] += size
        out.append(found or None)
    return out


def text_left(blocks: list[tuple[int, str]], covered: Iterable[int] = ()) -> str:
    """The text of a page's article, or else its open text, without the ``covered`` blocks."""
    gone, wanted = set(covered), max((zone for zone, _ in blocks), default=OPEN)
    keep = [text for k, (zone, text) in enumerate(blocks) if zone == wanted != OUTSIDE and k not in gone]
    # An article that is repeated as a whole is a copy, not boilerplate.
    return "\n\n".join(keep or [text for zone, text in blocks if zone == ARTICLE])


def site_wide(pages: int) -> int:
    """On how many of a host's pages a run must be to count as boilerplate inside articles too."""
    return max(SITE_PAGES, math.ceil(SITE_SHARE * pages))


def first_look(group: pd.DataFrame) -> pd.DataFrame:
    """The covered blocks of the pages of a host, or of a part of it.

    In a part, pages whose text depends on the host's other parts give their
    tokens instead, and the first row holds the part's runs with the number of
    pages that have them outside articles and anywhere.
    """
    joined, of, whole = joined_streams(token_streams(group))
    rank, article = run_ranks(joined), of % 2 == 1

    def pages_with(where: np.ndarray) -> np.ndarray:
        pairs = np.sort(rank[where] * len(group) + of[where] // 2)
        return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // len(group), minlength=len(rank))

    outside, anywhere = pages_with(whole & ~article), pages_with(whole)
    out = group.assign(covered=None, runs=None, outside=None, anywhere=None)
    if pd.isna(group["host_pages"].iloc[0]):
        starts = np.where(article, anywhere[rank] >= site_wide(len(group)), outside[rank] >= RUN_PAGES) & whole
        out = out.assign(covered=covered_blocks(group, of, starts), zones=None, sizes=None, tokens=None)
        return out[out["covered"].notna()]
    # Pages are dealt to parts by hash, so a run on half of them is on far more than a tenth of each part.
    common = anywhere >= len(group) * SITE_SHARE / 5
    unsure = np.array([max(zones, default=OUTSIDE) == OPEN for zones in group["zones"]])
    unsure[of[whole & article & common[rank]] // 2] = True
    for column in ("zones", "sizes", "tokens"):
        out[column] = out[column].where(unsure, None)
    ranks, at = np.unique(np.where(whole & (common | (outside > 0))[rank], rank, -1), return_index=True)
    ranks, at = ranks[ranks >= 0], at[ranks >= 0]
    for column, values in (("runs", run_names(joined)[at]), ("outside", outside[ranks]), ("anywhere", anywhere[ranks])):
        out[column] = [values] + [None] * (len(out) - 1)
    return out[unsure | out["runs"].notna()]


def second_look(group: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
    """Covered blocks of a part's unsure pages, given those of its runs that the whole host repeats."""
    if group.empty:
        return pd.DataFrame(columns=["host", "page", "covered"], dtype=object)
    joined, of, whole = joined_streams(token_streams(group))
    names = run_names(joined)
    inside, outside = (np.isin(names, repeated["run"][repeated[where].astype(bool)]) for where in ("in_articles", "in_open"))
    starts = np.where(of % 2 == 1, inside, outside) & whole
    return group[["host", "page"]].assign(covered=covered_blocks(group, of, starts)).dropna()


def final_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text_left(page_blocks(page), () if covered is None else covered) for page, covered in zip(batch["html"], batch["covered"])]
        yield batch[["page_id", "url"]].assign(text=texts)


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text.

    ``text`` holds the blocks of the page's article in page order, joined by
    an empty line, with white space inside a block made single, without
    blocks that half of the host's pages repeat. A page without an article
    gives its open text that no other pages of the host repeat. Null and
    empty html give an empty text. A url without a host, or null, stands for
    a host of its own. Repeated rows are pages of their own.

    Large hosts are sorted in parts; the pages that have a run are summed over
    all parts, so the result does not depend on the size of a host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("page"))
    most = max(GROUP_PAGES, pages.count() // MAX_LARGE_HOSTS)
    # No more than MAX_LARGE_HOSTS hosts can have so many pages, so this table may be sent to every task.
    large = stored(named.groupBy("host").agg(F.count("*").alias("host_pages")).where(F.col("host_pages") > most), "main_text")
    part = F.expr(f"pmod(xxhash64(page_id, monotonically_increasing_id()), coalesce(ceil(host_pages / {most}), 1))")
    blocks = "zones array<int>, sizes array<int>, tokens array<int>"
    hashed = named.join(F.broadcast(large), "host", "left").select("host", part.alias("part"), "host_pages", "page", "html").mapInPandas(
        hashed_blocks, f"host string, part long, host_pages long, page long, {blocks}")
    looked = stored(
        hashed.groupBy("host", "part").applyInPandas(
            first_look, f"host string, part long, host_pages long, page long, {blocks}, covered array<int>, "
            "runs array<long>, outside array<long>, anywhere array<long>"), "main_text")
    runs = looked.where("runs is not null").select(
        "host", "part", "host_pages", F.inline(F.arrays_zip(F.col("runs").alias("run"), "outside", "anywhere")))
    needed = F.greatest(F.lit(SITE_PAGES), F.ceil(F.first("host_pages") * SITE_SHARE))
    repeated = runs.groupBy("host", "run").agg(
        (F.sum("outside") >= RUN_PAGES).alias("in_open"), (F.sum("anywhere") >= needed).alias("in_articles"),
    ).where("in_open or in_articles")
    found = stored(runs.select("host", "part", "run").join(repeated, ["host", "run"]), "main_text")
    settled = looked.where("tokens is not null").select("host", "part", "page", "zones", "sizes", "tokens").groupBy("host", "part").cogroup(
        found.groupBy("host", "part")).applyInPandas(second_look, "host string, page long, covered array<int>")
    # Equal pages of a host have equal blocks covered. Few pages have any; Spark picks the join by the size of this table.
    covered = stored(
        looked.where("covered is not null").select("host", "page", "covered").union(settled).dropDuplicates(["host", "page"]), "main_text")
    return named.join(covered, ["host", "page"], "left").select("page_id", "url", "html", "covered").mapInPandas(
        final_texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
