"""Main text of web pages, told from boilerplate by what repeats across a host.

Pages are split into text blocks.  A suffix array over the words of a host's pages shows which
runs of a few words several pages have.  A block whose words are mostly covered by such runs is
boilerplate.  Pages with equal texts count as one, so a re-posted article does not cover itself.

Articles quote each other and are re-posted with changes, so inside an article element only runs
that most texts of the host have are boilerplate, such as a notice under every article.  Menus,
headers, footers, sidebars, notices, adverts, forms and comments that the markup names are left
out even on a host with a single page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.fm_index import sorted_suffixes
from dwellstat.llm.host_trust import url_host
from dwellstat.llm.memory import give_back_memory

RUN_WORDS = 6
RUNS_PER_BATCH = 50_000
COVERED_SHARE = 0.5
BROADCAST_RUNS = 1_000_000
CHARACTERS_PER_INDEX = 4_000_000  # of HTML; larger hosts have several suffix arrays
NOTICE_TEXTS = 10  # fewer texts do not show what every article of a host has

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|$)|<([/!?]?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|$)", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTAINERS = set("article main section div nav header footer aside form ul ol dl table figure menu dialog body fieldset".split())
_BREAKS = _CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption head html caption details summary".split())
_ASIDE = set("nav footer aside form menu dialog fieldset".split())
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share sharing "
    "sidebar social sponsored subscribe toolbar widget".split()
)
# Words that say where or what kind of box an element is, beside a word that names an aside.
_BOX_NAMES = set("bar block bottom box container inner item items left link links list main page right section site slot top wrap wrapper".split())


def _named_aside(element: str, names: str) -> bool:
    """Whether class, id or role call an element an aside.

    A name counts as a whole: "cookie-banner" and "site-header" are asides, while "cookie-recipe" and
    "related-work" are about something else.  On body and main names describe the whole page
    ("no-sidebar").  On an article only a single word counts.
    """
    if element in ("body", "main"):
        return False
    split = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return any(not words.isdisjoint(_ASIDE_NAMES) and words <= _ASIDE_NAMES | _BOX_NAMES and (len(words) == 1 or element != "article") for words in split)


def page_blocks(page: str | None) -> Iterator[tuple[int, bool, str]]:
    """Aside level, whether it lies in an article, and text of each block.

    The level is 2 where the markup says it is an aside, 1 where only an article's own name does, else 0.
    """
    stack: list[tuple[str, int, bool]] = []
    words: list[str] = []
    page, position = page or "", 0

    def block():
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield *(stack[-1][1:] if stack else (0, False)), text

    for tag in _TAG.finditer(page):
        words.append(page[position : tag.start()])
        position = tag.end()
        name = (tag[3] or "").lower()
        if name == "br" or tag[1]:
            words.append(" ")
        if name not in _BREAKS:
            continue
        yield from block()
        if name not in _CONTAINERS or tag[2] in ("!", "?"):
            continue
        if tag[2] == "/":
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        aside, article = stack[-1][1:] if stack else (0, False)
        names = " ".join(filter(None, (v for m in _NAME.finditer(tag[4] or "") for v in m.groups()))).lower()
        if name == "main":
            aside = 0
        elif name in _ASIDE or (name == "header" and not article):
            aside = 2
        elif _named_aside(name, names):
            aside = max(aside, 1 if name == "article" else 2)
        stack.append((name, aside, article or name in ("article", "main")))
    words.append(page[position:])
    yield from block()


def main_blocks(page: str | None) -> list[tuple[bool, str]]:
    """Whether it lies in an article, and text of the blocks that are no asides.

    An article that is an aside by name is the main one if the page has no other text.
    """
    blocks = list(page_blocks(page))
    level = min(1, min((aside for aside, _, _ in blocks), default=0))
    return [(article, text) for aside, article, text in blocks if aside <= level]


def judged_blocks(blocks: list[tuple[bool, str]]) -> tuple[list[str], list[str]]:
    """The blocks that may be the main text, those in an article if there is one, and the others."""
    inside, outside = ([text for article, text in blocks if article is kind] for kind in (True, False))
    return (inside, outside) if inside else (outside, [])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main and other words of each page, once per task, with a hash of its whole text."""
    seen: set[int] = set()
    for batch in batches:
        rows = []
        for host, shares, key, page in zip(*(batch[c].to_pylist() for c in ("host", "shares", "page")), batch["html"]):
            if key in seen:
                continue
            seen.add(key)
            blocks = main_blocks(page.as_py())
            if blocks:
                main, other = judged_blocks(blocks)
                content = xxhash.xxh3_64_intdigest(" ".join(text for _, text in blocks)) >> 1
                rows.append((host, content % shares, key, content, any(article for article, _ in blocks), " ".join(main), " ".join(other)))
        columns = zip(*rows) if rows else [[]] * len(_TEXTS)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TEXTS.types)], schema=_TEXTS)


_TEXTS = pa.schema([("host", pa.string()), ("share", pa.int64()), ("page", pa.int64()), ("content", pa.int64()), ("article", pa.bool_()),
                    ("main", pa.string()), ("other", pa.string())])


def shared_runs(symbols: np.ndarray, text: np.ndarray, article: np.ndarray, texts: int) -> np.ndarray:
    """Places where runs begin that other texts also have.

    ``symbols`` are word numbers, with 0 between texts; ``text`` and ``article`` tell each word's text and
    whether it lies in an article.  A run there has to be in half of all texts, any other in two, articles left out.
    """
    order = sorted_suffixes(symbols, RUN_WORDS)
    order = order[order <= len(symbols) - RUN_WORDS]
    words = [symbols[order + i] for i in range(RUN_WORDS)]
    whole = np.all(words, axis=0)
    order, words = order[whole], [w[whole] for w in words]
    if not len(order):
        return order
    run = np.cumsum(np.any([np.diff(w, prepend=-1) != 0 for w in words], axis=0)) - 1
    inside = article[order]

    def holders(chosen: np.ndarray) -> np.ndarray:
        """Number of texts that have each run at a ``chosen`` place."""
        return np.bincount(np.unique(run[chosen] * texts + text[order[chosen]]) // texts, minlength=run[-1] + 1)[run]

    frequent = max(NOTICE_TEXTS, texts / 2)
    common = np.bincount(run)[run] >= frequent  # most runs are too rare to count their texts
    return order[(inside & common & (holders(common) >= frequent)) | (~inside & (holders(~inside) > 1))]


def _indexed(pages: pa.Table) -> pa.Table:
    """Where runs begin in the main words of each page that other texts of the group also have."""
    contents, firsts, which = np.unique(pages["content"].to_numpy(), return_index=True, return_inverse=True)
    numbers: dict[str, int] = {}
    symbols, lengths = [], []
    chosen = pages.take(pa.array(firsts))
    for main, other in zip(chosen["main"], chosen["other"]):
        for part in (main, other):
            words = part.as_py().split()
            symbols.append(np.array([*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0], np.int64))
            lengths.append(len(words) + 1)
    lengths = np.array(lengths)
    begins = np.cumsum(lengths) - lengths
    part = np.repeat(np.arange(len(lengths)), lengths)
    article = np.column_stack([chosen["article"].to_numpy(), np.zeros(len(contents), bool)]).ravel()
    found = np.sort(shared_runs(np.concatenate(symbols), part // 2, article[part], len(contents)))
    found = found[part[found] % 2 == 0]
    edges = np.searchsorted(part[found], 2 * np.arange(len(contents) + 1))
    starts = np.split((found - begins[part[found]]).astype(np.int32), edges[1:-1])
    held = {page: starts[i] for page, i in zip(pages["page"].to_pylist(), which.tolist()) if len(starts[i])}
    give_back_memory()
    return pa.table({"page": pa.array(held.keys(), pa.int64()), "starts": pa.array(held.values(), pa.list_(pa.int32()))})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of host and words of each run outside articles, its place, its page and a hash of the page's text.

    The place is -1 beside an article, where the run only counts for other pages.
    """
    rows: list[tuple[np.ndarray, ...]] = []
    size = 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["run", "start", "page", "content"])

    for batch in batches:
        for host, key, page in zip(batch["host"].to_pylist(), batch["page"].to_pylist(), batch["html"]):
            blocks = main_blocks(page.as_py())
            words = " ".join(text for article, text in blocks if not article).split()
            n = len(words) - RUN_WORDS + 1
            if n < 1:
                continue
            seed = xxhash.xxh3_64_intdigest(host)
            runs = (xxhash.xxh3_64_intdigest(" ".join(words[i : i + RUN_WORDS]), seed) for i in range(n))
            content = np.array([xxhash.xxh3_64_intdigest(" ".join(text for _, text in blocks))], dtype=np.uint64).view(np.int64)
            start = np.full(n, -1, np.int32) if any(article for article, _ in blocks) else np.arange(n, dtype=np.int32)
            rows.append((np.fromiter(runs, np.uint64, n).view(np.int64), start, np.full(n, key), np.repeat(content, n)))
            size += n
            if size >= RUNS_PER_BATCH:
                yield packed()
                rows.clear()
                size = 0
    if rows:
        yield packed()


def _runs_across_indexes(pages: DataFrame) -> DataFrame:
    """Repeated runs outside articles on hosts with several suffix arrays, where a run's copies may lie in two of them."""
    runs = pages.mapInArrow(_runs, "run bigint, start int, page bigint, content bigint")
    shared = runs.groupBy("run").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("run")
    shared = shared.checkpoint()  # a join with a stored table can split a frequent run over tasks
    return runs.where("start >= 0").join(shared, "run").groupBy("page").agg(F.collect_set("start").alias("starts"))


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``page`` and ``starts``: where runs begin in the main words of a page that other texts of its host also have.

    ``pages`` has ``host``, ``html`` and ``page``, a number for each distinct pair of them.  The texts of a
    large host are dealt to several suffix arrays at random; each shows what most articles have.
    """
    size = F.ceil(F.sum(F.char_length("html")) / CHARACTERS_PER_INDEX).cast("int")
    large = pages.groupBy("host").agg(size.alias("shares")).where("shares > 1").checkpoint()
    dealt = pages.join(F.broadcast(large), "host", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    texts = dealt.select("host", "shares", "page", "html").mapInArrow(
        _texts, "host string, share bigint, page bigint, content bigint, article boolean, main string, other string"
    )
    indexed = texts.groupBy("host", "share").applyInArrow(_indexed, "page bigint, starts array<int>")
    if large.isEmpty():
        return indexed
    both = indexed.unionByName(_runs_across_indexes(pages.join(F.broadcast(large), "host").select("host", "html", "page")))
    return both.groupBy("page").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))


def unique_blocks(texts: list[str], starts: list[int]) -> list[str]:
    """The blocks of a page that repeated runs, which begin at the words ``starts``, cover by less than half.

    If they cover every block, the page is a changed copy of another one and keeps its text.
    """
    lengths = [len(text.split()) for text in texts]
    edges = np.zeros(sum(lengths) + RUN_WORDS + 1, dtype=np.int64)
    np.add.at(edges, np.array(starts, dtype=np.int64), 1)
    np.add.at(edges, np.array(starts, dtype=np.int64) + RUN_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    ends = np.cumsum(lengths, dtype=np.int64)
    shares = (covered[ends] - covered[ends - lengths]) / np.maximum(lengths, 1)
    return [text for text, share in zip(texts, shares) if share < COVERED_SHARE] or texts


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; blocks are joined by an empty line.

    If a page has an article or main element that is no aside itself, only its blocks count, otherwise all that the
    markup does not name an aside.  Blocks that the host's repeated runs cover are left out.  A NULL
    or empty page has an empty text.
    """
    named = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).withColumn("page", F.xxhash64("host", "html"))
    repeated = repeated_runs(named.select("host", "html", "page")).checkpoint()
    size = repeated.agg(F.sum(F.size("starts"))).first()[0] or 0
    if size <= BROADCAST_RUNS:  # else the pages are shuffled to their runs
        repeated = F.broadcast(repeated)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, starts in zip(batch["html"], batch["starts"].to_pylist()):
                found, _ = judged_blocks(main_blocks(page.as_py()))
                if starts:
                    found = unique_blocks(found, starts)
                texts.append("\n\n".join(found))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return named.join(repeated, "page", "left").select("page_id", "url", "html", "starts").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
