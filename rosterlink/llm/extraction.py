"""Extract the main text of web pages with wrappers inferred from each host's pages.

Pages of one host are made from a few templates. Their streams of tags and
texts are aligned one after another: neighbouring repeats fold into repeated
groups, parts that only some pages have become optional groups, and texts
that differ become slots. The result is a wrapper, a regular expression
without alternatives. Its slots are judged by where they stand and whether
different pages have the same text there, and each page is aligned with its
host's wrapper to read the slots of the article.

Tasks first align their own pages, so a host sends one wrapper per task to be
merged, however many pages it has.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.url_rules import split_url
from rosterlink.session import run_folder

# What stands in a tag after its name. Quotes enclose a value only right after an equals sign.
ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)|[^>])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b{ATTRIBUTES}>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Tags inside a block of text; all others end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A tag that ends an open one of its group, as HTML leaves such end tags out.
IMPLIED = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th",
           "th": "td th", "option": "option"}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol pre section table ul".split())
MAIN = frozenset(["article", "main"])
# Elements whose class, id and role never tell that they surround an article.
NEVER_OUTSIDE = MAIN | {"html", "body"}
MAIN_STARTS, MAIN_ENDS = frozenset(["<article>", "<main>"]), frozenset(["</article>", "</main>"])
# Elements, and words in class, id and role, of what surrounds an article.
OUTSIDE_TAGS = frozenset("head nav footer aside form button select input label dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo "
    "related reply replies responses search share sharing sidebar signup social sponsored subscribe toolbar "
    "widget contentinfo complementary masthead alert".split())

# What stands between the links of a menu.
SEPARATORS = re.compile(r"[\s|/\\·•*»›>–—,-]+")
# A text that so many different pages have at the same place belongs to the template.
FIXED_PAGES = 2

TEXT, REPEATED = "#", "+"
LONGEST_REPEAT = 24
MERGES_AT_ONCE = 32


def _free_article(tokens: list[str], texts: list[str], named: list[tuple[int, int, int]]) -> None:
    """Take the words of surroundings from the elements that hold the article, as in ``<div id="search-content">``.

    ``named`` has the first token, the end and the depth of each element with
    such words. The article is the article or main element with the most text
    of its own; a page without one has it where its longest text is. What lies
    in an element named just so, as in ``<div id="comments">``, counts only
    if there is nothing else. Like elements around other articles, such as
    those of a list, lose their words too.
    """
    starts = [i for i, token in enumerate(tokens) if token in MAIN_STARTS]
    holders = [e for e in named if bisect(starts, e[0]) < bisect(starts, e[1])] if starts else named
    if not holders:
        return
    articles, apart, rest = Counter(), Counter(), (Counter(), Counter())
    around, number = [], 0
    for i, token in enumerate(tokens):
        if token[0] == TEXT:
            size, number = len(texts[number]), number + 1
            if any(element.split(" ")[0] in OUTSIDE_TAGS for element in token[1:].split("/")):
                continue
            exactly = " =" in token
            if around:
                (rest[0] if exactly else articles)[around[-1]] += size
            else:
                (rest[1] if exactly else apart)[i] += size
        elif token in MAIN_STARTS:
            around.append(i)
        elif token in MAIN_ENDS:
            around.pop()
    sizes = articles or max(rest[0], apart, key=lambda c: sum(c.values())) or rest[1]
    if not sizes:
        return
    article = max(sizes, key=sizes.get)
    like = {tokens[start] for start, end, _ in holders if start < article < end}
    for start, end, depth in holders:
        if tokens[start] in like and (starts or start < article < end):
            tokens[start] = tokens[start].split(" ")[0] + ">"
            for i in range(start + 1, end):
                if tokens[i][0] == TEXT:
                    path = tokens[i][1:].split("/")
                    path[depth] = path[depth].split(" ")[0]
                    tokens[i] = TEXT + "/".join(path)


def tokenize(page: str) -> tuple[list[str], list[str], list[int]]:
    """Structure tokens of a page, its texts in order, and the block each text belongs to.

    A token is ``<tag words>``, ``</tag>``, or for a text ``#`` and the
    elements it is in. The words tell that an element surrounds articles; one
    that is a whole class, id or role has ``=`` before it. Inline tags other
    than links are left out, and implied end tags are put in.
    """
    tokens, texts, blocks, is_open, inside, block = [], [], [], [], [], 0
    starts, named = [], []

    def close(tag: str) -> None:
        while is_open:
            last = is_open.pop()
            start, label = starts.pop(), inside.pop()
            tokens.append(f"</{last}>")
            if label != last:
                named.append((start, len(tokens), len(inside)))
            if last == tag:
                break

    for match in TOKEN.finditer(page):
        if match["text"] is not None:
            if texts and blocks[-1] == block and tokens[-1][0] == TEXT:
                texts[-1] += match["text"]
            elif not match["text"].isspace() or (texts and blocks[-1] == block):
                tokens.append(TEXT + "/".join(inside))
                texts.append(match["text"])
                blocks.append(block)
            continue
        if match["tag"] is None:
            block += match["raw"] is not None
            continue
        tag = match["tag"].lower()
        if tag in INLINE:
            if tag == "br" and texts and blocks[-1] == block:
                texts[-1] += "\n"
            if tag != "a":
                continue
        else:
            block += 1
        if match["close"]:
            if tag in is_open:
                close(tag)
            continue
        ends = IMPLIED.get(tag, "p" if tag in ENDS_PARAGRAPH else "").split()
        if is_open and (is_open[-1] in ends or (is_open[-1] == "a" and len(is_open) > 1
                                                and is_open[-2] in ends)):
            close(next(t for t in reversed(is_open) if t in ends))
        label = tag
        if match["attributes"] and tag not in NEVER_OUTSIDE:
            values = [value for groups in ATTRIBUTE.findall(match["attributes"]) for value in groups]
            words = {w for value in values
                     for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())} & OUTSIDE_WORDS
            if words:
                names = {name for value in values for name in value.lower().split()}
                label = " ".join([tag, *("=" * (w in names) + w for w in sorted(words))])
        tokens.append(f"<{label}>")
        if tag not in EMPTY:
            is_open.append(tag)
            inside.append(label)
            starts.append(len(tokens) - 1)
    while is_open:
        close("")
    if named:
        _free_article(tokens, texts, named)
    return tokens, texts, blocks


# An item of a wrapper is a list: [token, optional], [text token, optional, checksum, texts, pages] with the
# checksum of a text that never changed (else null), on a page the texts' numbers, and the checksums of up to
# FIXED_PAGES different pages that have the unchanged text, or [REPEATED, optional, items].


def _key(item: list) -> str:
    """What an item is aligned by: its token, or the token that a repeated group begins with."""
    return REPEATED + _key(item[2][0]) if item[0] == REPEATED else item[0]


def align(one: list[list], other: list[list]) -> list[list]:
    """One sequence for both: shared items once, the rest optional.

    Texts found at both places become a slot, and keep the numbers of both.
    """
    result, i, j = [], 0, 0
    keys = [_key(x) for x in one], [_key(x) for x in other]
    matches = ([(0, 0, len(one)), (len(one), len(other), 0)] if keys[0] == keys[1]
               else SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks())
    for a, b, size in matches:
        result += [[x[0], True, *x[2:]] for x in (*one[i:a], *other[j:b])]
        for x, y in zip(one[a:a + size], other[b:b + size], strict=True):
            merged = [x[0], x[1] or y[1]]
            if x[0] == REPEATED:
                merged.append(align(x[2], y[2]))
            elif x[0][0] == TEXT:
                same = x[2] is not None and x[2] == y[2]
                pages = x[4] if x[4] == y[4] else sorted({*x[4], *y[4]})[:FIXED_PAGES]
                merged += [x[2], x[3] + y[3], pages] if same else [None, x[3] + y[3], []]
            result.append(merged)
        i, j = a + size, b + size
    return result


def _repeat(shapes: list) -> int:
    """How many of the last items repeat those before them, or the repeated group before them; 0 if none."""
    last = shapes[-1]
    for size in range(1, min(LONGEST_REPEAT, len(shapes) - 1) + 1):
        before = shapes[-size - 1]
        if before == last and (last[0] == REPEATED if size == 1 else shapes[-2 * size:-size] == shapes[-size:]):
            return size
        if before[0] == REPEATED and before[-1] == last and before[1:] == tuple(shapes[-size:]):
            return size
    return 0


def fold(tokens: list[str], texts: list[str]) -> list[list]:
    """A page's tokens as items, neighbouring repeats folded into repeated groups.

    An element that holds only text always counts as repeated: one
    paragraph and several are the same template. Pages with the same texts
    count as one page.
    """
    items, shapes, number = [], [], 0
    page = zlib.crc32("\0".join(texts).encode("utf-8", "replace"))
    for token in tokens:
        if token[0] == TEXT:
            items.append([token, False, zlib.crc32(texts[number].encode("utf-8", "replace")), [number], [page]])
            number += 1
        else:
            items.append([token, False])
        shapes.append(token)
        if len(items) >= 3 and token.startswith("</") and shapes[-2][0] == TEXT and shapes[-3][0] == "<" \
                and shapes[-3][1] != "/":
            items[-3:] = [[REPEATED, False, items[-3:]]]
            shapes[-3:] = [(REPEATED, *shapes[-3:])]
        while token.startswith("</") and (size := _repeat(shapes)):
            before = shapes[-size - 1]
            if size == 1 and before == shapes[-1] and before[0] == REPEATED:
                items[-2][2] = align(items[-2][2], items[-1][2])
            elif before[0] == REPEATED and before[1:] == tuple(shapes[-size:]):
                items[-size - 1][2] = align(items[-size - 1][2], items[-size:])
            else:
                items[-2 * size:-size] = [[REPEATED, False, align(items[-2 * size:-size], items[-size:])]]
                shapes[-2 * size:-size] = [(REPEATED, *shapes[-size:])]
            del items[-size:], shapes[-size:]
    return items


def forget_texts(items: list[list]) -> list[list]:
    """The items without their page's text numbers, as a wrapper."""
    return [[x[0], x[1], forget_texts(x[2])] if x[0] == REPEATED
            else [x[0], x[1], x[2], [], x[4]] if x[0][0] == TEXT else x for x in items]


def article_texts(items: list[list], texts: list[str], blocks: list[int]) -> list[int]:
    """The numbers of a page's texts that belong to the article, after aligning it with its wrapper.

    Within an article or main element, if the page has one with text, that
    is all but parts that surround articles. Elsewhere it is every block
    outside such parts, with its links, unless it is only links or other
    pages have the same text there.
    """
    inside, outside, written = [], [], set()

    def walk(items: list[list]) -> None:
        for item in items:
            if item[0] == REPEATED:
                walk(item[2])
            elif item[0][0] == TEXT and item[3]:
                path = [element.split(" ") for element in item[0][1:].split("/")]
                tags = {element[0] for element in path}
                if tags & OUTSIDE_TAGS or any(len(element) > 1 for element in path):
                    continue
                if tags & MAIN:
                    inside.extend(item[3])
                elif "header" not in tags:
                    outside.extend(item[3])
                    if "a" not in tags and len(item[4]) < FIXED_PAGES:
                        written.update(blocks[n] for n in item[3] if SEPARATORS.sub("", html.unescape(texts[n])))

    walk(items)
    return sorted(inside or (n for n in outside if blocks[n] in written))


def page_text(page: str, wrapper: list[list]) -> str:
    """The article's blocks in page order, one per line."""
    tokens, texts, blocks = tokenize(page)
    found: dict[int, str] = {}
    for number in article_texts(align(wrapper, fold(tokens, texts)), texts, blocks):
        found[blocks[number]] = found.get(blocks[number], "") + texts[number]
    lines = (" ".join(html.unescape(text).split()) for text in found.values())
    return "\n".join(line for line in lines if line)


def infer_wrappers(pages: DataFrame, host: str, page: str) -> DataFrame:
    """``host, wrapper``: one wrapper per host, as JSON, from all of its pages."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1), strict=True):
                tokens, texts, _ = tokenize(value.as_py())
                items = forget_texts(fold(tokens, texts))
                known = wrappers.get(name.as_py())
                wrappers[name.as_py()] = items if known is None else align(known, items)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(wrappers), pa.string()),
             pa.array([json.dumps(w) for w in wrappers.values()], pa.string())], names=["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(json.loads, sorted(rows["wrapper"]))
        for wrapper in rest:
            first = align(first, wrapper)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(first)]})

    schema = "host string, wrapper string"
    parts = pages.select(host, page).mapInArrow(by_task, schema).distinct()
    some = F.pmod(F.xxhash64("wrapper"), F.lit(MERGES_AT_ONCE))
    return parts.groupBy("host", some).applyInPandas(merge, schema) \
        .groupBy("host").applyInPandas(merge, schema)


def main_texts(pages: DataFrame, key: str, url: str = "url", page: str = "html") -> DataFrame:
    """``key, url, text``: the main text of every page, empty if it has none.

    A null page is empty. Pages without a host share one wrapper. Keys may
    be null or repeat; every row is read. Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(page).cast("string"), F.lit("")).alias("page"),
                        split_url(F.col(url).cast("string"))[0].alias("host"))
    path = f"{run_folder(pages.sparkSession, 'extraction')}/wrappers"
    infer_wrappers(rows, "host", "page").write.parquet(path)
    wrappers = pages.sparkSession.read.parquet(path)
    schema = T.StructType([T.StructField(key, pages.schema[key].dataType),
                           T.StructField(url, pages.schema[url].dataType), T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, list] = {}
            texts = []
            for value, wrapper in zip(batch.column(2), batch.column(3), strict=True):
                name = wrapper.as_py()
                if name not in known:
                    known[name] = json.loads(name)
                texts.append(page_text(value.as_py(), known[name]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=schema.fieldNames())

    return rows.join(wrappers, "host").select("key", "url", "page", "wrapper").mapInArrow(extract, schema)
