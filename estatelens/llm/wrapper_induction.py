"""Extract the main text of web pages with wrappers learned from each host's pages.

Pages of a host share a template. Each page is reduced to its outline, the tree of its block
elements with repeated siblings taken together. The host's most frequent outline is its template,
and every page's outline is aligned with it by simple tree matching. Text that stays the same on
most of a host's pages belongs to the template; slots whose text varies hold content. A page's main
text is all its text but the template's and the parts marked as menus, notices, adverts and the like.
A mark that encloses nearly all of a host's varying text says nothing there and is ignored.

Statistics are counted over all pages before anything is joined back, so a host with very many
pages is never in one place. Identical articles count once, so copies don't look like a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, stored, text_slices
from estatelens.llm.url_rules import host_of

# Elements that don't end a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never read.
SILENT = set("head title script style noscript template iframe object svg canvas audio video math".split())
FURNITURE = set("nav footer aside form button select textarea dialog menu fieldset".split())
# Words in class, id and role that mark page furniture.
MARKS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|"
    r"overlay|sidebar|side-bar|complementary|menu|nav|navbar|navigation|breadcrumbs?|masthead|site-?header|page-?header|footer|"
    r"comments?|commentlist|disqus|respond|repl(y|ies)|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|signup|"
    r"login|search|widget|toolbar|pagination|pager|contentinfo)(?![a-z])")
# Marks of what readers write, which may be far longer than the article.
COMMENTS = re.compile(r"(comments?|commentlist|disqus|respond|repl(y|ies))$")
# Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
# Start tags that can stand in a head; any other one ends it.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template head".split())


class Outline(HTMLParser):
    """The outline of a page and its lines of text, each with the outline node that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str]] = [(0, "")]
        self.kids: list[list[int]] = [[]]
        self.at = [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.lines: list[tuple[int, str, int]] = []
        self.words: list[str] = []
        self.silent = 0
        self.linked = False
        self.plain = 0

    def flush(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.lines.append((self.open[-1][1], text, self.plain))
            self.words, self.plain = [], 0

    def child(self, parent: int, label: str) -> int:
        """The outline node for the next child of `parent`; a repeated sibling shares its node."""
        kids = self.kids[parent]
        for i in range(self.at[parent], len(kids)):
            if self.nodes[kids[i]][1] == label:
                self.at[parent] = i
                break
        else:
            self.at[parent] = len(kids)
            kids.append(len(self.nodes))
            self.nodes.append((parent, label))
            self.kids.append([])
            self.at.append(0)
        node = kids[self.at[parent]]
        self.at[node] = 0
        return node

    def close_from(self, at: int) -> None:
        """Close the open elements from number `at` on."""
        self.silent -= sum(t in SILENT for t, _ in self.open[at:])
        del self.open[at:]

    def end_head(self, tag: str) -> None:
        """Close an open head where `tag` can't stand in it; the end tag of a head is optional."""
        if self.silent and (tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD):
            for i, (name, _) in enumerate(self.open):
                if name == "head":
                    self.close_from(i)
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            self.linked |= tag == "a"
            return
        self.flush()
        if tag in VOID:
            return
        tags = [t for t, _ in self.open]
        if "p" == tags[-1]:  # a block ends an open paragraph
            self.open.pop()
        elif tag in ENDS:
            for i in range(len(tags) - 1, 0, -1):
                if tags[i] in ENDS[tag]:
                    self.close_from(i)
                    break
                if tags[i] in ("ul", "ol", "dl", "table", "select"):
                    break
        named = " ".join(sorted(v for k, v in attrs if k in ("class", "id", "role") and v)).lower()
        label = tag + ("." + re.sub(r"[\s\d|:]+", " ", named) if named else "") + ("!" if any(k == "hidden" for k, _ in attrs) else "")
        self.open.append((tag, self.child(self.open[-1][1], label)))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.linked &= tag != "a"
            return
        self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.end_head("")
        if not self.silent:
            self.words.append(data)
            self.plain += 0 if self.linked else len(data.strip())


def outline(html: str) -> tuple[str, list[tuple[int, str, int]]]:
    """(outline as text, [(node, line of text, its characters outside links)]) of a page."""
    page = Outline()
    page.feed(html)
    page.close()
    page.flush()
    return "|".join(f"{parent}:{label}" for parent, label in page.nodes), page.lines


@lru_cache(4096)
def tree(text: str) -> tuple[list[str], list[int], list[list[int]]]:
    """Labels, parents and children of an outline."""
    parts = [x.split(":", 1) for x in text.split("|")]
    labels, parents, kids = [x[1] for x in parts], [int(x[0]) for x in parts], [[] for _ in parts]
    for node, parent in enumerate(parents[1:], 1):
        kids[parent].append(node)
    return labels, parents, kids


@lru_cache(4096)
def marks(text: str) -> list[tuple[str, ...]]:
    """For each node of an outline, what marks it or a node around it as page furniture, outermost first.

    A mark is an element, or a class up to the word that marks it: `has-sidebar` isn't `sidebar`.
    """
    labels, parents, _ = tree(text)
    out, inside = [()], [False]
    for label, parent in zip(labels[1:], parents[1:], strict=True):
        tag, _, named = label.rstrip("!").partition(".")
        site_header = tag == "header" and not inside[parent]
        own = [f"<{label}>"] if tag in FURNITURE or site_header or label.endswith("!") else []
        if tag not in ("html", "body", "article", "main"):
            own += [word[: m.end()] for word in named.split() for m in MARKS.finditer(word)]
        out.append(tuple(dict.fromkeys((*out[parent], *own))))
        inside.append(inside[parent] or tag in ("article", "main"))
    return out


@lru_cache(4096)
def ignored_marks(text: str, sizes: tuple[tuple[int, int], ...], times: int, more: int) -> frozenset[str]:
    """Marks that enclose the text itself; `sizes`: characters by node.

    That is so if a mark encloses over `times` the unmarked text and `more` characters, or if there
    is no unmarked text. The largest is ignored first; marks inside it are then judged anew. Threads
    of comments are often longer than their article, so their marks are ignored only if there is
    no text outside them at all.
    """
    above, ignored = marks(text), set()
    while True:
        outside, enclosed = 0, {}
        for node, size in sizes:
            left = [m for m in above[node] if m not in ignored]
            outside += 0 if left else size
            for mark in left:
                enclosed[mark] = enclosed.get(mark, 0) + size
        most = [m for m in enclosed if not COMMENTS.search(m)] or ([] if outside else list(enclosed))
        largest = max(most, key=enclosed.get, default=None)
        if largest is None or enclosed[largest] <= (times * outside + more if outside else 0):
            return frozenset(ignored)
        ignored.add(largest)


@lru_cache(4096)
def furniture(text: str, ignored: frozenset[str]) -> list[bool]:
    """For each node of an outline, whether it or a node around it is page furniture."""
    return [not ignored.issuperset(own) for own in marks(text)]


@lru_cache(4096)
def aligned(page: str, template: str) -> list[int]:
    """The template node for each page node, by simple tree matching.

    As many nodes are matched as order and labels allow; any other has the place of the node around it.
    """
    (labels, _, kids), (their_labels, _, their_kids) = tree(page), tree(template)
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(a: int, b: int) -> tuple[int, list[tuple[int, int]]]:
        """Size of the largest matching of two subtrees, and the pairs of children in it."""
        if labels[a] != their_labels[b]:
            return 0, []
        if (a, b) not in known:
            rows, columns = kids[a], their_kids[b]
            best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
            for i, x in enumerate(rows, 1):
                for j, y in enumerate(columns, 1):
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(x, y)[0])
            i, j, pairs = len(rows), len(columns), []
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((rows[i], columns[j]))
            known[a, b] = best[-1][-1] + 1, pairs
        return known[a, b]

    found, open_ = {}, [(0, 0)]
    while open_:
        a, b = open_.pop()
        found[a] = b
        open_ += match(a, b)[1]
    out = [0]
    for node, parent in enumerate(tree(page)[1][1:], 1):
        out.append(found.get(node, out[parent]))
    return out


def hash_of(lines: Iterable[str]) -> int:
    """A signed 64-bit hash of some lines of text."""
    state = xxhash.xxh64(seed=42)
    for line in lines:
        state.update(line.encode("utf-8", "surrogatepass") + b"\n")
    return state.intdigest() - (1 << 63)


def main_text(html: str | None, template: str, slots: list[dict] | None) -> str:
    """The lines of a page that are neither furniture nor part of its host's template."""
    page, lines = outline(html or "")
    places = aligned(page, template)
    # A short page's advert may be longer than its text, so some characters more are asked for.
    skip = furniture(page, ignored_marks(template, tuple((s["node"], s["size"]) for s in slots or ()), 4, 200))
    fixed = {(s["node"], line) for s in slots or () for line in s["fixed"]}
    return "\n".join(t for n, t, _ in lines if not skip[n] and not (fixed and (places[n], hash_of([t])) in fixed))


def _outlines(pages: DataFrame) -> DataFrame:
    """Each page's host, outline, hash of its article, and node, hash and size of its lines."""
    kinds = [pa.string(), pa.list_(pa.struct([("node", pa.int32()), ("line", pa.int64()), ("size", pa.int32())])), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), 1 << 23):
                part = batch.slice(a, b - a)
                found = []
                for html in part.column(1).to_pylist():
                    page, lines = outline(html or "")
                    hashed = [{"node": n, "line": hash_of([t]), "size": size} for n, t, size in lines]
                    skip = furniture(page, ignored_marks(page, tuple((n, size) for n, _, size in lines), 1, 0))
                    found.append((page, hashed, hash_of(t for n, t, _ in lines if not skip[n])))
                yield pa.record_batch(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True))],
                    names=["_host", "_outline", "_lines", "_article"])

    return pages.select("_host", "html").mapInArrow(
        run, "_host string, _outline string, _lines array<struct<node: int, line: long, size: int>>, _article long")


def extract(pages: DataFrame, constant: float = 0.8, least_pages: int = 10) -> DataFrame:
    """Replace `html` in `pages` by `text`: the main text's lines in page order, joined by newlines.

    `pages` needs `url` and `html`; other columns and repeated rows stay. A null or empty page has
    the empty text. A line counts as template if at least `constant` of a host's different articles
    have it in the same place, and enough of them do: two where nothing else stands in that place,
    and up to `least_pages` the more the text there varies, or the more the articles look like
    edited copies, with over half of their text in common. Pages without a host share one.

    Pages are parsed once to learn the wrappers and once to apply them, so no copy of their text is
    kept or grouped. Wrappers are a table of their own: Spark sends it to all tasks if it is small,
    and splits the pages of large hosts if it isn't.
    """
    named = pages.withColumn("_host", host_of("url"))
    parsed = stored(_outlines(named), "outlines")
    templates = stored(parsed.groupBy("_host", "_outline").count().groupBy("_host")
                       .agg(F.max(F.struct("count", "_outline"))["_outline"].alias("_template")), "templates")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, page, template, lines in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                places = aligned(page, template)
                # A line counts once a page, however often the page repeats it.
                out += {(host, places[x["node"]], x["line"], x["size"]) for x in lines}
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["_host", "node", "line", "size"])

    articles = parsed.groupBy("_host", "_article").agg(F.min_by(F.struct("_outline", "_lines"), "_outline").alias("p"))
    many = articles.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    lines = (articles.join(templates, "_host").select("_host", "p._outline", "_template", "p._lines")
             .mapInArrow(slots, "_host string, node int, line long, size int")
             .groupBy("_host", "node", "line").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
             .join(many, "_host").withColumn("common", (F.col("n") >= 2) & (F.col("n") >= constant * F.col("_pages"))))
    places = lines.groupBy("_host", "node").agg(
        F.sum(F.when(~F.col("common"), F.col("size")).otherwise(0)).alias("size"),
        F.sum(F.when(F.col("common"), F.col("size")).otherwise(0)).alias("same"),
        (F.sum(F.when(~F.col("common"), F.col("n")).otherwise(0)) / F.sum("n")).alias("varies"),
        F.collect_list(F.when(F.col("common"), F.struct("line", "n", "size"))).alias("common"))
    needed = f"2 + {least_pages - 2} * greatest(p.varies, 2 * coalesce(_same, 0) - 1)"
    wrappers = places.groupBy("_host").agg(
        F.expr("try_divide(sum(same), sum(same + size))").alias("_same"),
        F.sort_array(F.collect_list(F.struct("node", "size", "varies", "common"))).alias("_places"),
    ).select("_host", F.expr(f"""transform(_places, p -> struct(
        p.node, p.size + aggregate(filter(p.common, c -> c.n < {needed}), 0L, (sum, c) -> sum + c.size) as size,
        transform(filter(p.common, c -> c.n >= {needed}), c -> c.line) as fixed))""").alias("_slots"))

    wrappers = stored(templates.join(wrappers, "_host", "left"), "wrappers")
    joined = rest_packed(named, ["_host", "html"], ["text"]).join(wrappers, "_host", "left").select(
        "html", "_template", "_slots", "_rest")
    schema = joined.select("_rest").withColumn("text", F.lit("")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(0), 1 << 23):
                part = batch.slice(a, b - a)
                texts = [main_text(*row) for row in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True)]
                yield pa.record_batch([part.column(3), pa.array(texts, pa.string())], names=["_rest", "text"])

    return rest_unpacked(joined.mapInArrow(cut, schema))
