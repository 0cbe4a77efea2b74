"""Main text of web pages, by the consensus of each host's pages.

Pages of one host share their templates.  Every page proposes the container
that holds most of its running text; the hosts' votes on the containers' paths
are counted, and each page is then read through its host's winning path.  A
page on which one long comment or list beats the article is so put right by the
others.  A page of another layout, which has little at that path, keeps its own
proposal.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import free_name, stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
SILENT = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "canvas"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements around the article, not of it.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in a class, id or role that mark such parts; never the article itself or a heading.
AROUND_WORDS = {
    "ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "form", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Of these, the words that inside an article may as well name its subject.
SUBJECT_WORDS = {"form", "menu", "search"}
#: Of these, the words that mark what readers wrote, even where each remark is an article by its tag.
READER_WORDS = {"comment", "comments", "commentlist", "replies"}
#: Words that may stand beside them in the whole name of a part inside an article, as in "share-buttons"; "related-work" is text.
PLAIN_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "entry", "icons", "inner", "item", "left", "link", "links", "list",
    "main", "post", "posts", "reader", "readers", "right", "section", "site", "slot", "stories", "thread", "threads", "top", "unit", "user", "users", "wrap", "wrapper",
}
#: Boxes that such a name can mark inside an article.
BOXES = {"div", "section", "ul", "ol", "dl", "table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Classes and roles of boxes that are articles without the tag.
ARTICLE_NAMES = {"class": {"article", "entry", "h-entry", "hentry", "post"}, "role": {"article", "main"}, "id": set()}
#: Words in a class that say what a box has beside it, as in "has-sidebar", not what it is.
LAYOUT_WORDS = {"has", "no", "with", "without"}
#: The start of an article, and the ends of forms; some sites wrap the whole page in a form.
FORM_OR_ARTICLE = re.compile(r"<(?:(/form)|article|main|h1)\b", re.I)
LONGEST_PATH = 1000  # characters after which a path goes on from its digest, so that deep nesting stays cheap
CONTAINERS = {"article", "main", "section", "div", "td", "body", "blockquote", "center"}
HOSTS = 50_000  # hosts whose paths every task holds, those with the most pages; at about 1 KB each
HOLDS = 0.7  # share of its parent's text with which a container is preferred to the parent, if the rest is not text of the article
RUNNING = 40  # characters outside links from which a block in a box of its own is running text


class Page:
    """A page as text blocks, each with the containers around it.

    ``paths[i]`` is the path of container i from the root, each step a tag with
    its classes, digits as #; ``parents[i]`` is the container around it, and
    ``articles[i]`` tells whether it is an article or in one.
    """

    def __init__(self, source: str | None):
        self.paths, self.parents, self.articles = ["html"], [-1], [False]
        self.blocks: list[tuple[int, str]] = []
        self.linked: list[int] = []
        self.tags: list[str] = []
        source = source or ""
        # Tag, container, around the article, in the article, path.
        stack: list[tuple[str, int, bool, bool, str]] = [("html", 0, False, False, "html")]
        opened = Counter()
        line: list[str] = []
        at, links, in_links = 0, 0, 0

        def close() -> None:
            nonlocal links
            text = " ".join(html.unescape("".join(line)).split())
            if text and not stack[-1][2]:
                self.blocks.append((stack[-1][1], text))
                self.linked.append(min(links, len(text)))
                self.tags.append(stack[-1][0])
            line.clear()
            links = 0

        turns: list[tuple[int, bool]] = []

        def wraps_article(place: int) -> bool:
            """Whether an article starts before the form that is open at this place ends."""
            if not turns:  # few pages have a form around anything
                turns.extend([(-1, True), *((m.start(), bool(m[1])) for m in FORM_OR_ARTICLE.finditer(source))])
            nth = bisect(turns, (place, False))
            return nth < len(turns) and not turns[nth][1]

        for found in MARKUP.finditer(source):
            if found.start() < at:
                continue
            line.append(source[at : found.start()])
            links += (found.start() - at) * (in_links > 0)
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in INLINE:
                in_links = max(0, in_links + (-1 if found[1] else 1)) if tag == "a" else in_links
                continue
            if tag in SILENT:
                if not found[1] and not found[3].endswith("/"):
                    end = re.compile(f"</{re.escape(tag)}[\\s>/]", re.I).search(source, at)
                    close_at = source.find(">", end.start()) + 1 if end else 0
                    at = close_at or len(source)
                continue
            close()
            in_links = 0
            if tag in VOID:
                continue
            if found[1]:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if tag in ENDS_PARAGRAPH and stack[-1][0] == "p" or tag == stack[-1][0] in ("li", "dt", "dd", "tr", "td", "th", "option"):
                opened[stack.pop()[0]] -= 1
            opened[tag] += 1
            self._open(tag, found[3], stack, tag == "form" and wraps_article(at))
        line.append(source[at:])
        close()

    def _open(self, tag: str, attributes: str, stack: list, is_frame: bool) -> None:
        """Enter an element; a frame is one whose tag would mark it as around the article, but which holds the article."""
        _, container, around, in_article, path = stack[-1]
        named = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower().split()) for m in ATTRIBUTE.finditer(attributes)] if attributes else []
        names = sorted({w for kind, words in named if kind == "class" for w in words})
        parts = [set(re.split(r"[^a-z]+", w)) for _, words in named for w in words]
        parts = [part - {""} for part in parts if not part & LAYOUT_WORDS]
        is_article = tag in ("article", "main") or any(w in ARTICLE_NAMES[kind] for kind, words in named for w in words)
        if tag not in ("html", "body", "main") and not is_frame:
            around = around or tag in AROUND or (tag == "header" and not in_article)
            if not around and is_article:
                around = tag != "main" and any(part & READER_WORDS and part <= AROUND_WORDS | PLAIN_WORDS for part in parts)
            elif not around and tag not in HEADINGS:
                if in_article or tag == "section":  # the id of a section is often made from its heading
                    around = tag in BOXES and any(part & AROUND_WORDS - SUBJECT_WORDS and part <= AROUND_WORDS | PLAIN_WORDS for part in parts)
                else:
                    around = any(part & AROUND_WORDS or "header" in part for part in parts)
        in_article = in_article or is_article
        path = path if tag == "html" else f"{path}>{tag}" + "".join(f".{re.sub('[0-9]+', '#', n)}" for n in names)
        if len(path) > LONGEST_PATH:
            path = hashlib.md5(path.encode("utf-8", "surrogatepass")).hexdigest()
        if tag in CONTAINERS and not around:
            self.paths.append(path)
            self.parents.append(container)
            self.articles.append(in_article)
            container = len(self.paths) - 1
        stack.append((tag, container, around, in_article, path))

    def proposal(self) -> tuple[str | None, int]:
        """Path of the container with the running text, and that text's length.

        The search goes down to the child with most of the text, but never into
        an article, nor past running text or a heading beside the child.  Only
        an article with its own title leaves behind what stands outside articles.
        """
        many = len(self.paths)
        weight, in_articles = [0] * many, [0] * many
        told, told_in_articles, titles, direct = [0] * many, [0] * many, [0] * many, [0] * many
        for (container, text), linked, tag in zip(self.blocks, self.linked, self.tags):
            plain, inside = max(0, len(text) - 2 * linked), self.articles[container]
            tells = tag == "h1" or plain >= RUNNING
            weight[container] += plain
            in_articles[container] += plain * inside
            told[container] += tells
            told_in_articles[container] += tells and inside
            titles[container] += tag == "h1" and inside
            direct[container] += tag in HEADINGS or (tag == "p" and plain > 0)
        heaviest: dict[int, int] = {}
        for i in range(many - 1, 0, -1):  # children come after their parents
            parent = self.parents[i]
            for sums in (weight, in_articles, told, told_in_articles, titles):
                sums[parent] += sums[i]
            if weight[i] and weight[i] >= weight[heaviest.get(parent, i)]:
                heaviest[parent] = i
        best = 0
        while best in heaviest and not self.articles[best]:
            child = heaviest[best]
            if titles[child] and in_articles[child] >= HOLDS * weight[child]:
                beside = told_in_articles[best] - told_in_articles[child]
            else:
                beside = told[best] - told[child] + direct[best]
            if beside or weight[child] < HOLDS * weight[best]:
                break
            best = child
        return (self.paths[best], weight[best]) if weight[best] else (None, 0)

    def _inside(self, path: str | None) -> list[bool]:
        """Whether each block stands in a container with that path; without a path, all do."""
        inside = [path is None or p == path for p in self.paths]
        for i, parent in enumerate(self.parents):
            inside[i] = inside[i] or (parent >= 0 and inside[parent])
        return [inside[container] for container, _ in self.blocks]

    def text(self, path: str | None, usual: float = math.inf) -> str:
        """Text in the containers with that path, or in the page's own proposal if the page has another layout.

        The path counts if it holds most of the proposal's text, or at least
        half of ``usual``, the length of running text that it has on average:
        an article under a longer list of comments is still the article.
        """
        chosen = self._inside(self.proposal()[0])
        if path is not None:
            there = self._inside(path)
            own = sum(len(text) for (_, text), mine in zip(self.blocks, chosen) if mine)
            shared = sum(len(text) for (_, text), mine, theirs in zip(self.blocks, chosen, there) if mine and theirs)
            running = sum(max(0, len(text) - 2 * linked) for (_, text), linked, theirs in zip(self.blocks, self.linked, there) if theirs)
            if 2 * shared > own or (running and running >= usual / 2):
                chosen = there
        return " ".join(text for (_, text), kept in zip(self.blocks, chosen) if kept)


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page; a column of that name is replaced.

    ``pages`` has url and html.  Blocks stand in page order, joined by one
    blank.  Null, empty and textless pages give an empty text.  Pages without
    a readable host share their votes.  The vote is one small row per page, and
    hosts of any size are counted by partial sums.  Pages stay where they are
    read while the paths of the largest ``HOSTS`` hosts come to them; only
    pages of smaller hosts beyond these are brought together by host.
    """
    host, path, usual = free_name(pages, "page_host"), free_name(pages, "main_path"), free_name(pages, "usual_length")

    @F.pandas_udf("path string, length long")
    def proposals(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for sources in batches:
            yield pd.DataFrame([Page(s).proposal() for s in sources], columns=["path", "length"])

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, paths, lengths in batches:
            yield pd.Series([Page(s).text(p, n) for s, p, n in zip(sources, paths, lengths)], dtype=object)

    named = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    proposals = proposals.asNondeterministic()  # else Spark reads every page once more for the filter below
    votes = (pages.select(named.alias(host), proposals("html").alias("p")).where("p.path is not null")
             .groupBy(host, F.col("p.path").alias(path)).agg(F.count("*").alias("pages"), F.sum("p.length").alias("length")))
    winners = stored(votes.groupBy(host).agg(F.max(F.struct("pages", "length", path)).alias("w"))
                     .select(host, "w.pages", F.col(f"w.{path}").alias(path), (F.col("w.length") / F.col("w.pages")).alias(usual)), "host-paths")
    others = [c for c in pages.columns if c.lower() != "text"]
    read = lambda rows, paths: rows.join(paths.drop("pages"), host, "left").withColumn("text", texts("html", path, usual)).select(*others, "text")
    named_pages = pages.withColumn(host, named)
    if winners.count() <= HOSTS:
        return read(named_pages, F.broadcast(winners))
    large = stored(winners.orderBy(F.desc("pages"), host).limit(HOSTS), "large-hosts")
    names = F.broadcast(large.select(host))
    return read(named_pages.join(names, host, "left_semi"), F.broadcast(large)).unionByName(
        read(named_pages.join(names, host, "left_anti"), winners.join(names, host, "left_anti")))
