"""Main text of web pages by a tree-structured graphical model.

The elements of a page form a tree of hidden labels: part of the article or not. What is
seen of an element (its tag and its parent's, the words of its class and id, how much text
it has and how much of that is linked) depends on its label, and its label on that of its parent. All
probabilities are counted on labelled pages. For a new page, messages are passed up the
tree and down again, which gives each element's exact probability of being content.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docketlake.llm.labelled_pages import LABELLED_PAGES
from docketlake.sources.tables import read_table

#: Elements that flow within a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter output picture q "
    "ruby rb rp rt s samp small source span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never shown as text.
UNSEEN = frozenset("title script style template noscript svg math iframe object audio video canvas".split())
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Which open elements the start of an element ends, and where the search for them stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class PageTree(HTMLParser):
    """Block elements in page order, each with its parent's number, and the text blocks."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.seen, self.marks = [-1], [["tag=page"]], [None]
        self.sizes, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        #: Where the open elements of each tag stand in ``open``, so that none is searched for.
        self.places: dict[str, list[int]] = {}
        self.text: list[str] = []
        self.hidden: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((self.open[-1][1], text))
            self.sizes[self.open[-1][1]] += len(text)

    def _end(self, tags: Iterable[str], stop: Iterable[str] = ()) -> None:
        """End the last open element of ``tags``, unless one of ``stop`` was opened after it."""
        last = lambda names: max((self.places[t][-1] for t in names if self.places.get(t)), default=0)
        at = last(tags)
        if at > last(stop):
            self._flush()
            for tag, _ in self.open[at:]:
                self.places[tag].pop()
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.append(tag)
            elif tag == "body" and all(t in ("", "html") for t, _ in self.open):
                self.hidden.clear()
            else:
                return
        if tag == "head":  # Its end may be left out; all it may hold is unseen by itself.
            return
        if tag in UNSEEN:
            if not self.hidden:
                self.hidden.append(tag)
            return
        if tag in INLINE or tag in VOID:
            self.links += tag == "a"
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        self._flush()
        self.links = 0
        self._end({"p"}, {"td", "th", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        values = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower())
        self.parents.append(self.open[-1][1])
        self.seen.append([f"tag={tag}", f"in={self.open[-1][0]}>{tag}", *(f"word={w}" for w in dict.fromkeys(words))])
        self.marks.append(True if "data-main" in values else False if "data-other" in values else None)
        self.sizes.append(0)
        self.linked.append(0)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, len(self.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self._end({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked[self.open[-1][1]] += len(data.strip())

    def features(self) -> list[list[str]]:
        """What is seen of each element."""
        return [
            [*seen, f"size={(size > 0) + (size > 25) + (size > 90)}", f"linked={size and min(2, 3 * linked // size)}"]
            for seen, size, linked in zip(self.seen, self.sizes, self.linked)
        ]


class MainTextModel:
    """Counts of what content and other elements look like, and of how labels follow."""

    def __init__(self, pages: Iterable[str]) -> None:
        seen = {False: Counter(), True: Counter()}
        totals = Counter({False: 1, True: 1})
        steps = Counter()
        for page in pages:
            tree = PageTree(page)
            labels = [False]
            for i, parent in enumerate(tree.parents[1:], 1):
                labels.append(labels[parent] if tree.marks[i] is None else tree.marks[i])
                steps[labels[parent], labels[i]] += 1
            for features, label in zip(tree.features(), labels):
                seen[label].update(features)
                totals[label] += 1
        self.weights = {
            f: math.log((seen[True][f] + 0.1) / totals[True]) - math.log((seen[False][f] + 0.1) / totals[False])
            for f in {*seen[True], *seen[False]}
        }
        #: Probability of a content child under another and under a content parent.
        self.content = [(steps[p, True] + 0.5) / (steps[p, True] + steps[p, False] + 1) for p in (False, True)]

    def marginals(self, tree: PageTree) -> list[float]:
        """Each element's probability of being content, by sum-product message passing."""
        n = len(tree.parents)
        odds = [sum(self.weights.get(f, 0.0) for f in features) for features in tree.features()]
        # Evidence below and at each element, for the labels other and content.
        below = [[1.0, math.exp(min(50.0, o))] if o < 0 else [math.exp(max(-50.0, -o)), 1.0] for o in odds]
        up = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            other, main = below[i]
            up[i] = tuple((1 - c) * other + c * main for c in self.content)
            parent = below[tree.parents[i]]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            scale = max(parent) or 1.0
            parent[0], parent[1] = max(parent[0] / scale, 1e-200), max(parent[1] / scale, 1e-200)
        out = [0.0] * n  # the page itself is not content
        for i in range(1, n):
            # The parent's belief without what this element told it.
            p = out[tree.parents[i]]
            from_other, from_main = (1 - p) / up[i][0], p / up[i][1]
            main = (from_other * self.content[0] + from_main * self.content[1]) * below[i][1]
            other = (from_other * (1 - self.content[0]) + from_main * (1 - self.content[1])) * below[i][0]
            out[i] = main / (main + other)
        return out

    def extract(self, html: str) -> str:
        """The text blocks that are more likely content than not, one a line."""
        tree = PageTree(html)
        likely = self.marginals(tree)
        return "\n".join(text for element, text in tree.blocks if likely[element] > 0.5)


@functools.lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model of the labelled pages that come with the library."""
    return MainTextModel(LABELLED_PAGES)


def extract_main_text(df: DataFrame, html: str = "html", text: str = "text", model: MainTextModel | None = None) -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text of each page.

    White space inside a block becomes one space, blocks are joined by a line break. A
    null, an empty page and one without an article give an empty text. All other columns
    are kept; one named ``text`` is replaced. Repeated rows each get their text, and an empty
    table gives an empty one.
    """
    kept = [c for c in df.columns if c not in (html, text)]
    schema = StructType([*df.select(kept).schema.fields, StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = model or default_model()
        for batch in batches:
            texts = [use.extract(page.as_py() or "") for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text])

    return df.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
