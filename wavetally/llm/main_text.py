"""Extract the main text of each web page by voting across pages from the same host.

Pages from one host share a few templates. Each page scores its containers and votes for the path
of the best one. Spark aggregates the votes by host, and every page is then parsed again using the
top paths. This corrects pages where another container happens to outscore a short article.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.llm.frames import map_texts, sanitize_text, written
from wavetally.llm.html_blocks import Block, Path, parse_blocks
from wavetally.operators.joins import join_many_to_one

# A host's winners are its top paths with enough votes, both in total and relative to the first.
MAX_PATHS_PER_HOST = 4
MIN_VOTES = 2
MIN_SHARE_OF_LEADER = 0.3
# The fraction of a container's score propagated to its parent, so a parent wins only if it
# combines several children with similar scores.
PARENT_SHARE = 0.7
# An article starts right after its headline, so the first paragraph's container gets extra weight.
OPENING_WEIGHT = 2
MIN_OPENING_CHARS = 80
PAGE_BATCH_SIZE = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article's ``text`` and ``content_path`` to ``pages`` (``url``, ``html``).

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, hidden elements and
    user comments are removed. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined by a blank line.

    A null or empty page yields ``''``; long and deeply nested pages are parsed in full. A page
    without a host, or without any of its host's top paths, falls back to its own best container.
    Score ties go to the earlier container, and vote ties to the path with the smaller digest.
    Duplicate rows each vote and are kept. Existing ``text`` and ``content_path`` columns are
    overwritten; other columns pass through.
    """

    @F.arrow_udf("text string, content_path string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, winners in batches:
            for start in range(0, len(sources), PAGE_BATCH_SIZE):
                batch_slice = slice(start, start + PAGE_BATCH_SIZE)
                yield pa.array(
                    map(
                        _extract_article,
                        sources[batch_slice],
                        winners[batch_slice].to_pylist(),
                    )
                )

    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.struct("*").alias("page")
    )
    winners = written(get_top_paths_by_host(pages))
    pages_with_host = join_many_to_one(
        pages_with_host, winners, ["host"], "page.url", "left"
    )
    extracted = extract(sanitize_text("page.html"), "winners")
    page = F.col("page").withField("text", extracted["text"])
    page = page.withField("content_path", extracted["content_path"])
    return pages_with_host.select(page.alias("page")).select("page.*")


def get_top_paths_by_host(pages: DataFrame) -> DataFrame:
    """Return the top path digests (``winners``) of each ``host`` that has any, by descending votes."""

    def get_best_path_digests(sources: pa.Array) -> pa.Array:
        best_paths = (Page(source).best_path() for source in sources.to_pylist())
        return pa.array([path and path.digest for path in best_paths], pa.int64())

    path = map_texts(sanitize_text("html"), get_best_path_digests, "bigint").alias(
        "path"
    )
    votes = pages.select(extract_host(F.col("url")).alias("host"), path).filter(
        "host is not null"
    )
    vote_counts = votes.groupBy("host", "path").agg(F.count("path").alias("votes"))
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    top_paths = (
        vote_counts.filter(F.col("votes") >= MIN_VOTES)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= MAX_PATHS_PER_HOST)
        .withColumn("most", F.max("votes").over(Window.partitionBy("host")))
        .filter(F.col("votes") >= MIN_SHARE_OF_LEADER * F.col("most"))
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))["path"]
    return top_paths.groupBy("host").agg(sorted_paths.alias("winners"))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercased host without user, port or ``www.``, or null if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _extract_article(source: pa.Scalar, winners: list[int] | None) -> dict[str, str]:
    page = Page(source.as_py())
    path = page.agreed_path(winners or ())
    return {
        "text": page.text_under(path) if path else "",
        "content_path": str(path or ""),
    }


class Page:
    """A parsed page with its non-boilerplate blocks and a score for each path."""

    def __init__(self, source: str) -> None:
        self._paths, self._blocks = parse_blocks(source)
        boilerplate_paths = self._within(self._suspects_to_drop())
        self._blocks = [
            block for block in self._blocks if block.path not in boilerplate_paths
        ]
        self._scores = self._prose(PARENT_SHARE)
        from_headline = dropwhile(lambda block: not block.is_headline, self._blocks)
        paragraphs = (
            b
            for b in from_headline
            if b.prose_chars >= MIN_OPENING_CHARS and not b.is_headline
        )
        if first_paragraph := next(paragraphs, None):
            char_counts = (
                block.prose_chars
                for block in self._blocks
                if block.path is first_paragraph.path
            )
            self._scores[first_paragraph.path] += (OPENING_WEIGHT - 1) * sum(
                char_counts
            )

    def best_path(self) -> Path | None:
        """Return the page's vote: its highest-scoring container, or the enclosing <article>."""
        headline_articles = [
            block.path.article for block in self._blocks if block.is_headline
        ]
        candidates = list(filter(None, headline_articles)) or self._paths
        best = max(candidates, key=self._scores.__getitem__)
        return (best.article or best) if self._blocks else None

    def agreed_path(self, winners: Sequence[int]) -> Path | None:
        """Return the first of the host's winners that contains prose on this page.

        Use the page's own best path only if there is none, or if it is a winner nested in that one.
        """
        paths_with_prose = {
            path.digest: path for path in self._paths if self._scores[path]
        }
        candidates = [
            paths_with_prose[digest] for digest in winners if digest in paths_with_prose
        ]
        page_best = self.best_path()
        use_page_best = not candidates or (
            page_best in candidates and page_best in self._within(candidates[:1])
        )
        return page_best if use_page_best else candidates[0]

    def text_under(self, container: Path) -> str:
        """Join the blocks under a path, dropping link-dense containers outside an <article> as menus."""
        prose_chars = self._prose()
        total_chars = Counter()
        for block in self._blocks:
            total_chars[block.path] += len(block.text)
        menus = {
            path
            for path in total_chars
            if not path.article and prose_chars[path] < 0.2 * total_chars[path]
        }
        subtree = self._within([container])
        blocks = [block for block in self._blocks if block.path in subtree]
        if container.parent and not (
            container.article or any(b.is_headline for b in blocks)
        ):
            blocks = self._lead_in(container, subtree) + blocks
        return "\n\n".join(block.text for block in blocks if block.path not in menus)

    def _lead_in(self, container: Path, subtree: set[Path]) -> list[Block]:
        """Return the blocks preceding the container, from the last headline in its parent or a sibling."""
        adjacent_paths = {container.parent, *container.parent.children.values()}
        preceding = list(
            takewhile(lambda block: block.path not in subtree, self._blocks)
        )
        starts = [
            i
            for i, block in enumerate(preceding)
            if block.is_headline and block.path in adjacent_paths
        ]
        return preceding[starts[-1] :] if starts else []

    def _suspects_to_drop(self) -> list[Path]:
        """Return the suspect paths, except page wrappers with most of the prose and the only landmarks."""
        suspect_paths = [path for path in self._paths if path.suspect]
        landmarks = {path for path in self._paths if path.has_landmark}
        if not landmarks <= self._within(suspect_paths):
            return suspect_paths
        for path in reversed(self._paths):
            if path in landmarks:
                landmarks.add(path.parent)
        prose_chars = self._prose()
        threshold = prose_chars[self._paths[0]] / 2
        return [
            path
            for path in suspect_paths
            if path not in landmarks or prose_chars[path] <= threshold
        ]

    def _prose(self, parent_share: float = 1) -> Counter:
        """Count non-link characters under each path, discounted by ``parent_share`` per level."""
        char_counts = Counter()
        for block in self._blocks:
            char_counts[block.path] += block.prose_chars
        for path in reversed(self._paths[1:]):
            char_counts[path.parent] += parent_share * char_counts[path]
        return char_counts

    def _within(self, containers: Collection[Path]) -> set[Path]:
        subtree = set(containers)
        for path in self._paths:
            if path.parent in subtree:
                subtree.add(path)
        return subtree
