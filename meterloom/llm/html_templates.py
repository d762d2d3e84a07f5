"""Extract articles from HTML by inferring each site's page template.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens
that a template emits together have equal counts on every page, so they share an occurrence vector and
form an equivalence class. A class is valid if its tokens appear in a consistent order and it fits within
a single gap of the more frequent classes. The nested valid classes make up the template, and its gaps are
the content slots. The article consists of all slots in the container that holds its headline and body.

No task has to load a whole site: occurrence vectors are compared by sums that support partial aggregation.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import null_to_empty
from meterloom.llm.html_pages import PROSE_TAGS, Page, TemplateToken
from meterloom.llm.tasks import iter_text_slices
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

MIN_SHARE = 0.3
BROADCAST_TOKENS = 500_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/:?#\s]*)"
_WEIGHT_BITS = 24
_VALID_SHARE = 0.9
_SITE_CACHE_SIZE = 256


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    Text blocks are separated by a blank line, with character references decoded and whitespace collapsed.
    ``templates`` may come from an earlier crawl; by default they are inferred from ``pages``.

    Extraction falls back to the page's own markup if the page has no host, is the only page of its host, or
    contains only template content. Null or empty ``html`` yields empty text, and malformed markup is parsed
    leniently. Duplicate rows are preserved, IDs may be null, and empty input returns no rows.
    """
    templates = infer_templates(pages) if templates is None else templates

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parsed_pages in _parse_with_tokens(
            batches, lambda token, *fields: (token, TemplateToken(*fields))
        ):
            texts = pa.array(
                [page.main_text(template) for _, page, template in parsed_pages],
                pa.string(),
            )
            yield rows.select(["page_id", "url"]).append_column("text", texts)

    site_pages = _with_sites(pages)
    pages_with_tokens = _join_site_tokens(
        site_pages, templates.select("site", "token", *TemplateToken._fields)
    )
    return pages_with_tokens.mapInArrow(
        extract_batches,
        site_pages.select("page_id", "url").schema.add("text", "string"),
    )


def infer_templates(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return one row per template token with its ``site``, ``class``, ``rank`` in the class, and slot statistics.

    A class must appear on at least two pages and on at least ``min_share`` of its site's pages. This caps a
    template at 1 / ``min_share`` times the token count of an average page. ``within`` is the token after
    which the class is nested.

    A token is dropped from its class unless it is correctly ordered and nested on at least 90% of its pages,
    so a coincidental match or a few malformed pages do not invalidate the site's template.
    """
    site_pages = _with_sites(pages).filter(F.isnotnull("site"))
    candidates = stage(
        _find_equivalence_classes(site_pages, min_share), "token-classes"
    )
    occurrences = _join_site_tokens(site_pages, candidates).mapInArrow(
        _nest_classes,
        "site long, class long, token long, rank long, within long, chars long, alike long",
    )
    rank_stats = occurrences.groupBy("site", "class", "token", "rank").agg(
        F.count("*").alias("sightings"),
        F.struct(
            F.count("within").alias("pages"),
            "rank",
            F.min("within").alias("within"),
            F.avg("chars").alias("mean_chars"),
            (F.min("alike") == F.max("alike")).alias("fixed_in_number"),
        ).alias("place"),
    )
    token_stats = rank_stats.groupBy("site", "class", "token").agg(
        F.max("place").alias("usual"), F.sum("sightings").alias("all")
    )
    valid_tokens = token_stats.filter(
        F.col("usual.pages") >= _VALID_SHARE * F.col("all")
    )
    return stage(
        valid_tokens.select("site", "class", "token", "usual.*"), "page-templates"
    )


def _with_sites(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    site = F.when(host != "", F.xxhash64(host))
    return pages.select(
        "page_id", "url", site.alias("site"), null_to_empty("html").alias("text")
    )


def _find_equivalence_classes(site_pages: DataFrame, min_share: float) -> DataFrame:
    """Group frequent tokens into classes. Prose-only classes are dropped, since articles can also repeat sentences."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches):
            row_indices = []
            tokens = []
            counts = []
            is_structural = []
            for row_idx, (site, html) in enumerate(
                zip(rows["site"].to_pylist(), rows["text"].to_pylist())
            ):
                page = Page(html, site)
                occurrences = Counter(page.tokens)
                structural_tokens = {
                    element.token
                    for element in page.elements
                    if element.tag not in PROSE_TAGS
                }
                row_indices += [row_idx] * len(occurrences)
                tokens += occurrences
                counts += occurrences.values()
                is_structural += map(structural_tokens.__contains__, occurrences)
            page_columns = rows.select(["site", "page"]).take(row_indices).columns
            yield pa.record_batch(
                [*page_columns, tokens, counts, is_structural],
                ["site", "page", "token", "count", "frames"],
            )

    occurrences = site_pages.select(
        "site", F.xxhash64("page_id", "url", "text").alias("page"), "text"
    ).mapInArrow(
        count_tokens, "site long, page long, token long, count long, frames boolean"
    )
    # Fingerprint the occurrence vector with two random projections. Small weights keep the sums from overflowing.
    weights = [
        F.pmod(F.shiftright("page", shift), F.lit(1 << _WEIGHT_BITS))
        for shift in (0, _WEIGHT_BITS)
    ]
    vector_hash = F.xxhash64(
        F.count("*"), *(F.sum(F.col("count") * weight) for weight in weights)
    )
    tokens = occurrences.groupBy("site", "token", "frames").agg(
        vector_hash.alias("class"), F.count("*").alias("pages")
    )
    site_sizes = site_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        join_skewed(tokens.filter("pages > 1"), site_sizes, ["site"])
        .filter(F.col("pages") >= min_share * F.col("site_pages"))
        .groupBy("site", "class", "pages")
        .agg(
            F.collect_list("token").alias("tokens"), F.bool_or("frames").alias("frames")
        )
        .filter("frames")
        .select("site", F.explode("tokens").alias("token"), "class", "pages")
    )


def _nest_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nest each page's classes, most frequent first. ``within`` is null for a class that spans more than one gap."""
    column_names = ["site", "class", "token", "rank", "within", "chars", "alike"]
    for _, parsed_pages in _parse_with_tokens(
        batches, lambda token, class_id, num_pages: (token, (num_pages, class_id))
    ):
        occurrences = []
        for site, page, class_by_token in parsed_pages:
            page.weigh(class_by_token)
            slot_stats = {
                element.token: (element.chars, page.family_sizes[element.family])
                for element in page.elements
            }
            ordered_tokens = [
                token for token in dict.fromkeys(page.tokens) if token in class_by_token
            ]
            positions_by_class = defaultdict(list)
            for position, token in enumerate(ordered_tokens):
                positions_by_class[class_by_token[token]].append(position)

            nested_positions: list[int] = []
            for (_, class_id), positions in sorted(
                positions_by_class.items(),
                key=lambda entry: (-entry[0][0], entry[1][0]),
            ):
                gap = bisect_left(nested_positions, positions[0])
                within = None
                if gap == bisect_left(nested_positions, positions[-1]):
                    within = ordered_tokens[nested_positions[gap - 1]] if gap else 0
                    nested_positions[gap:gap] = positions
                for rank, token in enumerate(
                    map(ordered_tokens.__getitem__, positions)
                ):
                    occurrences.append(
                        (
                            site,
                            class_id,
                            token,
                            rank,
                            within,
                            *slot_stats.get(token, (0, 0)),
                        )
                    )
        if occurrences:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*occurrences)],
                column_names,
            )


def _join_site_tokens(site_pages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Left join each page to its site's ``tokens``, broadcasting them when small enough to avoid shuffling pages."""
    tokens_by_site = tokens.groupBy("site").agg(
        F.collect_list(F.struct(*tokens.drop("site").columns)).alias("tokens")
    )
    return join_skewed(
        site_pages,
        (
            F.broadcast(tokens_by_site)
            if tokens.count() <= BROADCAST_TOKENS
            else tokens_by_site
        ),
        ["site"],
        "left",
    )


def _parse_with_tokens(
    batches: Iterator[pa.RecordBatch], make_entry: Callable[..., tuple]
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[int, Page, dict]]]]:
    """Yield each batch slice with an iterator of (site, parsed page, site token lookup) for its rows."""
    site_cache: dict[int, dict] = {}

    def parse_page(
        site: int | None, html: str, tokens: pa.ListScalar
    ) -> tuple[int, Page, dict]:
        if site not in site_cache:
            if len(site_cache) >= _SITE_CACHE_SIZE:
                site_cache.clear()
            fields = (
                [column.to_pylist() for column in tokens.values.flatten()]
                if tokens.is_valid
                else []
            )
            site_cache[site] = dict(make_entry(*values) for values in zip(*fields))
        return site, Page(html, site or 0), site_cache[site]

    for rows in iter_text_slices(batches):
        yield rows, map(
            parse_page,
            rows["site"].to_pylist(),
            rows["text"].to_pylist(),
            rows["tokens"],
        )
