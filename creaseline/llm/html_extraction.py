"""Extract the main text of web pages using per-host template consensus.

Single-page extraction is unreliable: a long comment thread can outscore a short article. Pages on a
host share a few templates, so each page votes for the path of its best container and is then parsed
again using the host's winning paths. A link list or a block with a boilerplate-like name counts as
part of the article unless most of the host's pages repeat it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import map_columns, vectorize_row_function
from creaseline.llm.page_outline import PageOutline
from creaseline.llm.sites import extract_host
from creaseline.operators.hot_groups import with_summary
from creaseline.runtime.scratch import materialize
from creaseline.runtime.sizing import is_small

# Page rows are large, so skewed hosts are salted at a lower threshold than other keys.
PAGES_PER_SHARD = 5_000
# Content shared by only two pages may be a duplicated article rather than boilerplate.
MIN_REPEATS = 3


def _get_page_vote(html: str | None) -> tuple[str | None, list[str]]:
    outline = PageOutline(html or "")
    return outline.best_path(), outline.features()


def host_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return ``host, n_pages, paths, repeated``: the winning paths and the features on most pages.

    A host has at most ``1 / min_share`` paths, ordered by descending win rate among the pages that
    contain them. Pages without a host or without prose don't vote.
    """
    page_votes = map_columns(
        pages.select(extract_host("url").alias("host"), "html"),
        vectorize_row_function(_get_page_vote),
        reads=["html"],
        keeps=["host"],
        adds="path string, features array<string>",
    )
    feature_counts = (
        page_votes.select("host", "path", F.explode("features").alias("feature"))
        .groupBy("host", "feature")
        .agg(F.count("*").alias("pages"), F.expr("count_if(feature = path) AS votes"))
    )
    feature_counts = materialize(feature_counts, "votes")
    host_totals = feature_counts.groupBy("host").agg(
        F.count("*").alias("n_features"),
        F.max("pages").alias("n_pages"),
        F.sum("votes").alias("n_votes"),
    )
    has_host = F.col("host") != ""
    is_winner = has_host & (
        F.col("votes") >= F.greatest(F.lit(min_votes), min_share * F.col("n_votes"))
    )
    winners = F.collect_list(
        F.when(is_winner, F.expr("(-votes / pages, -votes, feature)"))
    )
    is_repeated = has_host & F.expr(f"pages >= {MIN_REPEATS} AND 2 * pages > n_pages")
    return (
        with_summary(
            feature_counts, host_totals, ["host"], size="n_features", salt_by="feature"
        )
        .groupBy("host", "n_pages")
        .agg(
            F.sort_array(winners)["feature"].alias("paths"),
            F.collect_list(F.when(is_repeated, F.col("feature"))).alias("repeated"),
        )
    )


def _extract_page_text(
    html: str | None, winners: list[str], repeated: list[str]
) -> tuple[str, bool]:
    outline = PageOutline(html or "")
    common_features = set(repeated)
    best_path = outline.best_path()
    for path in winners:
        # Every page has a body, so its presence is not evidence of a template match.
        text = (
            outline.text_at(path, common_features)
            if path != "body" or path == best_path
            else None
        )
        # Neither is an empty container, if the page's prose is at a path that most pages lack.
        if text or (text == "" and (best_path is None or best_path in common_features)):
            return text, True
    return outline.text_at(best_path, common_features) or "", False


def extract_main_text(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text, n_chars, by_consensus``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and comments. HTML entities are decoded, and whitespace and block boundaries collapse to single
    spaces. A page with none of its host's winning paths falls back to its own best container.

    Null or empty HTML yields an empty string; other HTML is parsed in full, however long, nested or
    malformed. A page with a null URL is processed independently. Ties go to the first container and
    to the path with the smaller digest. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input yields empty output.
    """
    winners = materialize(host_paths(pages, min_share, min_votes), "paths")
    host_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    if is_small(winners):
        host_pages = host_pages.join(F.broadcast(winners), "host")
    else:
        host_pages = with_summary(
            host_pages,
            winners,
            ["host"],
            size="n_pages",
            salt_by="page_id",
            shard_size=PAGES_PER_SHARD,
        )
    extracted = map_columns(
        host_pages,
        vectorize_row_function(_extract_page_text),
        reads=["html", "paths", "repeated"],
        keeps=["page_id", "url"],
        adds="text string, by_consensus boolean",
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_consensus"
    )
