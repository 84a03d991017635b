"""Allow or block pages by URL using rules, falling back to a trained model when none matches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.url_model import UrlModel, extract_host, extract_path
from rosterflow.llm.url_rules import ALLOW, BLOCK, apply_url_rules

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "score")


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | DataFrame | None = None,
    block_threshold: float = 0.5,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each row's `url` as allowed or blocked, without Python UDFs.

    `rules` maps a host and path prefix, such as `example.org/shop`, to `ALLOW` or `BLOCK`. A rule
    matches its host and all subdomains. The longest matching rule wins, with ties broken by the
    longer host. When `rules` is a mapping, the pages are scanned once with no shuffle.

    For more than a few hundred rules, pass a DataFrame of `rule` and `verdict`, of any size. Rows
    with no host or an unknown verdict are ignored, and conflicting verdicts resolve to `BLOCK`.

    Returns the `keep` columns, `host`, `path`, the matched `rule` or null, the `verdict`, and the
    model's `score` for each row. If no rule matches, a score above `block_threshold` blocks.

    A URL that is null, empty or lacks `://` is scored with an empty host and path. Long URLs are
    processed in full, in linear time. Duplicate rows and null ids are preserved, and empty input
    returns no rows. A new column replaces a `keep` column of the same name.
    """
    keep_cols = [name for name in keep if name.lower() not in _OUTPUT_COLUMNS]
    url = F.col("url").cast("string")
    host = F.col("host")
    path = F.col("path")
    model_verdict = F.when(F.col("score") > block_threshold, BLOCK).otherwise(ALLOW)
    parsed_df = pages.select(
        *keep_cols, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    return (
        apply_url_rules(parsed_df, {} if rules is None else rules)
        .withColumn("score", model.score(host, path))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .select(*keep_cols, *_OUTPUT_COLUMNS)
    )
