"""URL filtering by explicit rules, falling back to a learned tree of path templates per host.

Clearly variable path segments, such as numbers, are first replaced with placeholders. The tree is
then built one level at a time. If a node has many rare branches, they collapse into the wildcard
``*``. Branches with statistically indistinguishable bad-page rates are merged so that their
subtrees pool their labels. A template is blocked when its smoothed bad-page rate is high.

Only DataFrame functions are used. The tree is built by aggregating and joining per-path counts, so
the URLs of a large host are never collected into a single task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
    zip_with,
)

from skysift.llm.columns import null_safe_left_join
from skysift.operators.joins import broadcast_if_small
from skysift.sources.dataset import read_table, table_path
from skysift.storage.files import HadoopFiles
from skysift.storage.workspace import Workspace, workspace


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalizing, merging and blocking branches."""

    # Branches with fewer than rare_below URLs become a wildcard if their node has at least
    # min_fan_out such branches.
    rare_below: int = 3
    min_fan_out: int = 3
    # A branch with at least min_labels labels merges with the siblings in its purity band, unless
    # its bad-page rate is more than max_z standard errors from their pooled rate.
    min_labels: int = 5
    bands: int = 5
    max_z: float = 2.0
    # Smoothing pseudo-counts per template. By default, six bad pages and no good ones block it.
    prior_bad: float = 1.0
    prior_good: float = 3.0
    reject_from: float = 0.7


_RARE = -1
_LAST_CHARACTER = "\U0010ffff"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_DOC_ID_PATTERN = r"^[^:]*://[^?#]*/([0-9]+)(?:\.[A-Za-z]+)?/?(?:[?#]|\z)"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The host follows the first ``://``, with ASCII letters lowercased. The path follows the host, up
    to any query or fragment. The longest matching rule sets the verdict, and block wins ties. If no
    rule matches, the URL is blocked when its template's purity (smoothed bad-page rate) is at least
    ``settings.reject_from``.

    Pages are labelled by ``is_bad`` where it is non-null, and otherwise by their matching rule, if
    any. A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are each
    counted, and a template without labels is allowed.
    """
    after_scheme = regexp_extract(coalesce("url", lit("")), "://([^?#]*)", 1)
    host = regexp_extract(after_scheme, "^[^/]*", 0)
    url_columns = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": regexp_replace(after_scheme, "^[^/]+", ""),
    }
    rule = _match_longest_rule(rules)
    labels = (
        pages.select("url", lit(is_bad).cast("boolean").alias("is_bad"))
        .withColumns(url_columns)
        .withColumn("shape", _normalize_path())
        .withColumn("is_bad", coalesce("is_bad", rule["verdict"] == "block"))
    )
    with workspace(pages.sparkSession, "url-tree") as work:
        templates = broadcast_if_small(
            _build_template_tree(labels, settings, work), "url-templates"
        )
    join_keys = {"host": col("host"), "shape": _normalize_path()}
    scored_pages = null_safe_left_join(
        pages.withColumns(url_columns), templates, join_keys
    )
    template_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], template_verdict)
    return scored_pages.withColumns({"rule": rule["name"], "verdict": verdict})


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    )
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path() -> Column:
    """Replace long hex IDs with ``{id}`` and numbers with ``{n}``, then collapse and trim slashes."""
    ids_masked = regexp_replace(
        "path", "(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])", "{id}"
    )
    numbers_masked = regexp_replace(ids_masked, "[0-9]+", "{n}")
    return btrim(regexp_replace(numbers_masked, "/+", "/"), lit("/"))


def _build_template_tree(
    labels: DataFrame, settings: TreeSettings, work: Workspace
) -> DataFrame:
    """Return the template and its purity for each host and normalized path (``shape``)."""
    shapes = labels.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    segments = array_remove(split("shape", "/"), "")
    shapes = work.store(
        shapes.withColumns({"template": lit(""), "rest": segments}), "shapes"
    )
    is_complete = size("rest") == 0
    completed = [shapes.filter(is_complete)]
    while not (shapes := shapes.filter(~is_complete)).isEmpty():
        # A branch without siblings keeps its name, unless a single rare branch can form a wildcard.
        if settings.min_fan_out > 1:
            shapes = _compress_common_prefixes(shapes, work)
        shapes = _descend(shapes, settings, work)
        completed.append(shapes.filter(is_complete))
    template_or_root = coalesce(nullif("template", lit("")), lit("/"))
    shapes = reduce(DataFrame.unionByName, completed).withColumn(
        "template", template_or_root
    )
    leaves = _sum_counts(shapes, "host", "template").withColumn(
        "purity", _purity(settings)
    )
    leaves = work.store(leaves.drop(*_COUNT_COLUMNS), "leaves")
    return shapes.join(leaves, ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def _compress_common_prefixes(shapes: DataFrame, work: Workspace) -> DataFrame:
    """Move each node's common path prefix into its template, so only branch points need a pass.

    The next branch point is where the node's lexicographically first and last paths diverge,
    provided that neither is a path that ends before it.
    """
    node_keys = ["host", "template"]
    path_ranges = shapes.groupBy(*node_keys).agg(
        F.min(array_append("rest", _LAST_CHARACTER)).alias("first"),
        F.max("rest").alias("last"),
    )
    matches = array_append(
        zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False
    )
    forks = path_ranges.select(
        *node_keys, array_position(matches, False).cast("int").alias("fork")
    )
    updates = {
        "template": concat_ws("/", "template", F.slice("rest", 1, col("fork") - 1)),
        "rest": F.slice("rest", col("fork"), size("rest")),
    }
    return (
        shapes.join(work.store(forks, "forks"), node_keys)
        .withColumns(updates)
        .drop("fork")
    )


def _descend(shapes: DataFrame, settings: TreeSettings, work: Workspace) -> DataFrame:
    """Move each shape's next segment into its template, using the merged branch name if any."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", get("rest", 0))
    band = when(col("urls") < settings.rare_below, _RARE).when(
        col("labelled") >= settings.min_labels,
        floor(_purity(settings) * settings.bands),
    )
    branches = _sum_counts(
        shapes.dropna(subset="segment"), *node_keys, "segment"
    ).withColumn("band", band)
    branches = branches.dropna(subset="band")
    band_stats = branches.groupBy(*node_keys, "band").agg(
        count("*").alias("branches"),
        try_divide(F.sum("bad"), F.sum("labelled")).alias("rate"),
        format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("range"),
    )
    residual = col("bad") - col("labelled") * col("rate")
    variance = col("labelled") * col("rate") * (1 - col("rate"))
    can_merge = (col("branches") > 1) & (
        residual * residual <= settings.max_z**2 * variance
    )
    wildcard = when(col("branches") >= settings.min_fan_out, "*")
    name = when(col("band") == _RARE, wildcard).when(can_merge, col("range"))
    merged = branches.join(work.store(band_stats, "pools"), [*node_keys, "band"])
    merged = work.store(
        merged.select(*node_keys, "segment", name.alias("name")).dropna(), "merged"
    )
    next_level = shapes.join(merged, [*node_keys, "segment"], "left").withColumns(
        {
            "template": concat_ws("/", "template", coalesce("name", "segment")),
            "rest": F.slice("rest", 2, size("rest")),
        }
    )
    return work.store(next_level.drop("segment", "name"), "shapes")


def _sum_counts(shapes: DataFrame, *keys: str) -> DataFrame:
    return shapes.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _purity(settings: TreeSettings) -> Column:
    prior_total = settings.prior_bad + settings.prior_good
    return (col("bad") + settings.prior_bad) / (col("labelled") + prior_total)


def _with_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_bad``: whether any label marks the page's document as low quality or toxic."""
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    grouped = labels.dropna(subset="doc_id").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = broadcast_if_small(
        grouped.agg(F.max(is_bad).alias("is_bad")), "url-labels"
    )
    doc_id = regexp_extract("url", _DOC_ID_PATTERN, 1).try_cast("long")
    return null_safe_left_join(pages, doc_labels, {"doc_id": doc_id})


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for every page's URL.

    The trailing number in a path is the ``doc_id`` of the page's text. The tree is trained on that
    document's row in ``labels``, falling back to the page's matching rule if there is no such row.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = None
    if HadoopFiles(spark).exists(table_path(data_dir, "labels")):
        pages = _with_labels(pages, read_table(spark, data_dir, "labels"))
        is_bad = col("is_bad")
    classified = filter_urls(pages, SITE_RULES, is_bad)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
