"""URL filter: listed rules first, then the templates that a host's paths follow.

The paths of a host form a tree of segments.  Segments that vary from page to page
(numbers, identifiers, or a place in the tree with many values of few pages each) become
wildcards, which leaves templates such as ``/en/*``.  The pages that a rule allows or
blocks are the labelled examples.  Templates that differ in one segment only are merged
if their share of blocked pages differs by no more than chance.  One without labelled
pages joins such siblings if its urls look like theirs: as many name a file and as many
end in a number, but for chance.  Then a template is rejected if its smoothed share of
blocked pages reaches ``MIN_PURITY``.  One that resembles no labelled template is allowed.

Counts are combined by path before a host's paths meet, so a host with a third of all
pages is spread like any other.  Urls that are null or have no ``://`` have an empty host
and path, follow no rule and are allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of a segment make it a wildcard if there are so many, with so few pages each.
MIN_VALUES, MAX_PAGES_A_VALUE = 12, 4
#: Counts are smoothed by this many more pages, half of them blocked.
SMOOTHING = 2.0
MIN_PURITY = 0.8
#: Standard errors by which merged templates may differ.
MAX_DIFFERENCE = 2.0
#: What urls are compared by where labels are missing: whether they name a file, and end in a number.
FORMS = {"files": r"\.[A-Za-z][A-Za-z0-9]*$", "numbered": r"\d(\.[A-Za-z][A-Za-z0-9]*)?/?$"}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VARIABLE = r"^(?=.*\d)[0-9a-f_.-]+(\.[a-z]{2,5})?$|^[0-9a-f]{12,}$|^.{40,}$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path, both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host, or a domain above it, and the start of its path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, path, template) for distinct (host, path, pages)."""
    segments = F.transform(F.split(F.lower("path"), "/"), lambda s: F.when(s.rlike(_VARIABLE), F.lit("*")).otherwise(s))
    places = paths.select("host", "path", "pages", segments.alias("segments")).select(
        "host", "path", "pages", "segments", F.posexplode("segments").alias("depth", "segment")
    )
    # A place in the tree is named by the generalised segments before it.
    places = places.select("host", "path", "pages", "depth", "segment", F.xxhash64(F.slice("segments", F.lit(1), F.col("depth"))).alias("parent"))
    values = places.groupBy("host", "parent", "segment").agg(F.sum("pages").alias("pages"))
    varying = (
        values.groupBy("host", "parent").agg(F.count(F.lit(1)).alias("values"), F.sum("pages").alias("pages"))
        .where((F.col("values") >= MIN_VALUES) & (F.col("pages") <= MAX_PAGES_A_VALUE * F.col("values")))
        .select("host", "parent", F.lit("*").alias("wildcard"))
    )
    general = places.join(varying, ["host", "parent"], "left").withColumn("segment", F.coalesce("wildcard", "segment"))
    ordered = F.array_sort(F.collect_list(F.struct("depth", "segment")))
    return general.groupBy("host", "path").agg(ordered.alias("parts")).select("host", "path", F.transform("parts", lambda p: p["segment"]).alias("template"))


def rejected_templates(templates: DataFrame) -> DataFrame:
    """(host, template) of the templates to reject, from (host, template, pages, blocked, labelled, *FORMS) counts."""
    literal = F.array_position(F.transform("template", lambda s: (s != "*") & (s != "")), True)
    branch = F.transform("template", lambda s, k: F.when(k + 1 == F.col("literal"), F.lit("*")).otherwise(s))
    own = templates.withColumn("literal", literal).withColumn("branch", branch)
    counts = ("pages", "blocked", "labelled", *FORMS)
    merged = own.where("labelled > 0").groupBy("host", "branch").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    judged = own.join(merged, ["host", "branch"])

    def alike(part: str, whole: str, uncertain: Column) -> Column:
        """Whether the share of ``part`` in ``whole`` is that of the labelled siblings, but for chance."""
        pooled = F.col(f"all_{part}") / F.col(f"all_{whole}")
        error = F.sqrt(pooled * (1 - pooled) * uncertain)
        return F.abs(F.try_divide(part, whole) - pooled) <= MAX_DIFFERENCE * error

    each = lambda count: F.try_divide(F.lit(1.0), F.col(count))
    same_form = reduce(Column.__and__, [alike(form, "pages", each("pages") + each("all_pages")) for form in FORMS])
    joins = F.when(F.col("labelled") > 0, alike("blocked", "labelled", each("labelled"))).otherwise(same_form)
    blocked, labelled = (F.when(joins, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("blocked", "labelled"))
    purity = (blocked + SMOOTHING / 2) / (labelled + SMOOTHING)
    return judged.where(purity >= MIN_PURITY).select("host", "template")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); ``rules`` maps rule to verdict.

    Columns of these names that the pages have already are replaced.
    """
    host, path = split_url(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    paths = pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rule").alias("labelled"), F.count(F.when(blocks, 1)).alias("blocked")
    )
    of_path = path_templates(paths)
    forms = [F.sum(F.when(F.col("path").rlike(pattern), F.col("pages")).otherwise(0)).alias(form) for form, pattern in FORMS.items()]
    counts = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    templates = paths.join(of_path, ["host", "path"]).groupBy("host", "template").agg(*counts, *forms)
    rejected = of_path.join(rejected_templates(templates), ["host", "template"], "left_semi").select("host", "path", F.lit(True).alias("_rejected"))
    judged = pages.join(rejected, ["host", "path"], "left")
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocks, "block").otherwise("allow")).otherwise(F.when(F.col("_rejected"), "block").otherwise("allow"))
    return judged.select(*[judged[c] for c in pages.columns if c != "verdict"], verdict.alias("verdict"))
