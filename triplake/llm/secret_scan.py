"""Detect credentials and distinguish likely live secrets from widely copied examples.

Regex rules find candidates, and only their hashes are passed downstream, never the raw values.
Owners are counted across the corpus: a value with many owners is treated as a documentation
example, while a random-looking value with a single owner is probably in use.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    inline_outer,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from triplake.llm import corpus
from triplake.llm.expressions import named_struct
from triplake.operators.joins import skewed_join
from triplake.storage.scratch import ScratchDirectory


class SecretRule(NamedTuple):
    """A regex rule for candidate secrets. ``group`` captures the value and must end the match."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    always: bool = False
    """Whether to report candidates regardless of their verdict."""


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        always=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", always=True),
    SecretRule("hex", "[0-9a-f]{24,}", always=True),
    SecretRule(
        "prefixed",
        r"(?<!\w)(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ)[\w.-]{19,}\w",
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{6,128})(?=@)", group=1),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{19,}\w=*)", group=1),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]{62,}[^\s-])",
        group=1,
    ),
)

_PLACEHOLDER = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678"
)


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    owner_threshold: int = 3,
    repository_threshold: int = 10,
) -> DataFrame:
    """Return each document's ``findings``, sorted by start and then in :data:`SECRET_RULES` order.

    A finding contains its ``kind``; the ``start`` and ``end`` of the full match (code points, end
    exclusive); the value's ``value_start`` and ``sha256``; the counts of distinct ``repositories``
    and ``owners`` with that value; and a ``verdict``:

    - ``copied``: the value has at least ``owner_threshold`` owners, or has multiple owners and
      appears in at least ``repository_threshold`` repositories;
    - ``placeholder``: it does not look random;
    - ``shared``: it looks random and has a few owners;
    - ``live``: it looks random and has a single owner.

    Rules without ``always`` report only ``live`` and ``shared`` findings.

    ``repository`` and ``owner`` are column names; nulls count as a single repository or owner.
    Documents are deduplicated to one row each, including empty ones and those with no findings.
    """
    scratch = ScratchDirectory(docs.sparkSession)
    ownership_cols = (col(repository).alias("repository"), col(owner).alias("owner"))
    matches = concat(
        *(_find_candidates(rank, rule) for rank, rule in enumerate(SECRET_RULES))
    )
    candidates_df = scratch.keep(
        corpus.select_texts(docs, *ownership_cols)
        .select("*", inline_outer(matches))
        .drop("text")
    )

    repo_counts_df = (
        candidates_df.filter("sha256 IS NOT NULL")
        .select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    ownership_df = repo_counts_df.groupBy("sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )

    has_multiple_owners = col("owners") > 1
    is_widespread = has_multiple_owners & (col("repositories") >= repository_threshold)
    verdict = (
        when((col("owners") >= owner_threshold) | is_widespread, "copied")
        .when(~col("looks_random"), "placeholder")
        .when(has_multiple_owners, "shared")
        .otherwise("live")
    )
    joined_df = skewed_join(
        candidates_df.drop("repository", "owner"), scratch.keep(ownership_df), "sha256"
    )
    # A match's end offset is the cumulative length of its rule's matches and the gaps before them.
    end = F.sum("advance").over(
        Window.partitionBy(*corpus.DOCUMENT_KEY_COLUMNS, "rank").orderBy("index")
    )
    deduplicated_df = joined_df.repartition(*corpus.DOCUMENT_KEY_COLUMNS).distinct()
    classified_df = deduplicated_df.withColumns({"end": end, "verdict": verdict})

    always_report = lit([rule.always for rule in SECRET_RULES])[col("rank")]
    should_report = isnotnull("sha256") & (
        always_report | col("verdict").isin("live", "shared")
    )
    finding = struct(
        (col("end") - col("length")).alias("start"),
        "rank",
        "end",
        (col("end") - col("value_length")).alias("value_start"),
        lit([rule.name for rule in SECRET_RULES])[col("rank")].alias("kind"),
        *("sha256", "repositories", "owners", "verdict"),
    )
    sorted_findings = sort_array(collect_list(when(should_report, finding)))
    findings = transform(sorted_findings, lambda x: x.dropFields("rank"))
    return classified_df.groupBy(*corpus.DOCUMENT_KEY_COLUMNS).agg(
        findings.alias("findings")
    )


def _find_candidates(rank: int, rule: SecretRule) -> Column:
    """Find a rule's leftmost non-overlapping matches. Values that are too short get a null hash."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, rule.pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_candidate(match: Column, index: Column) -> Column:
        value = match["value"]
        return named_struct(
            rank=lit(rank),
            index=index,
            advance=length(match["before"]) + length(match["whole"]),
            length=length(match["whole"]),
            value_length=length(value),
            sha256=when(length(value) >= rule.min_length, sha2(value, 256)),
            looks_random=_looks_random(value),
        )

    candidates = transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()), build_candidate
    )
    return when(text.rlike(rule.pattern), candidates).otherwise(array())


def _looks_random(value: Column) -> Column:
    """Check for at least two character classes, six distinct characters and no placeholder text."""
    n_classes = sum(
        value.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    n_distinct_chars = size(array_distinct(split(value, "")))
    return (n_classes >= 2) & (n_distinct_chars >= 6) & ~value.rlike(_PLACEHOLDER)
