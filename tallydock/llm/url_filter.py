"""Classify pages by URL, using explicit allow/block rules first and a weighted term blocklist as the fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.tasks import make_text_udf
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import BoundedFrame, materialize

# Adult, gambling, pharma and piracy terms. Strict terms block a URL on their own; soft terms also have benign uses.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)
SOFT_TERMS = (
    "adult",
    "bet",
    "betting",
    "bonus",
    "casino",
    "cheap",
    "crack",
    "dating",
    "erotic",
    "escort",
    "jackpot",
    "loan",
    "nude",
    "payday",
    "pills",
    "poker",
    "replica",
    "roulette",
    "sex",
    "slots",
    "torrent",
    "webcam",
)

_VERDICTS = ("allow", "block")
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "unwanted": pa.bool_()}
)
_RULES_SCHEMA = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in _VERDICTS:
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class Vocabulary:
    """Blocks a URL that contains a strict term, or distinct soft terms whose total weight reaches ``soft_limit``.

    ``soft_weights`` map to the ``soft`` terms by position. Missing weights default to 1.
    """

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: float = 2
    soft_weights: tuple[float, ...] = ()

    @classmethod
    def from_table(
        cls, terms: DataFrame, threshold: float = 1, max_terms: int = 1_000_000
    ) -> Vocabulary:
        """Build a vocabulary from ``term`` and ``weight`` columns. Terms weighted at least ``threshold`` are strict.

        Empty terms and non-positive weights are ignored, and duplicate terms use their maximum weight. Every task
        holds the vocabulary in memory, so exceeding ``max_terms`` raises ``ValueError``.
        """
        grouped_terms = terms.where("term != '' AND weight > 0").groupBy(
            F.lower("term").alias("term")
        )
        term_weights = materialize(
            grouped_terms.agg(F.max("weight").cast("double").alias("weight"))
        )
        if term_weights.rows > max_terms:
            raise ValueError(
                f"{term_weights.rows} terms are too many; list whole hosts as rules, or raise max_terms"
            )
        weights = dict(term_weights.frame.collect())
        soft_terms = {
            term: weight for term, weight in weights.items() if weight < threshold
        }
        return cls(
            tuple(weights.keys() - soft_terms.keys()),
            tuple(soft_terms),
            threshold,
            tuple(soft_terms.values()),
        )

    def hits(self, url: str) -> tuple[int, int, bool]:
        """Return the counts of distinct strict and soft terms in a URL, and whether they block it."""
        text = f" {unquote(url).lower()} "
        matches = {
            term: weight
            for end, (term, weight) in (
                self._automaton.iter(text) if len(self._automaton) else ()
            )
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }
        soft_weights = [weight for weight in matches.values() if weight is not None]
        strict_hits = len(matches) - len(soft_weights)
        return (
            strict_hits,
            len(soft_weights),
            strict_hits > 0 or sum(soft_weights) >= self.soft_limit,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        weights = (
            dict.fromkeys(self.soft, 1)
            | dict(zip(self.soft, self.soft_weights))
            | dict.fromkeys(self.strict)
        )
        for term, weight in weights.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[Rule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits`` based on the ``url`` column.

    The longest matching rule sets the verdict; ties prefer the longer host, then ``block``. If no rule matches, the
    vocabulary is used. Terms are matched case-insensitively against the full percent-decoded URL and must not be
    adjacent to a letter, so ``essex`` does not match ``sex``. The hit columns count distinct terms.

    A URL that is null or lacks ``://`` has an empty host and path, and null URLs are allowed. Each row, including
    duplicates, is classified independently and without truncation, and empty input gives empty output. Other
    columns pass through, unless overwritten by an output column of the same name. They are shuffled when a very
    large number of URLs match a rule, so drop large columns first.

    Args:
        rules: A sequence of rules, or a DataFrame of any size with the fields of :class:`Rule` as columns. A null
            path is treated as empty.
    """
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit(""))
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, rules)), _RULES_SCHEMA)
        )
    host = _lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host")
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path")
    parsed = pages.select(F.struct("*").alias("page"), host, path)
    with_rules = join_lookup(
        parsed,
        _match_longest_rules(pages.select(host, path), rules),
        ["host", "path"],
        "left",
    )

    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def count_hits(urls: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocabulary.value.hits(url.decode()) for url in urls.to_pylist()],
            _HITS_TYPE,
        )

    hits = make_text_udf(
        spark, count_hits, "strict_hits int, soft_hits int, unwanted boolean"
    )("page.url")
    new_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    new_columns["verdict"] = F.coalesce(
        "verdict", F.when(hits["unwanted"], "block").otherwise("allow")
    )
    page = F.col("page")
    for name, value in (
        new_columns | {name: hits[name] for name in ("strict_hits", "soft_hits")}
    ).items():
        page = page.withField(name, value)
    return with_rules.select(page.alias("page")).select("page.*")


def _match_longest_rules(url_parts: DataFrame, rules: DataFrame) -> BoundedFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    Each host suffix is joined to the path lengths of its rules, then the path prefix of each length is joined to
    its rule. Both are equi-joins, so a URL fans out to only a few rows even if its host has a million rules.
    """
    grouped_rules = rules.groupBy(
        _lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    unique_rules = materialize(
        grouped_rules.agg(
            F.max("verdict").alias("verdict"),
            F.expr(f"bool_and((verdict IN {_VERDICTS}) IS TRUE) AS known"),
        ),
        labels="coalesce(max(size(split(suffix, '[.]'))), 0)",
        unknown="count_if(NOT known)",
    )
    if unique_rules.figures["unknown"]:
        raise ValueError(
            f"a rule must allow or block, and {unique_rules.figures['unknown']} do neither"
        )
    prefix_lengths = materialize(
        unique_rules.frame.selectExpr("suffix", "length(prefix) AS length").distinct()
    )

    label_counts_sql = (
        f"slice(sequence(1, size(labels)), 1, {unique_rules.figures['labels']})"
    )
    suffix = F.explode(
        F.expr(
            f"transform({label_counts_sql}, count -> array_join(slice(labels, -count, count), '.'))"
        )
    )
    by_suffix = url_parts.withColumn("labels", F.split("host", "[.]")).select(
        "host", "path", suffix.alias("suffix")
    )
    by_prefix = join_lookup(by_suffix, prefix_lengths, ["suffix"]).withColumn(
        "prefix", F.left("path", "length")
    )
    longest_match_sql = "max(struct(length(suffix || prefix), length(suffix), suffix || prefix AS rule, verdict)) AS longest"
    matches = (
        join_lookup(by_prefix, unique_rules, ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(F.expr(longest_match_sql))
    )
    return materialize(
        matches.select("host", "path", "longest.rule", "longest.verdict")
    )


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
