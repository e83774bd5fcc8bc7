"""URL allowlist and blocklist filtering by longest matching rule.

Rules are stored in a trie keyed by host labels, top-level domain first, then by path segments.
Each URL needs one traversal, so lookup cost does not depend on the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.llm.columns import sanitize_text, with_struct_fields
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.lookup import fits_broadcast
from marketvane.scratch import materialized

register_pickle_by_value(__name__)

RULES_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Reserved integer keys of a trie node, distinct from its string labels and segments: a host's path
# trie, the rule ending at this node, and the lengths of child segments without a trailing slash.
_PATHS, _RULE, _STUBS = range(3)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's; a null path matches any path. The
    longest rule takes precedence, with ties broken by longer host, then block over allow. Rules
    with no host or an invalid verdict are ignored. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host is the text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. A
    null URL or one without ``://`` has an empty host and path. Duplicate rows are preserved. The
    trie is broadcast if the rules are small enough; otherwise matching falls back to joins.
    """
    rules = _validate_rules(rules)
    host, path = (
        F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(F.struct("*"), _lowercase_host(host), path).toDF(
        "row", "host", "path"
    )
    matched = (
        _match_with_trie(parsed, rules)
        if fits_broadcast(rules)
        else _match_with_joins(parsed, rules)
    )
    row = F.col("row").withField("host", F.col("host")).withField("path", F.col("path"))
    row = row.withField("rule", F.col("rule"))
    row = row.withField("verdict", F.coalesce("verdict", F.lit(default)))
    return matched.select(row.alias("row")).select("row.*")


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and return normalised ``host`` and ``path``, then precedence columns."""
    host = _lowercase_host(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return rules.where((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        host.alias("host"),
        path.alias("path"),
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        F.concat(host, path).alias("rule"),
    )


def _match_with_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(
        _build_trie(rules.collect())
    )
    result_type = pa.struct({"verdict": pa.string(), "rule": pa.string()})

    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = (
            max(_iter_matching_rules(broadcast_trie.value, *pair), default=None)
            for pair in pairs
        )
        return pa.array([rule and rule[2:] for rule in matches], result_type)

    match_udf = F.arrow_udf(find_longest_match, "verdict string, rule string")
    return with_struct_fields(urls, match_udf("host", "path"))


def _build_trie(rules: Iterable[tuple]) -> dict:
    root: dict = {}
    for host, path, *precedence in rules:
        node = root
        for label in [*reversed(host.split(".")), _PATHS]:
            node = node.setdefault(label, {})
        for segment in _PATH_SEGMENT_PATTERN.findall(path):
            if not segment.endswith("/"):
                node.setdefault(_STUBS, set()).add(len(segment))
            node = node.setdefault(segment, {})
        node[_RULE] = max(node.get(_RULE, ()), tuple(precedence))
    return root


def _iter_matching_rules(node: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from (
                prefix[_RULE]
                for prefix in _iter_prefix_nodes(node[_PATHS], path)
                if _RULE in prefix
            )


def _iter_prefix_nodes(node: dict, path: str) -> Iterator[dict]:
    """Yield the path trie nodes that correspond to a prefix of ``path``."""
    yield node
    for segment in _PATH_SEGMENT_PATTERN.findall(path):
        yield from (node.get(segment[:length], {}) for length in node.get(_STUBS, ()))
        if (node := node.get(segment)) is None:
            return
        yield node


def _match_with_joins(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on each domain suffix, then on path prefixes of only the lengths its rules use."""
    rules = materialized(rules.withColumnsRenamed({"host": "domain", "path": "prefix"}))
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    best_matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
        .join(materialized(prefix_lengths), "domain")
        .select("host", "path", "domain", F.explode("lengths").alias("taken"))
        .withColumn("prefix", F.left("path", "taken"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(F.struct("length", "host_length", "verdict", "rule")).alias("best"))
    )
    return urls.join(
        materialized(best_matches.select("host", "path", "best.*")),
        ["host", "path"],
        "left",
    )
