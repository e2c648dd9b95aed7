"""URL filtering by pattern rules, indexed by their rarest literal token. Everything runs in the JVM.

Testing every rule against every URL would be a cross join. Instead, each rule is indexed by one token
that any matching URL must contain, choosing the one that occurs in the fewest URLs of the corpus.
Joining on a URL's tokens yields a few candidate rules, and only their regular expressions are evaluated.

A rule is a host and a path prefix, such as `example.com/en/`:

- The host matches itself and its subdomains, ignoring ASCII case. An empty host matches every host.
- A rule without a path matches every path. A trailing `$` anchors the end of the path.
- `*` matches any sequence of characters within the host or within the path.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from starkeep.llm.rows import salted_join
from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin

# Every URL has this token. It is the index key for rules without a complete token of their own.
_CATCH_ALL_TOKEN = ""
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token next to a wildcard or at the unanchored end of a prefix may be only part of the URL's token.
_COMPLETE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host, including any port or user, and the path. Both are empty without `://`."""
    text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the applied `rule` and `verdict` for every page, including duplicates.

    `pages` requires `page_id` and `url`, and `rules` requires `rule` and `verdict`. The longest
    matching rule applies, with ties broken in favor of `block`, then alphabetically. If no rule
    matches, as for a null URL, `rule` is null and the verdict is `default`. Rules that are empty or
    have a null field are ignored, and duplicate rules are removed.

    The index is materialized first, so Spark broadcasts it only if its actual size is small. Otherwise
    it is shuffle-joined on token, and skewed tokens such as `com` or a frequent host name are salted.
    """
    host, path = split_url(pages["url"])
    urls = pages.select(pages["page_id"], host.alias("host"), path.alias("path"))
    matches = find_candidate_rules(urls, rules).filter(
        "regexp_like(concat(host, path), expression)"
    )
    best_rule_expr = (
        "min(struct(-length(rule), verdict <> 'block', rule, verdict)) AS best"
    )
    best_matches = aggregate(
        matches,
        ["page_id AS decided_id", "concat(host, path) AS address"],
        best_rule_expr,
    )
    urls_with_rule = urls.join(
        best_matches,
        expr("page_id <=> decided_id AND concat(host, path) = address"),
        "left",
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return urls_with_rule.select("page_id", "host", "path", "best.rule", verdict)


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules indexed by any of its tokens. `urls` requires `host` and `path`."""
    url_tokens = urls.withColumn(
        "token", explode(_tokenize(concat("host", "path"), _TOKEN_PATTERN))
    )
    rule_index = pin(
        index_rules(rules, aggregate(url_tokens, ["token"], "count(*) AS urls"))
    )
    return salted_join(url_tokens, rule_index, "token")


def index_rules(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each `rule` with its `verdict`, regex `expression` and rarest `token`, ranked by the `urls` count.

    A rule with a token that occurs in no URL cannot match and is dropped. This prunes most of a public blocklist.
    """
    typed_rules = rules.select(
        *(rules[name].cast("string").alias(name) for name in ("rule", "verdict"))
    )
    parsed_rules = typed_rules.filter("rule <> '' AND verdict IS NOT NULL").withColumns(
        {
            "host": _ascii_lower(substring_index("rule", "/", 1)),
            "path": regexp_extract("rule", "(?s)/.*", 0),
        }
    )
    tokens = _tokenize(
        expr("concat(host, IF(path = '', '/', path))"), _COMPLETE_TOKEN_PATTERN
    )
    rule_tokens = parsed_rules.select(
        "rule",
        "verdict",
        _build_rule_regex().alias("expression"),
        explode(tokens).alias("token"),
    )
    rarest_token_expr = (
        "min_by(token, struct(coalesce(urls, 0), -length(token), token)) AS token"
    )
    with_frequencies = lookup_join(rule_tokens, frequencies, ["token"], "left")
    rule_index = aggregate(
        with_frequencies,
        ["rule", "verdict", "expression"],
        rarest_token_expr,
        "every(urls IS NOT NULL) AS can_fit",
    )
    return rule_index.filter("can_fit").drop("can_fit")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _tokenize(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), lit([_CATCH_ALL_TOKEN])
    )


def _build_rule_regex() -> Column:
    """Build a regular expression from a rule's `host` and `path` to match a URL's concatenated host and path."""

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        return regexp_replace(
            regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
            r"\*+",
            wildcard_regex,
        )

    host, path = col("host"), col("path")
    host_regex = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), glob_to_regex(host, "[^/]*"))
    )
    end_anchor = (
        when(path == "", r"(?:/|\z)").when(path.endswith("$"), r"\z").otherwise("")
    )
    return concat(
        lit(r"(?s)\A(?=.)"),
        host_regex,
        glob_to_regex(regexp_replace(path, r"\$\z", ""), ".*"),
        end_anchor,
    )
