"""Match URLs against allowlists and blocklists of any size using hashed host/path expressions.

Each URL is expanded into lookup expressions, one per combination of host suffix and path prefix. An
expression matches a rule only if it equals the rule's host and path, which turns suffix and prefix
matching into an equi-join. The join key is a SHA-256 prefix, and the full digest confirms a match.

Only suffix and prefix lengths that occur in the rules are generated, so a URL with thousands of
labels or segments costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    conv,
    greatest,
    left,
    length,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    url_decode,
    when,
    xxhash64,
)

from dockcast.frames import (
    with_columns_no_pushdown,
    fits_broadcast,
    prepare_lookup,
    materialize,
)
from dockcast.llm.corpus import text_or_empty
from dockcast.llm.salting import find_hot_keys, salted_join, with_salt_counts

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches userinfo, the port and trailing dots.
_AROUND_HOST = r"(?s)\A.*@|(?<![.])[.]*+(:[0-9]*+)?\z"
# A percent sign that does not encode an unreserved character (a letter, a digit or - . _ ~).
_PRESERVED_PERCENT = r"(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# Including the hashed page id in the key avoids skew when many pages share an address.
_ADDRESS_COLUMNS = ["page", "host", "path"]


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` after it.

    Both end at ``?`` or ``#``. Both are empty for a null URL and for one without ``://``.
    """
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"host": _lowercase_ascii(host), "path": path}


def canonicalize_host(host: Column | str) -> Column:
    """Strip userinfo, the port and trailing dots from a host."""
    return regexp_replace(host, _AROUND_HOST, "")


def canonicalize_path(path: Column | str, max_length: int) -> Column:
    """Decode unreserved characters, resolve dot segments and truncate to ``max_length`` characters.

    Empty and ``.`` segments are removed, ``..`` also removes the preceding segment, and an empty
    path becomes ``/``. The full path is scanned right to left in linear time.
    """
    escaped = replace(
        regexp_replace(path, _PRESERVED_PERCENT, "%25"), lit("+"), lit("%2B")
    )
    decoded = regexp_replace(url_decode(escaped), r"/[.][.]?\z", "$0/")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        is_regular = ~segment.isin("", ".", "..")
        should_keep = (is_regular & (acc.ups == 0)) | (
            (segment == "") & (acc.rest == "")
        )
        prepended = left(concat(lit("/"), segment, acc.rest), lit(max_length))
        skip_count = greatest(
            acc.ups + (segment == "..").cast("int") - is_regular.cast("int"), lit(0)
        )
        return struct(
            skip_count.alias("ups"),
            when(should_keep, prepended).otherwise(acc.rest).alias("rest"),
        )

    initial = struct(lit(0).alias("ups"), lit("").alias("rest"))
    return aggregate(reverse(split(decoded, "/")), initial, resolve_segment).rest


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by ``rules``, a table of ``host``, ``path`` and ``verdict`` (allow or block).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null or
    empty path matches every path. The longest rule takes precedence, with ties broken by the longer
    host and then by block over allow. Unmatched URLs get the ``default`` verdict.

    With ``canonical``, URLs are matched after ``canonicalize_host`` and ``canonicalize_path``, so
    ``me@example.com.:80/x/../%65n/`` cannot bypass a rule for ``example.com/en/``. Neither the
    rules nor the output addresses are canonicalized.

    Rules without a host or a verdict are ignored, as are those that can never match a URL. The join
    key is the first ``prefix_bytes`` bytes of the digest, and a hot key gets one salt per
    ``key_rows`` expressions; neither setting affects the result.
    """

    rules: DataFrame
    default: str = ALLOW
    prefix_bytes: int = 4
    key_rows: int = 1_000_000
    canonical: bool = False

    def __post_init__(self) -> None:
        if self.default not in (ALLOW, BLOCK) or not 1 <= self.prefix_bytes <= 7:
            raise ValueError(
                f"The default is {ALLOW} or {BLOCK}, and a prefix has 1 to 7 bytes"
            )

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for each page.

        ``rule`` is the best matching rule, or null. Every input row is returned, including
        duplicates and rows with a null id or URL. Only ``page_id`` and ``url`` are read, and URLs
        are never truncated. Empty input gives empty output.
        """
        addresses = with_columns_no_pushdown(
            pages.select("page_id", "url"), **parse_url_parts("url")
        )
        addresses = addresses.withColumn("page", xxhash64("page_id"))
        rules = self._hashed_rules()
        expressions = self._hashed(
            _expand_lookup_expressions(
                addresses.select(_ADDRESS_COLUMNS), rules, self.canonical
            )
        )
        candidates = self._join(
            expressions.drop("expression"), rules.select("prefix", "rule")
        )
        confirmed_match = when(col("digest") == col("rule.digest"), col("rule.ranked"))
        best_matches = candidates.groupBy(_ADDRESS_COLUMNS).agg(
            F.max(confirmed_match).alias("winner")
        )
        return addresses.join(best_matches, _ADDRESS_COLUMNS, "left").select(
            "page_id",
            "host",
            "path",
            col("winner.expression").alias("rule"),
            nvl("winner.verdict", lit(self.default)).alias("verdict"),
            "url",
        )

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Return allowed pages with all columns. They are shuffled only if many are blocked."""
        blocked = self.judge(pages).filter(col("verdict") == BLOCK)
        keys = prepare_lookup(
            blocked.select(struct("page_id", "url").alias("key")).distinct()
        )
        return pages.join(
            keys, struct(pages["page_id"], pages["url"]) == keys["key"], "anti"
        )

    def _hashed_rules(self) -> DataFrame:
        normalized_rules = self.rules.select(
            _lowercase_ascii(text_or_empty("host")).alias("host"),
            text_or_empty("path").alias("path"),
            "verdict",
        )
        valid_rules = normalized_rules.dropna().filter(
            col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/[^?#]*)?\z")
        )
        hashed = self._hashed(
            valid_rules.distinct().withColumn("expression", concat("host", "path"))
        )
        # The largest struct takes precedence; "block" sorts after "allow".
        priority = struct(length("expression"), length("host"), "verdict", "expression")
        rule = struct("digest", priority.alias("ranked")).alias("rule")
        return materialize(hashed.select("host", "path", "verdict", "prefix", rule))

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = with_columns_no_pushdown(df, digest=sha2("expression", 256))
        prefix = conv(substring("digest", 1, 2 * self.prefix_bytes), 16, 10).cast(
            "long"
        )
        return hashed.withColumns({"prefix": prefix, "digest": unhex("digest")})

    def _join(self, expressions: DataFrame, rules: DataFrame) -> DataFrame:
        """Join expressions to rules on the hash prefix, using a broadcast join if the rules fit.

        For much larger lists the prefixes alone can still be broadcast, and a semi-join drops most
        expressions before the shuffle. The remaining keys are often skewed (e.g. ``com/``), so the
        join is salted.
        """
        if fits_broadcast(rules):
            return expressions.join(broadcast(rules), "prefix")
        if fits_broadcast(prefixes := rules.select("prefix")):
            expressions = expressions.join(broadcast(prefixes), "prefix", "semi")
        prefix_counts = (
            expressions.groupBy("prefix").count().filter(col("count") > self.key_rows)
        )
        hot_keys = find_hot_keys(
            materialize(prefix_counts), "prefix", "count", self.key_rows
        )
        expressions, rules = (
            with_salt_counts(df, hot_keys, "prefix") for df in (expressions, rules)
        )
        return salted_join(expressions, rules, "prefix", spread_by="page")


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _expand_lookup_expressions(
    addresses: DataFrame, rules: DataFrame, canonical: bool
) -> DataFrame:
    """Explode addresses into one row per ``expression``, using only lengths found in the rules."""
    ends_with_slash = "endswith(path, '/')"
    # Safe to collect: n distinct lengths require rules totalling about n * n / 2 characters.
    rule_stats = rules.selectExpr(
        "collect_set(size(split(host, '[.]'))) AS labels",
        f"collect_set(length(path)) FILTER (WHERE {ends_with_slash}) AS at_slashes",
        f"collect_set(length(path)) FILTER (WHERE NOT {ends_with_slash}) AS anywhere",
        f"min(verdict) FILTER (WHERE verdict NOT IN ('{ALLOW}', '{BLOCK}')) AS unknown",
    ).first()
    if rule_stats.unknown is not None:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {rule_stats.unknown!r}"
        )

    def build_length_filter(lengths: list[int], predicate: str) -> str:
        return f"filter(cast(array({', '.join(map(str, lengths))}) AS array<int>), n -> {predicate})"

    host, path = col("host"), col("path")
    if canonical:
        max_path_length = max([*rule_stats.at_slashes, *rule_stats.anywhere], default=0)
        host = canonicalize_host(host)
        path = canonicalize_path(path, max_path_length)
    lookup_addresses = with_columns_no_pushdown(addresses, site=host, route=path)
    slash_lengths = build_length_filter(
        rule_stats.at_slashes, "substr(route, n, 1) = '/'"
    )
    other_lengths = build_length_filter(rule_stats.anywhere, "n <= length(route)")
    label_counts = build_length_filter(
        rule_stats.labels, "n <= size(split(site, '[.]'))"
    )
    suffixes = lookup_addresses.selectExpr("*", f"explode({label_counts}) AS k")
    prefixes = suffixes.selectExpr(
        "*", f"explode(array_union({slash_lengths}, {other_lengths})) AS m"
    )
    expression = "concat(substring_index(site, '.', -k), left(route, m)) AS expression"
    return prefixes.selectExpr(*addresses.columns, expression)
