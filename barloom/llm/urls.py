"""Allow or block pages using host and path rules, where the longest match takes precedence."""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import quote_identifier
from barloom.operators.columns import aggregate, with_columns
from barloom.session import save_state

HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches the userinfo before a hostname, and the trailing dot and port after it.
HOST_STRIP_PATTERN = r"^.*@|\.?(:\d*)?\z"

# Fields are in order of precedence, so max() selects the highest-priority rule.
RULE_STRUCT_SQL = (
    "struct(length(host || path), length(host), verdict, host || path AS rule)"
)
RULE_TYPE = "struct<length int, host_length int, verdict string, rule string>"

# Approximate memory per trie edge in a Python worker, excluding its text.
BYTES_PER_TRIE_EDGE = 300

# Number of buckets that each domain's URLs are spread across in the join fallback.
SALT_BUCKETS = 1024


def parse_rules(lines: DataFrame) -> DataFrame:
    """Rules from a list's lines, such as ``block example.com/ads/``. Other lines are skipped."""
    pattern = r"^\s*(allow|block)\s+([^/\s]+)(\S*)\s*$"
    fields = (F.regexp_extract(lines[0], pattern, group) for group in (1, 2, 3))
    return lines.select(*fields).toDF("verdict", "host", "path").where("verdict != ''")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = False,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is NULL or has no ``://``.
    ``bare_hosts`` also strips the userinfo, port and trailing dot. URLs are never truncated.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, with
    ties going to the longer host and then to block. If none matches, ``rule`` is NULL and the
    verdict is ``default``. A rule with a NULL path matches every path; one without a host or a
    verdict is ignored.

    Rows are evaluated independently, so duplicate pages are kept. The rules are broadcast as a
    trie, and the pages are not shuffled. If the trie would exceed ``trie_bytes``, matching falls
    back to a join, which gives the same result.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict is allow or block")
    host, path = (
        f"nvl(regexp_extract(string(url), '{HOST_PATH_PATTERN}', {n}), '')"
        for n in (1, 2)
    )
    host = (
        f"regexp_replace({host}, r'{HOST_STRIP_PATTERN}', '')" if bare_hosts else host
    )
    base_pages = pages.drop("host", "path", "rule", "verdict")
    parsed_pages = with_columns(
        base_pages, {"host": _ascii_lower_sql(host), "path": path}
    )

    rules = save_state(_prepare_rules(rules))
    edges_sql = "1 + regexp_count(host || path, '[./]')"
    size_sql = f"nvl(sum({BYTES_PER_TRIE_EDGE} * ({edges_sql}) + 2 * octet_length(host || path)), 0)"
    match_rules = (
        _match_with_trie
        if rules.selectExpr(size_sql).first()[0] <= trie_bytes
        else _match_with_join
    )
    return match_rules(parsed_pages, rules).select(
        *map(quote_identifier, parsed_pages.columns),
        "verdict.rule",
        F.coalesce("verdict.verdict", F.lit(default)).alias("verdict"),
    )


@dataclass(frozen=True)
class RuleTrie:
    """A trie of rules keyed by host labels in reverse order, then by path directories.

    Nodes are integer ids, with 0 as the root. Directory edges end in a slash, which host labels
    never contain. ``rules`` is keyed by node and path suffix (the part after the last slash), and
    ``widths`` holds each node's suffix lengths.
    """

    children: dict[tuple[int, str], int] = field(default_factory=dict)
    rules: dict[tuple[int, str], tuple] = field(default_factory=dict)
    widths: dict[int, set[int]] = field(default_factory=dict)

    def add(self, host: str, path: str, rule: tuple) -> None:
        """Insert a rule, creating any missing nodes."""
        (*directories, suffix), node = path.split("/"), 0
        for edge in (
            *reversed(host.split(".")),
            *(f"{directory}/" for directory in directories),
        ):
            node = self.children.setdefault((node, edge), len(self.children) + 1)
        self.rules[node, suffix] = rule
        self.widths.setdefault(node, set()).add(len(suffix))

    def fitting(self, host: str, path: str) -> Iterator[tuple]:
        """Yield the rules for ``host`` or its parent domains whose path is a prefix of ``path``."""
        host_node, segments = 0, path.split("/")
        for label in reversed(host.split(".")):
            if not (host_node := self.children.get((host_node, label))):
                return
            node = host_node
            for segment in segments:
                suffixes = (segment[:length] for length in self.widths.get(node, ()))
                yield from filter(
                    None, (self.rules.get((node, suffix)) for suffix in suffixes)
                )
                if not (node := self.children.get((node, f"{segment}/"))):
                    break


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules, drop invalid ones and keep the top-priority ``entry`` per host and path."""
    host = _ascii_lower_sql("string(host)")
    normalized = rules.selectExpr(
        f"{host} AS host", "nvl(string(path), '') AS path", "verdict"
    )
    valid = normalized.where(
        "host != '' AND NOT contains(host, '/') AND verdict IN ('allow', 'block')"
    )
    return aggregate(valid, ["host", "path"], {"entry": f"max({RULE_STRUCT_SQL})"})


def _match_with_trie(located: DataFrame, rules: DataFrame) -> DataFrame:
    trie = RuleTrie()
    for host, path, entry in rules.toLocalIterator():
        trie.add(host, path, tuple(entry))
    broadcast_trie = located.sparkSession.sparkContext.broadcast(vars(trie))
    fields = {
        "length": "int32",
        "host_length": "int32",
        "verdict": "string",
        "rule": "string",
    }

    @F.arrow_udf(RULE_TYPE)
    def find_best_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        url_matches = map(
            RuleTrie(**broadcast_trie.value).fitting,
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return pa.array(
            [max(matches, default=None) for matches in url_matches], pa.struct(fields)
        )

    return located.withColumn("verdict", find_best_rules("host", "path"))


def _match_with_join(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct host and path to the rules by joining on domain and path prefix.

    Only prefix lengths used by the domain's rules are tried, and each lookup matches at most one
    rule, so the cost for a large site scales with rules + pages rather than rules * pages.
    """
    max_labels = rules.selectExpr("max(size(split(host, '[.]')))").first()[0]
    domains = f"""transform(
        sequence(1, least(size(split(host, '[.]')), {max_labels})), n -> substring_index(host, '.', -n)
    )"""
    prefixes = "transform(filter(widths, width -> width <= length(path)), width -> left(path, width))"
    entries = rules.selectExpr("host AS domain", "path AS start", "entry")
    prefix_lengths = aggregate(
        entries, ["domain"], {"widths": "collect_set(length(start))"}
    )
    urls = save_state(located.select("host", "path").distinct()).selectExpr(
        "*",
        f"explode({domains}) AS domain",
        f"pmod(hash(host, path), {SALT_BUCKETS}) AS slice",
    )
    candidates = _salted_lookup(urls, prefix_lengths, ["domain"]).selectExpr(
        "*", f"explode({prefixes}) AS start"
    )
    matches = _salted_lookup(
        save_state(candidates.drop("widths")), entries, ["domain", "start"]
    )
    best_rules = save_state(
        aggregate(matches, ["host", "path"], {"verdict": "max(entry)"})
    )
    return located.join(best_rules, ["host", "path"], "left")


def _salted_lookup(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join on salted keys to reduce skew, replicating lookup rows only to buckets that use them."""
    salted_keys = [*keys, "slice"]
    return df.join(
        lookup_df.join(df.select(*salted_keys).distinct(), keys), salted_keys
    )
