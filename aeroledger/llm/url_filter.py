"""Allow and block lists for URLs, matched through a broadcast trie.

The trie branches by host labels from the last to the first, then by path
segments. A rule such as ``example.net/en/`` fits the host, all its subdomains and
every path that starts with ``/en/``. Of the rules that fit, the longest text
wins; of equally long ones the longer host, then a block rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass
class Node:
    below: dict[str, Node] = field(default_factory=dict)
    # First segment of the path behind a host label: the paths' own trie.
    paths: Node | None = None
    # Beginnings of the next segment with which a rule's path ends here.
    ends: dict[str, tuple[tuple[int, int, bool], str]] = field(default_factory=dict)


def build_trie(block: list[str], allow: list[str]) -> Node:
    root = Node()
    for rules, blocks in ((block, True), (allow, False)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            if not host or not slash:
                raise ValueError(f"a rule needs a host and a path, as in 'example.net/': {rule!r}")
            node = root
            for label in reversed(host.lower().split(".")):
                node = node.below.setdefault(label, Node())
            node.paths = node = node.paths or Node()
            *whole, beginning = path.split("/")
            for segment in whole:
                node = node.below.setdefault(segment, Node())
            found = ((len(rule), len(host), blocks), rule)
            node.ends[beginning] = max(found, node.ends.get(beginning, found))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A to Z in lower case, and path; both empty without '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def longest_match(root: Node, host: str, path: str) -> tuple[str, bool] | None:
    """The winning rule and whether it blocks."""
    best = None
    node, segments = root, path.split("/")[1:]  # without a slash no rule's path fits
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            if at.ends:
                best = max([*filter(None, [best]), *(at.ends[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in at.ends)], default=None)
            at = at.below.get(segment)
    return best and (best[1], best[0][2])


def judge_urls(spark: SparkSession, block: list[str], allow: list[str], default: str = "allow"):
    """Column function: host, path, rule and verdict of a URL. Null, or without '://', it has an empty host and path and gets the default."""
    shared = spark.sparkContext.broadcast(build_trie(block, allow))

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judge(urls: pa.Array) -> pa.Array:
        out = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            match = longest_match(shared.value, host, path)
            verdict = default if match is None else "block" if match[1] else "allow"
            out.append({"host": host, "path": path, "rule": match and match[0], "verdict": verdict})
        return pa.array(out, pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")]))

    def apply(url: Column | str) -> Column:
        return judge(url)

    return apply
