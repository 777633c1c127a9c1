"""URL parsing and allow/block rule matching."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first "://", up to "/", "?" or "#"; else ""."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to "?" or "#", or an empty string if the URL is null or has no "://"."""
    return _extract_url_part(url, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching `rule` and its `verdict`, or null. Earlier rules win ties."""

    def make_result(rule: str, verdict: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))

    case_expr = F.when(F.lit(False), make_result("", ""))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        case_expr = case_expr.when(
            host_matches & path.startswith(rule.path),
            make_result(str(rule), rule.verdict),
        )
    return case_expr
