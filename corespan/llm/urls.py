"""Allow and block rules for web addresses, found through their rarest literal token.

A rule names a host, which stands for its subdomains too, and a path prefix in
which ``*`` matches any run of characters.  Every rule is filed under the one
of its literal tokens (host labels and complete path segments) that the fewest
addresses contain.  An address looks up its own tokens and runs the regular
expressions of the rules found there, and no others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.session import write_job_table


@dataclass(frozen=True)
class Rule:
    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Java regular expression for host and path written together."""
        path = ".*".join(re.escape(part) for part in self.path.split("*"))
        return rf"(?s)^(?:[^/]*\.)?{re.escape(self.host)}{path}"

    @property
    def tokens(self) -> list[str]:
        """Host labels, and path segments that a slash closes on both sides."""
        segments = [s for s in self.path.split("/")[1:-1] if s and "*" not in s]
        return sorted({*self.host.split("."), *segments})


def host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(F.col(f"`{url}`"), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.col(f"`{url}`"), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits decides (of equally long ones, the last in code
    point order of name and then action); without one, ``rule`` is null and the verdict is
    ``otherwise``.  Null addresses and ones without ``://`` have an empty host
    and path, which no rule fits.  Existing columns with the added names are
    replaced.  Each distinct address is judged once.
    """
    spark = pages.sparkSession
    address = F.col(f"`{url}`")
    given = write_job_table(
        pages.where(address.isNotNull()).select(address.alias("_url")).distinct()
        .select("_url", F.concat(host("_url"), path("_url")).alias("_place"),
                F.array_distinct(F.concat(F.split(host("_url"), r"\."), F.split(path("_url"), "/"))).alias("_tokens")),
        "urls")
    tokens = given.select("_url", "_place", F.explode("_tokens").alias("_token"))
    filed = write_job_table(spark.createDataFrame(
        [(r.name, r.action, r.pattern, token) for r in dict.fromkeys(rules) for token in r.tokens],
        "_rule string, _action string, _pattern string, _token string"), "url-rule-tokens")
    seen = tokens.join(filed.select("_token").distinct(), "_token").groupBy("_token").count()
    rarest = (filed.join(seen, "_token", "left")
              .groupBy("_rule", "_action", "_pattern")
              .agg(F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token")))
    index = write_job_table(rarest, "url-rules")
    best = (tokens.join(index, "_token").where(F.expr("_place rlike _pattern"))
            .groupBy("_url")
            .agg(F.max(F.struct(F.length("_rule").alias("length"), "_rule", "_action")).alias("_best")))
    return (pages.join(best, address == F.col("_url"), "left")
            .withColumn("host", host(url)).withColumn("path", path(url))
            .withColumn("rule", F.col("_best._rule"))
            .withColumn("verdict", F.coalesce("_best._action", F.lit(otherwise)))
            .drop("_url", "_best"))
