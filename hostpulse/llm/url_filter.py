"""Allowing or blocking pages by their address.

Written rules decide first: a rule names a host, with all its subdomains, and
the start of a path; the longest rule that fits wins. What they decided then
serves as labels: FP-growth mines the combinations of address parts that go
with a verdict, rules below the support and confidence limits are dropped, and
the rest judge the addresses that no written rule covers. An inverted index
from address part to rule finds the rules to try for a page.

Defined results: null and addresses without ``://`` have an empty host and path.
A page that no rule of either kind covers gets the ``default`` verdict. Columns
of the input that carry the name of a result column are replaced."""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.staging import stage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")
EVERYWHERE = "in any domain"
RESULTS = ("host", "path", "rule", "verdict")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def written_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """``struct(rule, verdict)`` of the longest of ``(verdict, host, path)`` that
    fits, else null."""
    found = F.lit(None)
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def domains_of(host: Column) -> Column:
    """The host and every domain it lies in, and ``EVERYWHERE``."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(F.lit("in "), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    return F.array_distinct(F.array_append(domains, F.lit(EVERYWHERE)))


def address_parts(url: Column, host: Column, path: Column) -> Column:
    """Parts that rules can combine with a domain: the host's first label, the
    folders and file ending of the path, and the names of query fields."""
    folders = F.transform(F.filter(F.split(path, "/"), lambda x: x.rlike(r"^\D+$")), lambda x: F.concat(F.lit("folder "), x))
    ending = F.concat(F.lit("ending "), F.regexp_extract(path, r"\.(\w+)$", 1))
    fields = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("field "), x))
    first = F.concat(F.lit("label "), F.element_at(F.split(host, r"\."), 1))
    return F.array_distinct(F.concat(F.array(first, ending), folders, fields))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``parts``, ``verdict``, ``confidence`` and ``support`` of the association
    rules from one of ``domains`` and any ``parts`` to ``verdict``.

    A domain implies those around it, so rules with several say nothing more, but
    double in number with each. A page therefore gives one basket per domain, and
    rules with exactly one domain count each page once."""
    pages, baskets = labelled.agg(F.count(F.lit(1)), F.sum(F.size("domains"))).first()
    per_page = (baskets or 1) / max(1, pages)
    marks = [f"verdict {v}" for v in VERDICTS]
    placed = labelled.select(F.explode("domains").alias("domain"), "parts", F.concat(F.lit("verdict "), "verdict").alias("mark"))
    items = placed.select(F.concat("parts", F.array("domain", "mark")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support / per_page, minConfidence=min_confidence).fit(items).associationRules
    with_domain = F.exists("antecedent", lambda part: part.startswith("in "))
    return found.where(F.col("consequent")[0].isin(marks) & with_domain).select(
        F.col("antecedent").alias("parts"),
        F.substring_index(F.col("consequent")[0], " ", -1).alias("verdict"),
        "confidence",
        (F.col("support") * per_page).alias("support"),
    ).where(F.col("parts") != F.array(F.lit(EVERYWHERE)))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], min_support: float = 0.005, min_confidence: float = 0.7, default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the written ``rule`` that fits (null if
    none does) and the ``verdict``."""
    pages = pages.drop(*RESULTS).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    written = written_rule(rules, F.col("host"), F.col("path"))
    parts, domains = address_parts(F.col("url"), F.col("host"), F.col("path")), domains_of(F.col("host"))
    labelled = stage(pages.select(parts.alias("parts"), domains.alias("domains"), written["verdict"].alias("verdict")).where("verdict is not null"), "judged-urls")
    mined = stage(mine_rules(labelled, min_support, min_confidence), "url-rules")

    # Each rule is listed under one of its parts; a page looks up its own parts.
    entry = F.struct("confidence", "support", "verdict", "parts")
    lists = mined.groupBy(F.array_max("parts").alias("part")).agg(F.collect_list(entry).alias("rules"))
    index = lists.agg(F.map_from_entries(F.collect_list(F.struct("part", "rules")))).scalar()
    none = F.array().cast(lists.schema["rules"].dataType)
    listed = F.flatten(F.transform("_parts", lambda part: F.coalesce(F.try_element_at("_index", part), none)))
    best = F.array_max(F.filter(listed, lambda rule: F.size(F.array_except(rule["parts"], "_parts")) == 0))
    verdict = F.coalesce(written["verdict"], best["verdict"], F.lit(default))
    looked_up = pages.withColumns({"_parts": F.concat(parts, domains), "_index": index})
    return looked_up.withColumns({"rule": written["rule"], "verdict": verdict}).drop("_parts", "_index")
