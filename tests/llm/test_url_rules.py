"""Mined address rules against a search through all combinations of parts."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from hostpulse.llm import url_filter

RULES = [("allow", "com", "/"), ("block", "com", "/ads/"), ("block", "net", "/es/")]


def parts_of(url):
    host, path = re.match(r".*?://([^/?#]*)([^?#]*)", url).groups()
    labels = host.split(".")
    ending = re.search(r"\.(\w+)$", path)
    return host, path, {
        *("in " + ".".join(labels[i:]) for i in range(len(labels))),
        f"label {labels[0]}",
        f"ending {ending[1] if ending else ''}",
        *(f"folder {f}" for f in path.split("/") if re.match(r"\D+$", f)),
        *(f"field {f}" for f in re.findall(r"[?&]([^=&#]+)", url)),
    }


def written_verdict(host, path):
    fitting = [(len(at + start), v) for v, at, start in RULES if (host == at or host.endswith("." + at)) and path.startswith(start)]
    return max(fitting)[1] if fitting else None


def expected(urls, min_support, min_confidence):
    """Verdicts by the surest, then most frequent combination of a page's parts."""
    pages = [parts_of(u) for u in urls]
    labelled = [(parts, written_verdict(host, path)) for host, path, parts in pages if written_verdict(host, path)]
    subsets = lambda parts: (frozenset(c) for n in range(1, len(parts) + 1) for c in combinations(sorted(parts), n))
    times, marked = Counter(), Counter()
    for parts, verdict in labelled:
        for subset in subsets(parts):
            times[subset] += 1
            marked[subset, verdict] += 1
    verdicts = []
    for host, path, parts in pages:
        rules = [
            (Fraction(marked[s, v], times[s]), marked[s, v], v)
            for s in subsets(parts)
            for v in ("allow", "block")
            if marked[s, v] >= min_support * len(labelled) and marked[s, v] >= min_confidence * times[s]
        ]
        verdicts.append(written_verdict(host, path) or (max(rules)[2] if rules else "allow"))
    return verdicts


def test_mined_verdicts_equal_a_search_through_all_combinations(spark):
    rng = random.Random(4)
    hosts = ["a.com", "www.a.com", "shop.b.com", "x.net", "www.x.net", "c.org", "www.c.org", "shop.d.org"]
    paths = ["/ads/x.html", "/ads/7.php", "/news/x.html", "/es/", "/es/shop/1", "/shop/x.php", "/", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?id=1', '?ref=a&id=2'])}" for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = url_filter.judge_urls(pages, RULES, min_support=0.0501, min_confidence=0.7).orderBy("page_id").collect()
    want = expected(urls, 0.0501, 0.7)
    assert {"allow", "block"} <= {v for u, v in zip(urls, want) if ".org" in u}
    assert [r.verdict for r in judged] == want


def test_long_host_names_give_few_rules(spark):
    """Hosts of up to 30 labels, each a part of the next, as endless link farms have them."""
    labels = [f"l{i}" for i in range(29)]
    hosts = [".".join([*labels[29 - depth :], "com"]) for depth in range(1, 30) for _ in range(20)]
    pages = spark.createDataFrame([(f"http://{h}/x/y.html",) for h in hosts], "url string")
    url, host, path = F.col("url"), url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    labelled = pages.select(url_filter.address_parts(url, host, path).alias("parts"), url_filter.domains_of(host).alias("domains"), F.lit("allow").alias("verdict"))
    rules = url_filter.mine_rules(labelled, 0.005, 0.7).collect()
    # One of 31 domains, one of 29 first labels or none, and any of three shared parts.
    assert len(rules) <= 31 * 30 * 2**3
    assert all(r.confidence == 1 and 0 < r.support <= 1.000001 for r in rules)
