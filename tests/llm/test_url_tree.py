"""The tree of URL templates against the same rules in plain Python."""

import random
import re
from collections import defaultdict
from math import sqrt

import pytest

from starforge.llm.url_filter import judge_urls


def purities(pages):
    """The template and purity of each (host, segments, label) page; label is None, True (clean) or False."""
    nodes = [[""] for _ in pages]
    for level in range(max(len(p[1]) for p in pages)):
        below = defaultdict(lambda: defaultdict(int))
        for (host, segments, _), own in zip(pages, nodes):
            if level < len(segments):
                below[host, own[-1]][segments[level]] += 1
        for (host, segments, _), own in zip(pages, nodes):
            if level < len(segments):
                values, value = below[host, own[-1]], segments[level]
                variable = len(values) >= 8 and sum(values.values()) < 2 * len(values)
                own.append(own[-1] + "/" + ("*" if variable or re.search("[0-9]", value) else value))
    counts, families = defaultdict(lambda: [0, 0]), defaultdict(set)
    for (host, _, label), own in zip(pages, nodes):
        for depth, node in enumerate(own):
            families[host, own[depth - 1] if depth else None].add(node)
            counts[host, node][0] += label is not None
            counts[host, node][1] += label is True
    merged = {}
    for (host, _), family in families.items():
        n, good = (sum(counts[host, x][k] for x in family) for k in (0, 1))
        alike = []
        for node in family:
            own_n, own_good = counts[host, node]
            merged[host, node] = (own_n, own_good)
            if own_n and n > own_n:
                error = sqrt(good / n * (1 - good / n) * (1 / own_n + 1 / (n - own_n)))
                if abs(own_good / own_n - (good - own_good) / (n - own_n)) <= 2 * error:
                    alike.append(node)
        together = tuple(sum(counts[host, x][k] for x in alike) for k in (0, 1))
        merged.update({(host, node): together for node in alike})
    out = []
    for (host, _, _), own in zip(pages, nodes):
        purity = 0.75
        for node in own:
            n, good = merged[host, node]
            purity = (good + 4 * purity) / (n + 4)
        out.append((own[-1], purity))
    return out


def test_tree_equals_plain_python(spark):
    rnd = random.Random(9)
    sections = ["news", "shop", "user", "ads"]
    pages = []
    for _ in range(1500):
        host = rnd.choice(["a.com", "a.com", "b.org", "c.net"])
        segments = [rnd.choice(sections)] + [rnd.choice(["x", "y", f"id{rnd.randint(1, 50)}", "".join(rnd.choices("abcdef", k=5))]) for _ in range(rnd.randint(0, 3))]
        pages.append((host, segments + ["deep"] * rnd.choice([0, 0, 0, 9])))
    rules = {"a.com/ads/": "block", "a.com/news/": "allow", "b.org/shop/x/": "block", "b.org/shop/y/": "allow", "b.org/user/": "block"}

    def label(host, segments):
        fitting = [r for r in rules if r.startswith(host) and ("/" + "/".join(segments)).startswith(r[len(host) :])]
        return rules[max(fitting, key=len)] == "allow" if fitting else None

    labelled = [(host, segments, label(host, segments)) for host, segments in pages]
    table = spark.createDataFrame([(i, f"http://{host}/{'/'.join(segments)}") for i, (host, segments) in enumerate(pages)], "page_id int, url string")
    got = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert len(got) == len(pages)
    for i, (template, purity) in enumerate(purities(labelled)):
        assert got[i].template == template and got[i].purity == pytest.approx(purity)
        clean = labelled[i][2]
        assert got[i].verdict == ("allow" if (purity >= 0.5 if clean is None else clean) else "block")
    assert {r.verdict for r in got.values() if r.rule is None} == {"allow", "block"}
