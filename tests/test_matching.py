"""Instruments suggested by name against a comparison of all pairs."""

import math
import random
import re

from kurswerk.plans.matching import match_names


def pieces(name):
    plain = re.sub(r"[\W_]+", " ", (name or "").lower()).strip()
    return {plain[i : i + 3] for i in range(len(plain) - 2)}


def test_matches_equal_a_comparison_of_all_pairs(spark):
    # made-up company names; pages write them in other cases, with additions or letters missing
    draw = random.Random(4)
    parts = ["Nord", "Süd", "Stahl", "Werk", "Bio", "Tec", "Öko", "Bank", "Energie", "Licht"]
    names = sorted({" ".join(draw.choices(parts, k=draw.randint(1, 3))) + draw.choice([" AG", " SE", " Holding AG"]) for _ in range(80)})
    instruments = [(f"I{i:03}", n) for i, n in enumerate(names)] + [("I900", None), ("I901", "AB"), ("I902", names[0])]
    pages = [(f"u{i}", draw.choice([n.upper(), f"{n}, Inh.-Aktien", n.replace("a", "", 1), n[3:]])) for i, n in enumerate(names)]
    pages += [("x1", ""), ("x2", "??"), ("x3", names[0])]
    counts = {}
    for _, name in instruments:
        for piece in pieces(name):
            counts[piece] = counts.get(piece, 0) + 1
    weight = {p: math.log(1 + len(instruments) / m) for p, m in counts.items()}
    expected = {}
    for url, shown in pages:
        found = []
        for isin, name in instruments:
            own = pieces(name)
            if own:
                share = sum(weight[p] for p in own & pieces(shown)) / sum(weight[p] for p in own)
                if round(share, 9) >= 0.8:
                    found.append((-round(share, 9), isin))
        expected |= {(url, rank): isin for rank, (_, isin) in enumerate(sorted(found)[:3], 1)}
    got = match_names(spark.createDataFrame(pages, "url string, stock_name string"), spark.createDataFrame(instruments, "isin string, name string"))
    assert {(r.url, r.rank): r.isin for r in got.collect()} == expected and len(expected) > 50
