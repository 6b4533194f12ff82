"""Broker profile jobs on small made-up profile pages (names and ISINs invented for the tests)."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kurswerk.plans import profiles

BASE = "https://broker.example.test/wertpapier/"
T0 = datetime(2024, 5, 4, 9, 0, 0)


def _links(names):
    return "".join(f'<a class="sh-button-default">{n}</a>' for n in names)


def _profile(name, isin, facts=(), trends=(), indexes=()):
    rows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>" for cells in facts)
    isin_span = "" if isin is None else f'<span class="instrument-isin">{isin}</span>'
    return (f"<title>{name}</title><div class=\"headline-content\"><h1 class=\"headline instrument-name\">{name}</h1>"
            f"{isin_span}</div><div class=\"sh-facts-list\"><table>{rows}</table></div>"
            f"<div class=\"sh-share-trends\">{_links(trends)}</div>"
            f"<div class=\"sh-share-affiliated-indexes\">{_links(indexes)}</div>")


PAGES = [
    (1, "XXA1", 0, _profile("Old Alpha", "XXA000000001")),
    (2, "XXA1", 5, _profile("Alpha", "XXA000000001", [("Land", "AT"), ("Land", "DE"), ("solo",)],
                            ["Robotics", "Water"], ["Index 40", "Index 40"])),
    (3, "XXB1", 5, _profile("Beta", "XXB000000001", [("Sektor", "Chemie")], ["Robotics"], ["Index 40", "Small 50"])),
    (4, "XXC1", 5, _profile("No ISIN", None, [], ["Robotics"], ["Small 50"])),
]


def _data(tmp_dir):
    folder = os.path.join(tmp_dir, "profile-data")
    os.makedirs(folder)
    schema = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("status", pa.int32()),
                        ("fetched_at", pa.timestamp("us")), ("html", pa.string())])
    rows = [(c, BASE + u, 200, T0 + timedelta(minutes=m), h) for c, u, m, h in PAGES]
    cols = list(zip(*rows))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, "page_captures.parquet"))
    return folder


def test_profile_jobs(spark, tmp_dir):
    data = _data(tmp_dir)
    got = {r.url: r for r in profiles.broker_profiles(spark, data).collect()}
    alpha = got[BASE + "XXA1"]
    assert alpha.name == "Alpha"  # the later capture wins
    assert alpha.facts == {"Land": "DE"}  # last duplicate wins, one-cell rows skipped
    assert alpha.trends == ["Robotics", "Water"]

    facts = sorted((r.url[-4:], r.fact_key, r.fact_value) for r in profiles.profile_facts_long(spark, data).collect())
    assert facts == [("XXA1", "Land", "DE"), ("XXB1", "Sektor", "Chemie")]

    themes = {r.theme: (r.instruments, r.profiles) for r in profiles.theme_counts(spark, data).collect()}
    assert themes == {"Robotics": (2, 3), "Water": (1, 1)}  # the profile without an ISIN counts as a profile only

    members = sorted((r.url[-4:], r.pos, r.index_name, r.members)
                     for r in profiles.index_memberships(spark, data).collect())
    assert members == [
        ("XXA1", 0, "Index 40", 2), ("XXA1", 1, "Index 40", 2),
        ("XXB1", 0, "Index 40", 2), ("XXB1", 1, "Small 50", 1),
        ("XXC1", 0, "Small 50", 1),
    ]
