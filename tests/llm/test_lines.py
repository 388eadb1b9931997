"""Line removal around the threshold of sites, and in long texts."""

import time
from collections import defaultdict

from obsops.llm import lines

SCHEMA = "doc_id long, text string, source string"


def expected(rows, least):
    sites, first = defaultdict(set), {}
    for i, text, site in sorted(rows):
        for at, line in enumerate(text.split("\n")):
            if line.strip():
                sites[line].add(site)
                first.setdefault(line, (i, at))
    return {i: "\n".join(line for at, line in enumerate(text.split("\n"))
                         if not line.strip() or len(sites[line]) < least or first[line] == (i, at))
            for i, text, _ in rows}


def test_lines_of_nine_ten_and_eleven_sites(spark):
    rows = []
    for k in range(40):
        shared = [f"on {n} sites" for n in (1, 5, 9, 10, 11, 12, 30) if k < n]
        rows.append((k, "\n".join([f"own {k}", *shared, "", shared[-1] if shared else "x", f"end {k % 7}"]), f"s{k % 31}"))
    out = lines.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == expected(rows, 10)


def test_time_grows_with_the_lines(spark):
    def seconds(n):
        text = "\n".join(f"line {i}" for i in range(n))
        docs = spark.createDataFrame([(k, f"{text}\nown {k}", f"s{k}") for k in range(12)], SCHEMA)
        start = time.time()
        out = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).collect()}
        assert out[0] == f"{text}\nown 0" and all(out[k] == f"own {k}" for k in range(1, 12))
        return time.time() - start

    seconds(100)
    assert seconds(20_000) < 60                   # comparing all lines with each other takes minutes
