"""Tests for boilerplate removal against a reference implementation with exact distinct-site counts."""

import random
from collections import defaultdict

from barvault.llm.lines import remove_boilerplate, find_frequent_lines
from tests.builders import get_physical_plan
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            if source is not None and line.strip():
                sites_by_line[line.strip()].add(source)
    for doc_id, text, source in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), source, len(
            lines
        ), len(lines) - len(retained_lines)


def test_removes_only_lines_shared_by_many_sites(spark, join_strategy):
    rng = random.Random(1)
    rows = []
    for doc_id in range(120):
        site = doc_id % 8 if doc_id % 3 else 0
        lines = [
            generate_text(rng, 5),
            "",
            *(f"on {count} sites" for count in range(site + 1, 7)),
            " everywhere\r",
        ]
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines))), f"site{site}"))
    rows += [
        (200, None, "a"),
        (201, "", "a"),
        (202, "everywhere", "a"),
        (203, "on 3 sites\neverywhere\n", None),
    ]
    rows += [
        (None, "own\neverywhere", "a"),
        (None, "everywhere\nown", "a"),
        rows[0],
        rows[0],
    ]
    rows.append((204, "\n".join(f"everywhere\nline {i}" for i in range(30_000)), "a"))
    docs = with_extra_columns(
        table(spark, rows, DOCS_SCHEMA),
        "line lines cuts site doc row_key number n_lines",
    )
    cleaned_df = remove_boilerplate(docs, min_sites=4)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "source", "n_lines", "n_removed")
    ) == to_multiset(reference_remove_boilerplate(rows, 4))
    assert to_multiset(
        cleaned_df.select("lines", "cuts", "doc").distinct()
    ) == to_multiset([("extra",) * 3])


def test_filter_on_cleaned_text_does_not_recompute_split(spark, corpus_dir):
    cleaned_df = remove_boilerplate(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    assert get_physical_plan(cleaned_df.filter("text <> ''")).count("split(") == 1


def test_threshold_is_exact_despite_sketch_error(spark):
    rows = [
        (site_count, site_count * 1000 + site)
        for site_count in (5, *range(190, 211), 900)
        for site in range(site_count)
    ]
    frequent_df = find_frequent_lines(
        table(spark, rows, "line long, site long"), min_sites=200, sketch_bits=6
    )
    assert sorted(row.line for row in frequent_df.collect()) == [*range(200, 211), 900]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], DOCS_SCHEMA)).collect() == []
