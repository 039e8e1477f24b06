"""Tests for benchmark overlap detection against a brute-force reference that compares all pairs of windows."""

import random
import re
from itertools import combinations

import pytest

from barvault.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns

ITEMS_SCHEMA = "item_id long, text string"


def reference_decontaminate(docs, items, rule):
    for doc_id, text in docs:
        doc_tokens = re.findall(r"\w+", (text or "").lower())
        covered_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_tokens = re.findall(r"\w+", (item_text or "").lower())
            width = min(rule.window, len(item_tokens))
            max_substitutions = (
                rule.substitutions
                if width == rule.window
                else int(width >= min(map(len, rule.masks)))
            )
            for start in (
                range(len(doc_tokens) - width + 1)
                if width >= min(5, *map(len, rule.masks))
                else ()
            ):
                doc_window = doc_tokens[start : start + width]
                if any(
                    sum(a != b for a, b in zip(doc_window, item_tokens[offset:]))
                    <= max_substitutions
                    for offset in range(len(item_tokens) - width + 1)
                ):
                    covered_positions |= set(range(start, start + width))
                    matched_ids.add(item_id)
        yield doc_id, bool(covered_positions), min(
            matched_ids - {None}, default=None
        ), len(covered_positions)


@pytest.fixture(params=[64, 1, 0], ids=["compared", "mixed", "hashed"])
def crowd(request, monkeypatch):
    """Run a test with none, some and all of the seeds treated as high-frequency."""
    monkeypatch.setattr("barvault.llm.decontamination._CROWD", request.param)


def test_matches_at_most_two_substitutions_at_any_position(spark):
    item_tokens = generate_text(random.Random(1), 13).split()
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(item_tokens)
        )
        for positions in substitutions
    ]
    actual = find_overlaps(
        table(spark, enumerate(texts)),
        table(spark, [(7, " ".join(item_tokens))], ITEMS_SCHEMA),
    )
    expected = [
        (doc_id, len(positions) < 3) for doc_id, positions in enumerate(substitutions)
    ]
    assert to_multiset(actual.select("doc_id", "contaminated")) == to_multiset(expected)


def test_short_items_allow_one_substitution_and_shortest_require_exact_match(
    spark, crowd
):
    rng = random.Random(6)
    items = [(length, generate_text(rng, length)) for length in range(5, 13)]
    texts = []
    expected = []
    for length, item_text in items:
        for positions in [
            positions
            for count in (0, 1, 2)
            for positions in combinations(range(length), count)
        ]:
            edited_text = " ".join(
                "other" if pos in positions else word
                for pos, word in enumerate(item_text.split())
            )
            should_match = len(positions) <= (1 if length >= 8 else 0)
            expected.append(
                (len(texts), True, length, length)
                if should_match
                else (len(texts), False, None, 0)
            )
            texts.append(
                f"{generate_text(rng, len(texts) % 3, 'bb')} {edited_text} {generate_text(rng, len(texts) % 2, 'bb')}"
            )
    assert to_multiset(
        find_overlaps(table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA))
    ) == to_multiset(expected)


def test_too_short_items_are_logged_and_match_with_lower_min_tokens(spark, caplog):
    docs = table(spark, [(1, "kaki mato nimu"), (2, "tato"), (3, "mato kaki")])
    benchmark = table(
        spark,
        [(1, "kaki mato"), (2, "tato"), (3, generate_text(random.Random(7), 20))],
        ITEMS_SCHEMA,
    )
    assert drop_contaminated(docs, benchmark).count() == 3
    assert "2 of 3 benchmark items are too short" in caplog.text
    caplog.clear()
    assert to_multiset(
        drop_contaminated(docs, benchmark, OverlapRule(min_tokens=1))
    ) == to_multiset([(3, "mato kaki")])
    assert "too short" not in caplog.text


def test_injected_passages_and_edge_cases_match_reference(spark, join_strategy):
    rng = random.Random(2)
    instruction = generate_text(rng, 15)
    items = [
        (id_, f"{instruction if id_ % 2 else ''} {generate_text(rng, 20, 'cc')}")
        for id_ in range(6)
    ]
    items += [
        (6, generate_text(rng, 9)),
        (7, generate_text(rng, 4)),
        (8, None),
        (9, ""),
        (None, generate_text(rng, 14, "bb")),
        items[0],
    ]
    docs = [
        (100, None),
        (101, ""),
        (102, "?!"),
        *[(None, text) for _, text in items],
        (103, items[6][1] + "x"),
    ]
    for doc_id in range(60):
        passage = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 9]) :]
        edited_words = [
            rng.choices([word, f"“{word.upper()}”,", "other"], [8, 2, 1])[0]
            for word in passage
        ]
        docs.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 7)} {' '.join(edited_words)}\n{generate_text(rng, doc_id % 5)}",
            )
        )
    docs += docs[-3:]
    expected = list(reference_decontaminate(docs, items, OverlapRule()))
    corpus = with_extra_columns(
        table(spark, docs), "item_id seed doc row_key overlap_tokens length"
    )
    benchmark = with_extra_columns(table(spark, items, ITEMS_SCHEMA), "doc_id context")
    assert 20 < sum(row[1] for row in expected) < len(docs) - 20
    assert to_multiset(find_overlaps(corpus, benchmark)) == to_multiset(expected)
    clean_docs = [
        (*doc, *["extra"] * 7) for doc, row in zip(docs, expected) if not row[1]
    ]
    assert to_multiset(drop_contaminated(corpus, benchmark)) == to_multiset(clean_docs)


def test_custom_masks_match_reference_on_small_vocabulary(spark, crowd):
    rng = random.Random(3)
    docs, items = (
        [
            (id_, " ".join(rng.choices("abcdefg", k=rng.randint(0, 20))))
            for id_ in range(n)
        ]
        for n in (80, 9)
    )
    items += [(-1, " ".join(max(docs, key=lambda doc: len(doc[1]))[1].split()[-5:]))]
    rule = OverlapRule(window=6, substitutions=1, masks=("1101",))
    actual = find_overlaps(table(spark, docs), table(spark, items, ITEMS_SCHEMA), rule)
    assert to_multiset(actual) == to_multiset(
        reference_decontaminate(docs, items, rule)
    )


def test_handles_instruction_prefix_shared_by_all_items(spark):
    rng = random.Random(5)
    instruction = generate_text(rng, 9)
    items = [
        (id_, f"{instruction} {generate_text(rng, 5, 'cc')}") for id_ in range(150)
    ]
    docs = [
        (
            n,
            f"{generate_text(rng, n)} {' '.join(items[n][1].split()[: 9 + n])} {generate_text(rng, 6)}",
        )
        for n in range(6)
    ]
    actual = find_overlaps(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert to_multiset(actual) == to_multiset(
        reference_decontaminate(docs, items, OverlapRule())
    )


def test_handles_long_text_and_empty_tables(spark):
    rng = random.Random(4)
    item_text = generate_text(rng, 20, "bb")
    docs = table(spark, [(1, f"{generate_text(rng, 200_000)} {item_text}")])
    benchmark = table(spark, [(5, item_text)], ITEMS_SCHEMA)
    assert to_multiset(find_overlaps(docs, benchmark)) == to_multiset(
        [(1, True, 5, 20)]
    )
    assert to_multiset(
        find_overlaps(docs, table(spark, [], ITEMS_SCHEMA))
    ) == to_multiset([(1, False, None, 0)])
    assert find_overlaps(table(spark, []), benchmark).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("1111111",))
