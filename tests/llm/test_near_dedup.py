"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from shelfledger.llm import minhash, stars
from shelfledger.llm.minhash import SimilarityConfig
from shelfledger.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from shelfledger.llm.stars import BlockSize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, ""),
    (4, " \n"),
    (5, "Two Words"),
    (6, "two\twords "),
    (7, "twowords"),
    (8, "É"),
    (9, "é"),
    # A Jaccard similarity of 17/20 is exactly at the 85% threshold; 17/21 is below it.
    (10, text("at", 22)),
    (11, text("at", 19)),
    (12, text("below", 23)),
    (13, text("below", 19)),
    (14, text("same", 30)),
    (14, text("same", 30)),
    (None, text("same", 30)),
    (None, text("nameless", 30)),
    (14, text("other", 30)),
    (15, text("long", 30_000)),
    (16, text("long", 29_000)),
]


def brute_force_clusters(docs, similarity):
    def get_shingles(content):
        words = (content or "").encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(content) for _, content in docs]
    labels = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels, strict=True):
        ids = {
            other_id
            for (other_id, _), other_label in zip(docs, labels, strict=True)
            if other_label == label
        }
        min_id = min(ids - {None}, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def generate_near_duplicates(seed, count):
    """Repeatedly mutate a few words of earlier variants, so many pairs are near the threshold."""
    rng = random.Random(seed)
    variants = [generate_words(seed, 120)]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_signatures_estimate_jaccard_similarity_even_for_small_sets():
    probes = minhash.probe_orders()
    for size in (10, 100, 5000):
        estimates = []
        for seed in range(40):
            words = [f"{seed}-{n}" for n in range(size)]
            subsets = words[: size * 8 // 10], words[size * 2 // 10 :]
            hash_sets = (
                minhash.hash_shingles(" ".join(subset).encode(), 1)
                for subset in subsets
            )
            left, right = (minhash.signature(hashes, probes) for hashes in hash_sets)
            estimates.append(np.mean(left == right))
        assert abs(np.mean(estimates) - 0.6) < 0.02


def test_matches_brute_force_for_edge_cases(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    assert_same_rows(
        group_near_duplicates(docs_df, TRIGRAM_SIMILARITY),
        brute_force_clusters(EDGE_CASE_DOCS, TRIGRAM_SIMILARITY),
    )


def test_finds_matches_across_blocks_of_large_star_graphs(spark_at_scale):
    docs = list(
        enumerate(generate_near_duplicates(1, 120) + generate_near_duplicates(2, 30))
    )
    clusters_df = group_near_duplicates(
        create_docs_df(spark_at_scale, docs), TRIGRAM_SIMILARITY, BlockSize(texts=4)
    )
    assert_same_rows(clusters_df, brute_force_clusters(docs, TRIGRAM_SIMILARITY))


def test_edited_copies_and_templated_pages_skip_second_comparison_pass(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = generate_words("original", 200)

    def make_edited_copy(copy_id):
        positions = rng.sample(range(5, 195, 5), 4)
        return " ".join(
            f"{copy_id}-{i}" if i in positions else w for i, w in enumerate(original)
        )

    # Each copy is a near-duplicate of the original, but rarely of another copy.
    texts = [" ".join(original), *map(make_edited_copy, range(300))]
    texts += [f"{text('template', 200)} {text(seed, 25)}" for seed in range(300)]
    cell_counts, original_links = [], stars._links

    def spy_on_links(cells_df, *args):
        cell_counts.append(cells_df.count())
        return original_links(cells_df, *args)

    monkeypatch.setattr(stars, "_links", spy_on_links)
    clusters_df = group_near_duplicates(
        create_docs_df(spark, enumerate(texts)), TRIGRAM_SIMILARITY, BlockSize(texts=20)
    )
    expected = [(n, 0 if n <= 300 else n) for n in range(len(texts))]
    assert_same_rows(clusters_df.select("doc_id", "component_id"), expected)
    assert cell_counts[0] < 20 * len(texts) and cell_counts[1] == 0


def test_keeps_exactly_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    rows = drop_near_duplicates(docs_df, TRIGRAM_SIMILARITY).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 14, 14, None, 15]
    assert_same_rows(
        [(row.doc_id,) for row in rows], [(doc_id,) for doc_id in expected]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).isEmpty()
