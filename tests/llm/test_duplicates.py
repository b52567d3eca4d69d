"""Near-duplicate groups and removal of repeats, against brute force on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from commispark.llm import factor_dedup, jobs, near_duplicates, suffix_dedup
from tests.llm import brute_force

SCHEMA = "doc_id long, text string"


def invented_documents(seed=1):
    """Random words with near copies, shared passages, repeats within a text and odd rows, made up for the test."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéñ漢😀XY", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, docs = text(60), []
    for _ in range(12):
        base = text(draw.randint(5, 160))
        docs.append(base)
        for _ in range(draw.randint(0, 7)):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            docs.append(copy)
    for size in (0, 20, 34, 35, 36, 60):
        docs.append(text(9) + passage[:size] + text(11))
        docs.append(text(3) + passage[60 - size:] + text(5))
    docs += [["la"] * 90, ["la"] * 75, passage[:50] * 3, text(3), ["one"], ["ONE"]]
    texts = [draw.choice(" \n\t").join(d) for d in docs] + ["", " \n ", None, "a" * 200, "a" * 120]
    draw.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return rows + rows[5:8] + [(rows[9][0], "another text of the same key " + " ".join(passage))]


@pytest.fixture(scope="module", params=[1, 2])
def table(spark, request):
    rows = invented_documents(request.param)
    # Extra columns whose names the operators use themselves.
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns(
        {name: F.lit("x") for name in ("key", "body", "node", "label", "band", "hash", "seed", "row", "found_key", "lowest", "open")})
    return rows, docs


def test_near_duplicate_groups_match_brute_force(table):
    rows, docs = table
    assert sorted(map(tuple, near_duplicates.group(docs).collect())) == sorted(brute_force.near_groups(rows))


def test_one_of_each_group_stays_with_all_columns(table):
    rows, docs = table
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    expected = {row[0] for row in brute_force.near_groups(rows) if row[3]}
    found = [row.doc_id for row in kept.collect()]
    assert set(found) == expected
    assert len(found) <= len(expected) + 1  # one key has two texts


def test_many_near_copies_of_one_text_form_one_group(spark):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        copy = list(base)
        for _ in range(2):
            copy[draw.randrange(120)] = f"other{draw.random()}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_duplicates.group(docs).collect())) == sorted(brute_force.near_groups(rows))


def test_chain_of_links_is_one_group(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i * 10, i * 10 + 120))) for i in range(30)]
    found = near_duplicates.group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force.near_groups(rows))


def digests(removed, unit, *more):
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return sorted(map(tuple, removed.select("doc_id", unit, size, *more, F.sha2("kept", 256)).collect()))


def test_repeated_bytes_match_brute_force(table):
    rows, docs = table
    found = digests(suffix_dedup.remove_repeated_bytes(docs), "n_bytes", F.size("removed"))
    assert found == sorted(brute_force.kept_bytes(rows))


def test_repeated_passages_match_brute_force(table):
    rows, docs = table
    assert digests(factor_dedup.remove_repeated_passages(docs), "n_words") == sorted(brute_force.kept_words(rows))


def test_whole_small_tables(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.near_duplicates(spark, small_root).collect())) == sorted(brute_force.near_groups(rows))
    assert sorted(map(tuple, jobs.repeated_bytes(spark, small_root).collect())) == sorted(brute_force.kept_bytes(rows))
    assert sorted(map(tuple, jobs.repeated_passages(spark, small_root).collect())) == sorted(brute_force.kept_words(rows))


def test_rows_without_key(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (None, None)], SCHEMA)
    groups = near_duplicates.group(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in groups) == [
        ("4", "4", True), ("None", "4", False), ("None", "4", False), ("None", "None", True)]
    left = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert sorted(len(r.kept) for r in left) == [0, 0, 0, len(text)]
    assert {r.kept for r in factor_dedup.remove_repeated_passages(docs).collect()} == {""}


@pytest.mark.parametrize("key", [None, 7])
def test_different_texts_with_the_same_key(spark, key):
    # The second half resembles the first in 62 % of the shingles, too few for a link.
    texts = [" ".join(f"w{i}x{j + (j > 69) * part}" for j in range(90)) for part in (0, 100) for i in range(12)]
    docs = spark.createDataFrame([(key, t + end) for t in texts for end in ("", " more")], SCHEMA).repartition(3)
    kept = [r.text.removesuffix(" more") for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept) == sorted(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for apply in (near_duplicates.group, near_duplicates.keep_one_of_each, suffix_dedup.remove_repeated_bytes,
                  factor_dedup.remove_repeated_passages):
        assert apply(docs).count() == 0
