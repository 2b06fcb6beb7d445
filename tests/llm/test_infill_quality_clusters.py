"""Fill-in-middle cuts, quality verdicts and clusters against plain versions of the same rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm.clusters import clustered
from stockroom.llm.fertility import with_verdicts
from stockroom.llm.infill import MAX_ERROR, RankIndex, infilled, restored, unit_ends

# Invented texts: markers, characters outside the basic plane, no letters, one endless word.
TEXTS = [None, "", "a", "<", "a<S>b", "Ünï cödé 🙂🙂 text", "\r\n \x00 end ", "words in a row. " * 3000, "x" * 50_000, "12 <P", "one two", "one two"]


def test_rank_index_gives_every_offset_back():
    rng = np.random.default_rng(5)
    cases = [np.array([0]), np.array([0, 1]), np.array([0, 100_000]), np.arange(5000), np.cumsum(rng.geometric(0.2, 20_000)),
             np.cumsum(np.where(rng.random(5000) < 0.01, 3000, 1))]
    for offsets in cases:
        index = RankIndex(offsets)
        assert [index[rank] for rank in range(len(offsets))] == offsets.tolist()
        assert np.abs(index.residuals).max() <= MAX_ERROR + 1
    assert len(RankIndex(np.arange(5000)).starts) == 1


def test_units_are_letter_runs_and_single_characters():
    for text in TEXTS:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        assert unit_ends(text or "").tolist() == np.cumsum([len(u) for u in units]).astype(int).tolist()


def plain_infill(doc_id, text):
    """The same cut, made from a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    before, middle, after = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_infill_examples_equal_plain_cuts_and_restore_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(10 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, infill string")
    made = infilled(docs).withColumn("back", restored(F.col("infill.output"), F.col("infill.form")))
    found = {r["doc_id"]: (tuple(r["infill"]), r["back"]) for r in made.collect()}
    assert found == {i: (plain_infill(i, text), text or "") for i, text, _ in rows}
    assert {form for (_, form, *_), _ in found.values()} == {"plain", "psm", "spm"}
    assert infilled(docs.where("false")).collect() == []


def plain_rules(text):
    """Word, character, symbol, line and window counts, by Python lists."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {at + k for at, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def prose(rng, words):
    return " ".join(rng.choice(["the", "river", "was", "still", "and", "people", "walked", "along", "its", "bank", "until", "evening",
                                "came", "with", "rain", "from", "north", "over", "old", "houses"], words))


def test_quality_counts_and_bands(spark):
    rng = np.random.default_rng(3)
    good = [prose(rng, 150) for _ in range(150)]
    # Invented junk: symbols between words, and letters strewn at random.
    soup = [" ".join(f"{w}$%&" for w in prose(rng, 150).split()) for _ in range(5)]
    noise = [" ".join("".join(rng.choice(list("qxzjkvwy"), 5)) for _ in range(150)) for _ in range(5)]
    odd = [None, "", "short text", "same line here\nsame line here\n\n\n x", "eight words that come back again and again " * 9, "　 \x85 a\x0bb " * 12, "z" * 30_000]
    texts = [*good, *soup, *noise, *odd]
    docs = spark.createDataFrame([(i, None if i % 2 else "en", t) for i, t in enumerate(texts)], "doc_id bigint, lang string, text string")
    rows = {r["doc_id"]: r for r in with_verdicts(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        counts = plain_rules(text)
        assert tuple(rows[i])[1:6] == counts
        assert rows[i]["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    kept = [rows[i]["kept"] for i in range(len(texts))]
    assert sum(kept[: len(good)]) >= 0.98 * len(good)
    assert not any(kept[len(good) : len(good) + 10])
    assert with_verdicts(docs.where("false")).collect() == []


def plain_clusters(rows, k, rounds):
    x = {i: [int(np.floor(64 * v)) for v in vector] for i, vector in rows}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), at) for at, c in enumerate(centroids))

    for _ in range(rounds):
        place = {i: nearest(vector)[1] for i, vector in x.items()}
        members = [[x[i] for i in x if place[i] == at] for at in range(len(centroids))]
        centroids = [[sum(column) // len(group) for column in zip(*group)] if group else c for group, c in zip(members, centroids)]
    return {i: nearest(vector)[::-1] for i, vector in x.items()}, centroids


@pytest.mark.parametrize("spread", [0.0, 0.02, 3.0])
def test_clusters_equal_plain_ones(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 20))
    # Without spread most vectors are equal, so that centroids tie and some stay empty.
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=20)).tolist()) for i in range(300)]
    unusable = [(900, None), (901, [1.0] * 19), (902, [float("nan")] * 20), (903, [None] + [1.0] * 19), (904, [float("inf")] * 20)]
    vectors = spark.createDataFrame(rows + unusable, "vec_id bigint, embedding array<double>")
    found, centroids = clustered(vectors, k=8, dimensions=20)
    expected, final = plain_clusters(rows, 8, 3)
    assert centroids == final
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected


def test_clusters_of_no_vectors_and_of_few(spark):
    vectors = spark.createDataFrame([(1, [0.5, -0.5]), (1, [0.5, -0.5]), (2, [9.0, 9.0])], "vec_id bigint, embedding array<double>")
    none, centroids = clustered(vectors.where("false"), dimensions=2)
    assert (none.collect(), centroids) == ([], [])
    rows, centroids = clustered(vectors, dimensions=2)
    assert len(centroids) == 3 and sorted(r["distance"] for r in rows.collect()) == [0, 0, 0]
