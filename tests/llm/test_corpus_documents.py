"""Operators on documents against plain Python versions on small rows made up for these tests."""

import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from stockroom.llm import bpe, jaccard, language_model, lines, templates, toxicity

WORDS = "river stone table window garden letter summer winter bridge market candle silver ocean forest castle".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 120)
    line = "This same line stands in many documents."
    rows = [
        (1, base, "x"),
        (2, base, "x"),
        (3, base.replace(" ", "  ", 3).upper(), None),
        (4, base + " more", "x"),
        (5, prose(2, 50), "x"),
        (6, f"one\n{line}\ntwo", "x"),
        (7, f"{line.upper()}  \nthree", "x"),
        (8, f"\t{line}\n{line}", "x"),
        (9, None, None),
        (10, "", "x"),
        (11, "two words", "x"),
        (11, "two words", "x"),
        (12, "naïve café's 12 000 \n\n  tabs\t", "x"),
        (None, f"{line}", "x"),
    ]
    # The extra column has a name that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lines string")


def test_encoding_equals_the_tokenizer_library_and_decodes_to_the_text(spark, documents):
    path = bpe.rank_file()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.ByteBpe(spark, path)
    found = bpe.encode_documents(documents, path).select("text", "token_ids", codec.decode("token_ids").alias("back")).collect()
    assert len(found) == documents.count()
    for row in found:
        assert row["token_ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_an_edit_gives_the_ids_of_a_full_encoding():
    with open(bpe.rank_file(), "rb") as file:
        encoder = bpe.PieceEncoder(file.read())
    ids = lambda text: np.frombuffer(encoder.encode(text), dtype=np.int32)
    draw, text = random.Random(4), prose(3, 60) + "  it's\n\n done "
    for _ in range(300):
        start = draw.randint(0, len(text))
        stop = min(len(text), start + draw.randrange(6))
        edited, encoded = encoder.edit(text, ids(text), start, stop, draw.choice(["", " ", "new", "'s", "\n x", "  "]))
        assert np.frombuffer(encoded, dtype=np.int32).tolist() == ids(edited).tolist()


def test_shared_lines_stay_in_the_latest_document_only(documents):
    found = {(r["doc_id"], r["text"]): r["lines"] for r in lines.drop_shared_lines(documents).collect()}
    by_id = defaultdict(list)
    for (doc_id, _), kept in found.items():
        by_id[doc_id].append((kept["text"], kept["n_lines"], kept["n_dropped"]))
    line = "This same line stands in many documents."
    assert by_id[6] == [("one\ntwo", 3, 1)]
    assert by_id[7] == [("three", 2, 1)]
    assert by_id[8] == [(f"\t{line}\n{line}", 2, 0)]
    assert by_id[9] == [(None, 1, 0)]
    assert by_id[None] == [(line, 1, 0)]


def similar_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if None not in (rows[i][0], rows[j][0]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), low[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(documents, size, percent):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    found = sorted((tuple(r) for r in jaccard.near_duplicates(documents, size, percent).collect()), key=str)
    assert found == similar_groups(rows, size, percent)


def test_texts_that_share_phrases_but_are_not_similar_form_no_clusters(spark):
    # Each text shares half of its phrases with the one before and half with the one after; made up for the test.
    parts = [prose(seed, 60) for seed in range(100, 141)]
    rows = [(i, f"{parts[i]} {parts[i + 1]}") for i in range(40)] + [(40, f"{parts[0]} {parts[1]} more")]
    sets = spark.createDataFrame(rows, "node long, text string").select("node", jaccard._prefixes(3, 90)("text").alias("s"))
    found = jaccard._candidates(sets.select("node", "s.*"), 90).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0), (40, 0)]


def test_questions_are_found_with_other_names_and_numbers_if_they_correspond(spark):
    ask = "Yesterday Tom bought 3 apples for 5 dollars and then Tom gave 3 apples to Ann before going home late."
    benchmark = spark.createDataFrame([(1, ask), (2, None), (3, "too short")], "item_id long, text string")
    rows = [
        (1, f"Before. {ask} After."),
        (2, ask.replace("Tom", "Bob").replace("3", "7")),
        (3, ask.replace("Tom gave 3", "Joe gave 4")),
        (4, "Yesterday it rained, and nobody bought apples."),
        (5, None),
        (6, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in templates.leaks(documents, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    assert {r["doc_id"] for r in templates.without_leaks(documents, benchmark).collect()} == {3, 4, 5, 6}


def test_values_must_correspond_over_inserted_words_and_number_words_are_numbers(spark):
    # Questions and their altered copies are made up for the test.
    ask = (
        "On the way to school young Tom found 3 shiny coins under an old bridge near the river and put them into a small box. "
        "Later in the evening his mother asked how many of the 3 shiny coins young Tom had kept for himself in the small box."
    )
    words = "A farmer keeps three brown hens in the yard and every hen lays two eggs a day so how many eggs are there?"
    benchmark = spark.createDataFrame([(1, ask), (2, words)], "item_id long, text string")
    broken = ask.replace("Later in", "Later on in")
    rows = [
        (1, broken),
        (2, broken.replace("Tom", "Ben").replace("3", "8")),
        (3, broken.replace("the 3 shiny coins young Tom", "the 4 shiny coins young Joe")),
        (4, words.replace("three", "seven").replace("two", "5")),
        (5, f"{broken.replace('Tom', 'Ben')} {ask}"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in templates.leaks(documents, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True, (4, 2): True, (5, 1): False}


def test_every_question_is_found_in_an_exact_copy(spark):
    # Questions and the texts around them are made up for the test.
    asked = {
        1: "What is the boiling point of water?",
        2: "Define gravity.",
        3: "水的沸点是多少度？",
        4: "น้ำเดือดที่กี่องศา",
        5: "Ann 5, Bob 7, Eve 9, Tom 4?",
        6: "光是什么",
        7: "Entropy?",
    }
    benchmark = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    around = {i: f"Some notes first, then 12) {text} And more text." for i, text in asked.items()}
    around |= {i + 10: f"前文如此{text}后文也如此" for i, text in asked.items() if i in (3, 6)}
    around |= {21: f"Answer this:{asked[1]}", 30: "Water is at its boiling point. Gravity was not defined, 水是什么."}
    documents = spark.createDataFrame(list(around.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in templates.leaks(documents, benchmark).collect()}
    assert found == {(i, i): False for i in asked} | {(13, 3): False, (16, 6): False, (21, 1): False}


def test_questions_are_found_when_renamed_people_open_sentences(spark):
    # Questions and answers are made up for the test.
    ask = "Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have left?"
    benchmark = spark.createDataFrame([(1, ask), (2, "What is the capital of France?")], "item_id long, text string")
    rows = [(1, ask), (2, ask.replace("Tom", "Ann")), (3, "Paris is the capital of France.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in templates.leaks(documents, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True}


def test_toxic_documents_are_found_by_their_words(spark):
    # Insults and labels are made up for the test.
    text = lambda i: prose(i, 30) + (" you wretch" if i % 4 == 0 else "")
    documents = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.without_toxic(documents, labels).collect()}
    assert kept == {i for i in range(301) if i % 4 or i == 300}


def test_a_copy_of_a_toxic_example_is_found_though_its_words_are_rare(spark):
    # Insults and labels are made up for the test; each insult stands in one example only.
    text = lambda i: prose(i, 30) + (f" you wretch{'abcdefghij'[i // 20]}" if i % 20 == 0 else "")
    rows = [(i, text(i)) for i in range(200)] + [(1000 + i, text(i)) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.without_toxic(documents, labels).collect()}
    assert kept == {i for i, _ in rows if i % 20}


def test_language_model_counts_exactly_and_beats_them(spark):
    draw = random.Random(5)
    sides = [[f"{side}{n}a{side}" for n in range(60)] for side in "lr"]
    texts = [(i, " ".join(draw.choices(sides[i % 2], k=80))) for i in range(200)] + [(200, None), (201, "unseen words")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.LanguageModel(documents.where("doc_id < 100"))
    found = {r["doc_id"]: r for r in model.score(documents, "doc_id").collect()}
    assert found[0]["train_tokens"] == 8_100 and len(found) == 202
    assert found[200]["n_tokens"] == found[200]["n_known"] == 1
    assert (found[201]["n_tokens"], found[201]["n_known"]) == (3, 1)
    assert found[200]["base_score"] == pytest.approx(np.log10(101 / (8_100 + 121 + 1)))
    later = [found[i] for i in range(100, 200)]
    assert sum(r["score"] for r in later) > sum(r["base_score"] for r in later) + 1_000


def test_empty_tables_give_empty_results(documents):
    none = documents.where("false")
    assert lines.drop_shared_lines(none).count() == 0
    assert jaccard.near_duplicates(none).count() == 0
    assert bpe.encode_documents(none).count() == 0
    assert language_model.LanguageModel(none).score(none, "doc_id").count() == 0
    questions = none.selectExpr("doc_id AS item_id", "text")
    assert templates.leaks(documents, questions).count() == 0
    assert toxicity.without_toxic(documents, none.selectExpr("doc_id", "1 AS toxic")).count() == documents.count()
