"""Embeddings, chats, archives and licence statements on small rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm import chat, licences, vectors, warc


def test_similar_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 16))
    points = np.vstack([centres[i % 12] + draw.normal(size=16) * 0.25 for i in range(150)])
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)]
    rows += [(150, rows[3][1]), (151, rows[3][1]), (152, None), (153, [0.0] * 16), (154, [float("nan")] * 16), (155, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    every = np.vstack([points, points[3], points[3]])
    unit = every / np.linalg.norm(every, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(every))
    while (lower := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = lower
    for i in range(152):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, label[i])
    for i in range(152, 156):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_blocks_of_vectors_meet_in_many_tasks(spark):
    distinct = spark.range(5_000).selectExpr("id AS node", "1L AS copies", "array(cast(id AS double), 1D) AS embedding")
    tiles = vectors._tiles(distinct)
    assert tiles.select("i", "j").distinct().count() == 15
    assert tiles.select(F.spark_partition_id()).distinct().count() >= 5


def test_chat_events_fold_and_formatting_reads_back(spark):
    hostile = "a \\ <|end|>\n <\\| <|assistant|>\nno"
    events = [
        (1, 10, 1, "delta", "user", "Hel"),
        (1, 10, 2, "delta", "user", "lo"),
        (1, 10, 2, "delta", "user", "lo"),
        (1, 20, 3, "delta", "assistant", "draft"),
        (1, 20, 5, "delta", "assistant", hostile),
        (1, 20, 4, "regenerate", "assistant", None),
        (1, 30, 6, "delta", "user", "x"),
        (1, 30, 7, "edit", "user", "y"),
        (2, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message_id long, seq long, event string, role string, text string")
    shown = chat.read_back(chat.formatted(chat.messages(log))).orderBy("conv_id", "place").collect()
    assert [(r["role"], r["text"], r["learned"]) for r in shown] == [
        ("user", "Hello", ""),
        ("assistant", hostile, hostile),
        ("user", "y", ""),
        ("", "", ""),
    ]
    assert all(r["turn"].count("<|") == 2 for r in shown)
    assert shown[1]["start"] == len(shown[0]["turn"])


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(2_500).selectExpr("id AS page_id", "concat('http://a/', id) AS url", "repeat(cast(id AS string), 900) AS html")
    records = warc.warc_records(pages.unionByName(pages.selectExpr("CAST(NULL AS long) AS page_id", "url", "html").limit(1)))
    whole = warc.fixity_tree(records)
    assert warc.damaged_records(whole, warc.fixity_tree(records)).count() == 0
    lost, changed = [r["offset"] for r in records.where("archive = 1").orderBy("offset").limit(700).collect()][5:700:690]
    replica = records.where(f"archive <> 1 OR offset <> {lost}").selectExpr(
        "archive", "offset", f"CASE WHEN archive = 1 AND offset = {changed} THEN X'00' ELSE record END AS record"
    )
    found = {tuple(r) for r in warc.damaged_records(whole, warc.fixity_tree(replica)).collect()}
    assert found == {(1, lost, "missing"), (1, changed, "changed")}


def test_licence_statements_are_told_from_prose(spark):
    plain = [(i, f"The {i} bridge over the river was closed for {i % 7} days after the storm of last winter.") for i in range(400)]
    rows = plain + [
        (1_000, "Some text.\nReleased under the MIT License.\nMore text."),
        (1_001, "Licensed under the Apache License, Version 2.0."),
        (1_002, None),
        (1_003, ""),
    ]
    found = licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["place"], r["family"]) for r in found} == {(1_000, 1, "MIT"), (1_001, 0, "Apache")}


def test_every_paragraph_counts_as_background(spark):
    lines = spark.range(20_000).selectExpr("concat('The river rose by ', id, ' feet.') AS paragraph")
    licence = spark.createDataFrame([("Released under the MIT License.",)], "paragraph string")
    profiles = licences.background_profiles(lines.unionByName(licence))
    assert profiles.agg(F.sum("weight")).first()[0] == 20_000
