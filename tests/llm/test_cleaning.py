"""Quality rules, shared lines, benchmark leaks and toxicity."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from llm.corpus_rows import ODD, WORD, corpus, table
from tripcraft.llm import benchmark_leaks, quality, shared_lines, toxicity


def test_measures_match_plain_counts(spark):
    rows = [*corpus(5), (1000, "one two three one two three\none two three one two three\n# $ |")]
    expected = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, x in enumerate(zip(words, words[1:], words[2:])) if windows[x] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected[doc_id, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)] += 1
    assert Counter(tuple(row)[:6] for row in quality.measure_documents(table(spark, rows)).collect()) == expected


def test_line_rules():
    assert quality.line_fault("Licensed under the Apache License, Version 2.0.") == "boilerplate"
    assert quality.line_fault("Home | News | Sport | Weather | Contact") == "navigation"
    assert quality.line_fault("buy### now*** cheap%%%") == "punctuation"
    assert quality.line_fault("She said: wait! Then the 3 of them left for Rome, 20% richer.") is None
    assert quality.line_fault("  ") is None
    assert quality.line_fault("Read our privacy policy") == "boilerplate"
    assert quality.line_fault("The new law asks every shop to print its privacy policy where customers can read it.") is None


def test_documents_keep_their_prose(spark):
    prose = "\n".join(" ".join(f"word{i}{x}" for x in "abcdefg") + "." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact"
    docs = table(spark, [(1, f"{menu}\n{prose}"), (2, f"{prose}\n" + f"{menu}\n" * 40), (3, "the same words " * 60), *ODD])
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns
    assert [(row.doc_id, row.text) for row in kept.collect()] == [(1, prose)]


def test_lines_on_many_sites_go_but_for_one(spark):
    rows = [(i, f"site{i % 7}", f"text {i}\n shared by all \nshared by few {i % 2}" if i % 7 < 4 else f"only {i}\nshared by all") for i in range(28)]
    rows += [(None, "site1", "shared by all\nno id"), (50, None, "shared by all"), (51, "site1", None), (52, "site1", ""), (0, "site0", "shared by all\nsame id")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, source string, text string, keys int")
    found = shared_lines.remove_shared_lines(docs, least_sites=7)
    assert found.columns == docs.columns
    expected = Counter((i, s, x and "\n".join(line for line in x.split("\n") if line.strip() != "shared by all" or i == 0), 1) for i, s, x in rows)
    assert Counter(map(tuple, found.collect())) == expected


def test_leaks_with_edits_are_found(spark):
    pick = random.Random(2)
    letters = "abcdefghijklmnop    "
    text = lambda n: "".join(pick.choices(letters, k=n)).strip() + "."
    items = [(i, text(n)) for i, n in enumerate((60, 90, 200, 400, 1000))] + [(90, None), (91, ""), (92, "tiny")]
    docs, expected = [], set()
    for number in range(40):
        item, passage = items[number % 5]
        passage = list(benchmark_leaks.normalized(passage).decode())
        edits = int(len(passage) * 0.08) if number % 2 else 0
        for at in pick.sample(range(0, len(passage), 3), edits):
            inner = " " not in passage[max(0, at - 1) : at + 2]  # without it, two spaces would meet and count as one
            passage[at] = pick.choice(["Z", passage[at] + "q", *([""] if inner else [])])
        docs.append((number, f"{text(300)}\n{''.join(passage).upper()} {text(200)}"))
        expected.add((number, item))
    docs += [(100 + i, text(2000)) for i in range(10)]
    found = benchmark_leaks.find_leaks(table(spark, [*docs, *ODD]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected
    clean = benchmark_leaks.without_leaks(table(spark, [*docs, *ODD]), spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(row.doc_id for row in clean.collect()) == Counter([*range(100, 110), *(i for i, _ in ODD)])
    assert benchmark_leaks.find_leaks(table(spark, docs), spark.createDataFrame([], "item_id long, text string")).count() == 0


def _least_edits(item: bytes, text: bytes) -> int:
    """Edits between the item and the part of the text closest to it."""
    places = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, np.int64)
    for byte in item:
        step = np.concatenate([[len(item)], cost[:-1] + (np.frombuffer(text, np.uint8) != byte)])
        cost = np.minimum.accumulate(np.minimum(step, cost + 1) - places) + places
    return int(cost.min())


def test_items_of_any_length_match_brute_force():
    """Made-up items of 1 to 100 bytes; texts hold them with as many edits as they may have, or one more."""
    pick = random.Random(5)
    text = lambda n: "".join(pick.choices("abcdefgh", k=n))
    items = [(n, text(n)) for n in range(1, 101)]
    documents = []
    for n, item in items * 2:
        letters = list(item)
        for at in pick.sample(range(n), min(n, int(0.08 * n) + pick.randint(0, 1))):
            letters[at] = pick.choice(["", "z", letters[at] + "y"])
        documents.append((text(pick.randint(0, 30)) + "".join(letters) + text(pick.randint(0, 30))).encode())
    expected = {(d, n, edits) for d, x in enumerate(documents) for n, item in items if (edits := _least_edits(item.encode(), x)) <= int(0.08 * n)}
    found = benchmark_leaks.Items(items).leaks(documents)
    assert len(found) == len(set(found)) and set(found) == expected


def test_a_sentence_common_to_all_items(monkeypatch):
    """Few pairs at a time give the same result, also for one document and one item that repeat a piece."""
    pick = random.Random(6)
    text = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    common = text(60)
    items = [(i, text(60) + common + text(60)) for i in range(30)] + [(99, "na" * 100)]
    documents = [benchmark_leaks.normalized(x) for x in (common, items[3][1], text(300) + items[7][1][:-5] + common * 3, "na" * 300, "", items[29][1])]
    expected = sorted(benchmark_leaks.Items(items).leaks(documents))
    assert {(d, i) for d, i, _ in expected} == {(1, 3), (2, 7), (3, 99), (5, 29)}
    monkeypatch.setattr(benchmark_leaks, "PAIRS", 100)
    assert sorted(benchmark_leaks.Items(items).leaks(documents)) == expected


def test_short_documents_beside_a_long_item():
    """Each of many short documents is found, whatever the length of other items; halves in two documents are none."""
    pick = random.Random(3)
    text = lambda n: "".join(pick.choices("abcdefghijklmnop", k=n))
    short = text(120)
    copies = [short.encode()] * 50 + [short[1:].encode(), b"", short[:60].encode(), short[60:].encode()]
    for other in (200, 2_500, 20_000):
        found = benchmark_leaks.Items([(1, short), (2, text(other))]).leaks(copies)
        assert sorted(found) == [*((i, 1, 0) for i in range(50)), (50, 1, 1)]
    many_edits = benchmark_leaks.Items([(1, short)], edit_share=0.4).leaks(copies[:51])
    assert sorted(many_edits) == [*((i, 1, 0) for i in range(50)), (50, 1, 1)]


def test_toxicity_of_held_out_documents(spark):
    """Made-up documents: insults, partly disguised, mark the toxic ones."""
    pick = random.Random(3)
    words = "the a garden river walks under green little stones while people talk about weather and music".split()
    insults, hidden = ["idiot", "moron", "stupid"], ["1d10t", "m0r0n", "s t u p i d", "idiooot", "$tupid"]
    docs, labels = [], []
    for i in range(800):
        toxic = i % 3 == 0
        text = pick.choices(words, k=40)
        if toxic:
            text.insert(pick.randrange(40), pick.choice(insults if i % 2 else hidden))
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    found = toxicity.toxicity(table(spark, [*docs, *ODD]), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert Counter(row.doc_id for row in found) == Counter(i for i, _ in [*docs, *ODD])
    held_out = [row for row in found if row.held_out and row.doc_id is not None and row.doc_id < 800]
    assert len(held_out) > 100
    assert np.mean([row.predicted == (row.doc_id % 3 == 0) for row in held_out]) > 0.97
    assert all(0 <= row.score <= 1 for row in found)


def toxic_texts(spark, texts):
    """The texts that count as toxic after learning from made-up documents in which plain insults mark the toxic ones."""
    pick = random.Random(4)
    words = "the a i you such are garden river walks under green little stones while people talk about weather and music or on more".split()
    rows = [(i, " ".join([*pick.choices(words, k=30), *([pick.choice(("idiot", "moron", "stupid"))] if i % 3 == 0 else [])])) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.toxicity(table(spark, [*rows, *enumerate(texts, 1000)]), labels).where("doc_id >= 1000 and predicted = 1").collect()
    return {texts[row.doc_id - 1000] for row in found}


def test_spaced_out_insults_beside_other_words(spark):
    """Made-up disguises: letters with gaps between, right behind or before other words."""
    toxic = ["such a m o r o n", "y o u i d i o t", "i s t u p i d", "m  o  r  o  n", "a\ni\nd\ni\no\nt", "y o u  a r e  a  m o r o n !", "a.m.o.r.o.n", "stupid-music!", "you a m o r o n!", "$ t u p i d", '"i d i o t"']
    clean = ["m o r e m u s i c", "a g r e e n r i v e r", "a i a i a", "m u s i c o r"]
    assert toxic_texts(spark, [*toxic, *clean]) == set(toxic)


def test_insults_with_one_letter_more(spark):
    """Made-up disguises: a letter of the insult stands twice."""
    toxic = ["a stuupid river", "such a morroon", "Idiiot", "MORRON", "sTtupid"]
    assert toxic_texts(spark, [*toxic, "green trees", "a little walk"]) == set(toxic)


def test_copies_of_a_text_leave_room_for_others(spark):
    """Made-up documents: a third are copies of the text with the lowest hash, a third hold an insult."""
    copied = table(spark, [(i, f"green river {i}") for i in range(3000)]).orderBy(F.xxhash64("text")).first().text
    rows = [(i, (copied, f"you moron {i}", f"little stones {i}")[i % 3], int(i % 3 == 1)) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.count_letters(labelled)))
    names = toxicity.propose_features(labelled, restorer)
    found = toxicity.find_features(labelled, restorer, names)
    assert toxicity.fit(found.join(labelled.select("doc_id", "toxic"), "doc_id"), names).get("moron>", 0) > 0


def test_every_labelled_document_is_learned_from(spark):
    """Made-up documents: five of 45,000 labelled ones hold the only insult."""
    ids = spark.range(60_000).where(~toxicity.held_out("id")).orderBy(F.xxhash64("id").desc()).limit(5)
    insults = {row.id for row in ids.collect()}
    docs = table(spark, [(i, f"you moron {i % 50}" if i in insults else f"you green river {i % 50}") for i in range(60_000)])
    labels = spark.createDataFrame([(i, int(i in insults)) for i in range(60_000)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs, labels).orderBy(F.desc("score")).limit(6).collect()
    assert {row.doc_id for row in found[:5]} == insults
    assert found[4].score > 10 * found[5].score
