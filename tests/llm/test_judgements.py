"""Quality, toxicity, URL and benchmark checks. All texts and addresses are made up."""

import random

import pytest

from litspark.llm.decontamination import contaminated
from litspark.llm.line_quality import score_quality
from litspark.llm.rule_anomalies import judge_rules
from litspark.llm.toxic_neighbours import score_toxicity
from litspark.llm.url_rules import judge

WORDS = "stone river under light seven paper garden window often quiet carry yellow market listen number".split()


def sentence(r, n=30):
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    r = random.Random(1)
    rows = []
    for i in range(400):
        bad, toxic = i % 5 == 0, i % 4 == 0
        words = sentence(r, 60).split()
        if toxic:
            words[r.randrange(60)] = r.choice(["dolt", "oaf"])
        text = "\n".join(" ".join(w + "###" * bad for w in words[j:j + 20]) for j in (0, 20, 40))
        rows.append((i, text, int(not bad), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "\n\n", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_follow_labels_that_were_not_learned(labelled, score, label):
    seen = labelled.where("doc_id % 3 > 0").select("doc_id", label)
    truth = {r.doc_id: r[label] for r in labelled.collect()}
    scores = {r.doc_id: r.score for r in score(labelled.select("doc_id", "text"), seen).collect()}
    assert scores.keys() == truth.keys() and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in truth if i % 3 == 0 and truth[i] is not None]
    assert sum((scores[i] >= 0.5) == truth[i] for i in held_out) >= 0.97 * len(held_out)


def test_rare_forms_of_a_toxic_stem_are_found(spark):
    r = random.Random(3)
    endings = [a + b for a in "aeiou" for b in "lmnrst"]
    rows = []
    for i in range(400):
        words = sentence(r, 60).split()
        if i % 10 == 0:  # every text has other forms of the invented insult
            for k in range(3):
                words[20 * k] = "dolt" + endings[(i // 10 * 3 + k) % 30] + r.choice("bdfgk")
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic")).where("doc_id >= 300").collect()
    assert {x.doc_id for x in found if x.score >= 0.5} == set(range(300, 400, 10))


def test_rules_and_forest_keep_ordinary_texts(labelled):
    rows = {r.doc_id: r for r in judge_rules(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")).collect()}
    truth = {r.doc_id: r.quality for r in labelled.where("quality is not null").collect()}
    assert sum(rows[i].kept == bool(q) for i, q in truth.items()) >= 0.97 * len(truth)
    assert rows[0].n_symbols == 180 and rows[1].n_words == 60
    assert all(rows[i].base_failed and not rows[i].kept for i in (1000, 1001, 1002))


def test_models_without_labels_have_a_result(labelled):
    none = labelled.limit(0)
    docs = labelled.select("doc_id", "text")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.0}
    assert judge_rules(docs, none).where("not kept and not base_failed").count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow")], "host string, path string, verdict string")
    urls = {"http://A.org/x/y?q": ("a.org", "/x/y", "a.org/x/y", "allow"), "https://b.a.org/xz#f": ("b.a.org", "/xz", "a.org/x", "block"),
            "http://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "none"), None: ("", "", None, "none"), "a.org/x": ("", "", None, "none")}
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    found = judge(pages, rules, default="none").collect()
    assert len(found) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_changed_numbers_and_names_are_still_the_same_question(spark):
    question = "A baker named {0} sells {1} loaves each morning and then {0} gives {1} of the remaining rolls to the school near the old bridge"
    r = random.Random(2)
    docs = [(1, sentence(r) + " " + question.format("Anna", 12) + " " + sentence(r)), (2, sentence(r) + " " + question.format("Omar", 75)),
            (3, question.replace("{0}", "Omar", 1).replace("{0}", "Lena").format("", 75)), (4, sentence(r, 200)), (5, None), (6, "")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(9, question.format("Anna", 12)), (10, None)], "item_id long, text string"))
    # The third text gives two people the place of one, so it asks something else.
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9)}


def test_edited_copies_and_numbers_in_two_roles_are_found(spark):
    story = "The baker sells fresh rolls near the old bridge every single morning. The school buys most of them before noon and The rest goes to Anna"
    sums = "In a quiet garden Tom picks 5 apples from the old tree and 5 pears from the young one before he walks home"
    edited = story.replace("The school", "This school")
    twice = edited.replace("The rest", "What rest")
    docs = [(1, edited), (2, twice), (3, sums.replace("5 apples", "3 apples").replace("5 pears", "7 pears")), (4, sentence(random.Random(4), 80))]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(8, story), (9, sums)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 8), (2, 8), (3, 9)}


def test_short_items_and_items_full_of_numbers_are_found_word_for_word(spark):
    r = random.Random(6)
    train = "A train travels 60 km in 2 hours and 90 km in 3 hours"
    items = [(1, "Who painted the old bridge?"), (2, train), (3, "Why not"), (4, ""), (5, "?!"), (6, None)]
    docs = [(1, f"{sentence(r)} who said: Who painted the old bridge? {sentence(r)}"), (2, f"{sentence(r)} {train}. {sentence(r)}"),
            (3, f"{sentence(r)} Why not {sentence(r)}"), (4, "Why not?"), (5, "Who painted the old bridges"), (6, train.replace("90", "80")), (7, ""), (8, None)]
    found = contaminated(spark.createDataFrame(docs * 2, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (4, 3)]
