"""Language identification, page addresses and quoted replies on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rillet.llm import language, quoted_replies, url_filter
from rillet.llm.url_filter import RULES, Rule


def test_language_on_held_out_documents(spark, small_dir):
    rows = language.language_job(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = rows.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog and the bird", "en"), ("der hund und die katze und der vogel", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    known = language.learn(labelled)
    assert set(known) == {"en", "de"}
    c = language.Classifier(known)
    assert c.predict("The CAT and the dog and the bird!")[0] == "en" and c.predict("der hund und die katze und der vogel")[0] == "de"
    assert all(c.predict(t) == ("und", 0.0, True) for t in (None, "", " \n", "123 ###"))
    assert c.predict("日本")[0] in known and 0 <= c.predict("the dog " * 9000)[1] <= 1
    assert language.Classifier(language.learn(labelled.limit(0))).predict("abc")[0] == "und"


def test_copies_do_not_thin_out_what_is_learned(spark):
    rows = spark.range(100_000).select(F.concat(F.lit("word"), F.translate((F.col("id") % 10).cast("string"), "0123456789", "abcdefghij")).alias("text"), F.lit("en").alias("lang"))
    assert set(language.learn(rows)["en"].split()) == {b"word" + bytes([c]) for c in b"abcdefghij"}


def judged(spark, urls, rules=RULES):
    rows = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    return [r for r in url_filter.judged(rows, rules).orderBy("page_id").collect()]


def test_rules_and_parts_of_addresses(spark):
    urls = ["http://A.example.NET/en/x?y", "http://b.net/en/", "http://b.net", "https://www.example.com/de/1#top", "x://org/fr/", "x://xorg/fr/", None, "no address", "a://b?c://d/e", "http://É.org/FR/"]
    rows = judged(spark, urls)
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("b.net", "/en/", "net/"), ("b.net", "", None), ("www.example.com", "/de/1", "example.com/de/"), ("org", "/fr/", "org/fr/"),
        ("xorg", "/fr/", None), ("", "", None), ("", "", None), ("b", "", None), ("É.org", "/FR/", None)]
    assert all(r.verdict == ("block" if r.rule in ("net/", "example.com/de/") else "allow") for r in rows if r.rule)


def test_model_separates_addresses_like_the_labelled_ones(spark):
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/")]
    urls = [f"http://{'library' if k % 2 else 'casino'}{k}.{'good' if k % 2 else 'bad'}.org/{'books' if k % 2 else 'winbets'}/{k}" for k in range(200)]
    rows = judged(spark, [*urls, "http://library.other/books/1", "http://casino.other/winbets/2"], rules)
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"] and len(rows) == 202
    assert judged(spark, [], rules) == []


def test_model_tells_long_contexts_and_scripts_apart(spark, monkeypatch):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "b.org", "/")]
    for good, bad in ((("xmmy", "zmmw"), ("xmmw", "zmmy")), (("книга", "книги"), ("βιβλί", "βιβλα")), (("1881", "1991"), ("2772", "2662"))):
        urls = [f"http://{host}.org/{words[k % 2]}/{words[k // 2 % 2]}/" for k in range(100) for host, words in (("a", good), ("b", bad))]
        urls = [f"{u}{k}" for k, u in enumerate(urls)] + [f"http://c.net/{w}/{w}/" for w in (*good, *bad)]
        verdicts = [r.verdict for r in judged(spark, urls, rules)]
        assert verdicts[-4:] == ["allow", "allow", "block", "block"]
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_STRETCHES", 0)
    assert [r.verdict for r in judged(spark, urls, rules)] == verdicts


def test_replies_are_linked_and_lose_their_quotes(spark):
    # Made-up messages.
    rows = [(1, "Where shall we meet for lunch today?\nI am free."), (2, "Ann wrote:\n> Where shall we meet for lunch today?\n> I am free.\n\nAt noon."),
            (3, "> > Where shall we meet for lunch today?\n> > I am free.\n> At noon.\nFine."), (4, "> Where shall we meet for lunch today?\nNot today."), (5, None), (5, None),
            (6, "> nobody wrote this\nHm."), (None, "x"), (7, "")]
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in quoted_replies.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, rows[0][1]), 2: (1, 1, 1, "At noon."), 3: (1, 2, 2, "Fine."), 4: (1, 1, 1, "Not today."), 5: (5, 0, None, ""), 6: (6, 0, None, "Hm."), 7: (7, 0, None, "")}


def test_long_chains_and_cycles(spark):
    rows = [(k, f"> message number {k - 1} of a long made-up chain\nmessage number {k} of a long made-up chain") for k in range(1, 40)]
    got = quoted_replies.conversations(spark.createDataFrame([*rows, (0, rows[-1][1])], "message_id long, text string")).collect()
    assert all(r.parent_id is None or r.parent_id < r.message_id for r in got) and max(r.turn for r in got) >= 38
    assert quoted_replies.conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_copied_conversations_stay_apart(spark):
    # Made-up messages; every conversation has the same words.
    said = ["Shall we meet for lunch today?", "Yes, at noon in the small garden.", "Fine, I will bring the bread."]
    turns = ["\n".join([f"> > {said[k - 2]}"] * (k > 1) + [f"> {said[k - 1]}"] * (k > 0) + [said[k]]) for k in range(3)]
    rows = [(10 * c + k, turns[k]) for c in range(-20, 1500) for k in range(3)]
    got = quoted_replies.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.turn, r.parent_id) for r in got} == {(10 * c + k, 10 * c, k, 10 * c + k - 1 if k else None) for c in range(-20, 1500) for k in range(3)}


def test_quotes_of_a_common_phrase_find_its_latest_author(spark):
    rows = [(0, "the same made-up words"), *[(k, "> the same made-up words\nreply") for k in range(1, 3000)], (3000, "the same made-up words"), (3001, "> the same made-up words")]
    got = {r.message_id: r.parent_id for r in quoted_replies.linked(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {0: None, 3000: None, 3001: 3000} | dict.fromkeys(range(1, 3000), 0)


def test_parts_of_messages_find_their_author(spark):
    # Made-up messages with short lines.
    rows = [(1, "Hello all.\nThe garden is open.\nBring some bread.\nAnn"), (2, "> The garden is open.\n> Bring some bread.\nFine."), (3, "> Bring some bread.\nHow much?"),
            (4, "> The garden is open.\nGood.\n> Ann\nHello Ann."), (5, "> The  GARDEN is open.\n>\n> Bring some bread.\nYes.")]
    got = {r.message_id: r.parent_id for r in quoted_replies.linked(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 1, 5: 1}


def test_quoted_lines_equal_plain_search(spark):
    rng, rows, wrote, wanted = random.Random(6), [], {}, {}
    for k in range(400):
        own = [rng.choice("abcdefghijkl") + rng.choice(["", " x", " y z"]) for _ in range(rng.randint(1, 6))]
        quoted = []
        if k and rng.random() < 0.8:
            lines = wrote[rng.randrange(k)][0]
            start = rng.randrange(len(lines))
            quoted = lines[start:start + rng.randint(1, 6)] if rng.random() < 0.9 else ["nobody", "wrote this"]
        holds = lambda j: any(wrote[j][0][i:i + len(quoted)] == quoted for i in range(len(wrote[j][0])))
        equal = lambda j: " ".join(wrote[j][0]) == " ".join(quoted)
        tests = (lambda j: equal(j) and not wrote[j][1], equal, holds)
        wanted[k] = next((max(found) for test in tests if quoted and (found := [j for j in range(k) if test(j)])), None)
        wrote[k] = own, quoted
        rows.append((k, "\n".join([*(f"> {q}" for q in quoted), *own])))
    got = {r.message_id: r.parent_id for r in quoted_replies.linked(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == wanted


def test_long_and_odd_messages(spark):
    long = "\n".join(f"line {k}" for k in range(20_000))
    rows = [(1, long, "x"), (2, "> line 700\n> line 701\nseen", "x"), (3, None, None), (3, None, None), (3, "other", "x"), (4, ">" * 5000 + "deep\n" + "y" * 1_000_000, "x")]
    got = quoted_replies.linked(spark.createDataFrame(rows, "message_id long, text string, lines string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: 1, 3: None, 4: None} and len(got) == 5


def test_learns_every_language_from_whole_texts(spark):
    # 250 made-up languages with a syllable of their own; it first occurs late in each text.
    letters = "abcdefghijklmnop"
    own = [letters[k // 16] + letters[k % 16] for k in range(250)]
    say = lambda k, seed: "same start " * 100 + " ".join(own[k] + random.Random(seed).choice(["um", "is", "or", "et"]) + own[k] for _ in range(8))
    rows = [(say(k, n), f"l{k}") for k in range(250) for n in range(3)]
    known = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert len(known) == 250
    classifier = language.Classifier(known)
    assert sum(classifier.predict(say(k, 9))[0] == f"l{k}" for k in range(0, 250, 5)) >= 48
