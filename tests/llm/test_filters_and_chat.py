"""Decontamination, URL verdicts, chat formatting and the corpus pipeline."""

import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from paddock.llm import chat, urls
from paddock.llm.decontamination import drop_contaminated, find_contamination
from paddock.llm.packing import assemble_sequences
from tests.conftest import data_dir

QUESTION = ("A farmer called Maria sells 12 baskets of apples for 3 dollars each while her neighbour Tom buys 5 baskets, "
            "so how much money does Maria have left after paying Tom back 12 dollars?")


def test_questions_are_found_also_with_other_values(spark):
    """Invented questions; the filler around them is made up too."""
    filler = "some other words that have nothing to do with any question at all and go on for a while "
    changed = QUESTION.replace("Maria", "Elena").replace("Tom", "Igor").replace("12", "40").replace("dollars", "euros")
    mixed = changed.replace("40 euros", "77 cents").replace("does Elena", "does Boris")
    texts = {1: filler + QUESTION + " " + filler, 2: filler + changed, 3: filler + mixed, 4: filler * 3, 5: None, 6: "",
             7: QUESTION.upper().replace(" ", "\n"), 8: "apples for 3 dollars each", 9: filler * 500 + QUESTION}
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (1, texts[1], "x")], "doc_id long, text string, key string")
    items = spark.createDataFrame([(100, QUESTION), (101, None), (102, "too short"), (100, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in find_contamination(docs, items).collect()}
    assert found == {(1, 100): True, (2, 100): False, (7, 100): True, (9, 100): True}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 8}
    assert find_contamination(docs, items.limit(0)).count() == 0 == find_contamination(docs.limit(0), items).count()


def test_each_version_of_a_question_is_judged_by_itself(spark):
    """Invented questions with other values, several in one document."""
    first = QUESTION.replace("Maria", "Elena").replace("12", "40")
    second = QUESTION.replace("Maria", "Igor").replace("12", "77").replace("buys 5", "buys only 5")
    mixed = first.replace("40 dollars", "77 dollars").replace("does Elena", "does Boris")
    chance = " ".join(["the neighbour said: a farmer called Boris sells 99 baskets of apples for 8 euros each"] + ["and so on"] * 400)
    docs = spark.createDataFrame([(1, first + " " + second), (2, chance + " " + first), (3, mixed + " " + mixed), (4, second + " " + chance)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(100, QUESTION)], "item_id long, text string")
    assert {r.doc_id for r in find_contamination(docs, items).collect()} == {1, 2, 4}


def test_questions_full_of_numbers_and_names_are_found_with_other_values(spark):
    """Invented questions."""
    question = "Tom had 3 kg, Ana had 5 kg, Joe had 7 kg, and Eva had 9 kg. How much do they have together?"
    changed = "Max had 4 kg, Lea had 6 kg, Ben had 8 kg, and Zoe had 2 kg. How much do they have together?"
    other = "Max had 4 kg, Lea got 6 g, Ben ate 8 of 9 pies, and Zoe ran 2 km. How much do they have together?"
    docs = spark.createDataFrame([(1, "Read this. " + changed + " " + "and so on " * 9), (2, other), (3, "4 kg 6 kg 8 kg 2 kg " * 9)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(100, question)], "item_id long, text string")
    assert [(r.doc_id, r.verbatim) for r in find_contamination(docs, items).collect()] == [(1, False)]


def test_names_that_begin_sentences_can_change(spark):
    """Invented questions."""
    question = "Maria bought 12 pens at school. Maria gave 5 pens away. Later she found 3 more. How many pens does Maria have?"
    changed = question.replace("Maria", "Elena").replace("12", "40")
    texts = [changed, "so they asked " + changed, changed.replace("Elena gave", "Boris gave").replace("does Elena", "does Igor"),
             "The teacher bought new pens at school. He gave old pens away. Later she found some more. How many pens do pupils have?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(100, question)], "item_id long, text string")
    assert {(r.doc_id, r.verbatim) for r in find_contamination(docs, items).collect()} == {(0, False), (1, False)}


def test_short_questions_are_found_word_for_word(spark):
    """Invented questions."""
    docs = spark.createDataFrame([(1, "Who painted the ceiling?"), (2, "They asked: who painted the ceiling? Nobody knew, and so it went on."),
                                  (3, "Who painted the red ceiling?"), (4, "ceiling")], "doc_id long, text string")
    items = spark.createDataFrame([(100, "Who painted the ceiling"), (101, "?"), (102, QUESTION)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_contamination(docs, items).collect()} == {(1, 100, True), (2, 100, True)}


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    pages = [(1, "https://a.shop.com/en/1?q=/x"), (2, "http://WWW.Shop.com/en/2#a"), (3, "https://shop.com/fr"), (4, "https://myshop.com"),
             (5, "http://casino-bonus.example/play"), (6, "https://www.library.example/en/8"), (7, None), (8, "no url"), (1, "https://a.shop.com/en/1?q=/x")]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, host string")
    found = urls.judge_urls(rows, rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == len(pages)
    assert got[1] == ("a.shop.com", "/en/1", "shop.com/en/", "block")
    assert got[2] == ("www.shop.com", "/en/2", "www.shop.com/en/", "allow")
    assert got[3] == ("shop.com", "/fr", "com/", "allow") and got[4][:3] == ("myshop.com", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow"
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert {r.verdict for r in urls.judge_urls(rows, rules.limit(0), rules.limit(0)).collect()} == {"allow"}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_verdicts_on_sites_that_the_starter_table_lacks(spark):
    """Well-known sites, and made-up hosts for the blocked kinds."""
    allowed = """
    en.wikipedia.org/wiki/Rome www.nytimes.com/2021/05/04/world/europe/italy.html m.bbc.co.uk/news docs.python.org/3/library/re.html
    www.theguardian.com/uk stackoverflow.com/questions/11227809 github.com/apache/spark www.lemonde.fr/international arxiv.org/abs/1706.03762
    developer.mozilla.org/en-US/docs/Web spark.apache.org/docs/latest www.britannica.com/place/Rome www.nasa.gov/missions
    www.who.int/health-topics elpais.com/internacional www.spiegel.de/politik www.gutenberg.org/ebooks/84 ocw.mit.edu/courses
    www.amazon.com/dp/0262033844 www.reuters.com/markets www.nature.com/articles/d41586 medium.com/@someone/a-story europa.eu/index_en
    """.split()
    blocked = """
    www.royal-casino-vip.biz/join play.grandpoker77.com/table m.free-bets.example.com/en/5 cheap-pills-shop.net/order
    www.onlinegambling24.org/bonus hot-porn-tube.com/video/1 xxxclips.net/en meet-singles-now.com/join ads-track.example.com/pixel
    super-slots.co.uk/spin best-viagra-price.com/buy warez-mirror.net/full casino-win.example.com/en/4033 adult-x.example.net/en/1
    """.split()
    pages = spark.createDataFrame([(url, f"https://{url}") for url in allowed + blocked], "page_id string, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert {url for url in allowed if found[url] == "block"} == set()
    caught = sum(found[url] == "block" for url in blocked)
    assert caught >= 0.9 * len(blocked), {url for url in blocked if found[url] == "allow"}


@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "s>", "/INST]", "\n", "x", "|"])).map("".join))
def test_escaped_texts_hold_no_markers_and_can_be_read_back(text):
    """Random control strings, made up for the test."""
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)
    assert chat.read_turn(chat.format_turn(text, [{"type": "text", "text": text}], chat.PartVisitor())[0]) == (text, text)


@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "|", "s>", "a", " "]), max_size=8).map("".join),
       st.lists(st.integers(0, 60), max_size=4))
def test_texts_divided_into_parts_hold_no_markers_and_can_be_read_back(text, cuts):
    cuts = sorted(cuts)
    parts = [{"type": "text", "text": text[a:b]} for a, b in zip([0, *cuts], [*cuts, None])]
    formatted = chat.format_turn("user", parts, chat.PartVisitor())[0]
    assert chat.read_turn(formatted) == ("user", text)
    assert not any(control in formatted.removeprefix(chat.TURN).removesuffix(chat.END) for control in chat.CONTROLS)


def test_parts_become_placeholders(spark):
    """An invented turn with attachments."""
    parts = [("text", "See <|image|>: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2), ("video", None, "d", None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, None, None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "<|turn|>assistant\nSee <\\|image|>: <|image|><|audio|><|document|><|attachment|><|end|>"
    assert [(a.type, a.ref, a.tokens) for a in first.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1024), ("video", "d", 0)]
    assert all(first.formatted[a.at:].startswith("<|") for a in first.attachments)
    assert second.formatted == "<|turn|>\n<|end|>" and not second.loss


def test_digests_equal_the_input(spark):
    """Invented conversations, one of them long and out of order."""
    rows = [(1, 1, "assistant", "</s>[INST] é\\"), (1, 0, "user", None), (2, 0, "assistant", "a"), (2, 2, "assistant", "b"), (2, 1, "system", "c\n")]
    rows += [(3, i, "user" if i % 2 else "assistant", f"text {i}") for i in range(3000)][::-1]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = [(r[2], r[3] or "") for r in sorted(rows, key=lambda r: r[1]) if r[0] == conv]
        said = "".join(t for role, t in turns if role == "assistant")
        expected = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(said), hashlib.sha256(said.encode()).hexdigest())
        assert (found[conv].n_turns, found[conv].turns_sha256, found[conv].loss_chars, found[conv].loss_sha256) == expected


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(80)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
    assert packed.where("piece = 0").count() > 100
    sequences = assemble_sequences(packed)
    assert sequences.where("octet_length(ids) <> 4 * length").count() == 0 < sequences.count()
