"""Operators for training data against brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from hoopframe.llm import (
    bpe,
    chat,
    decontaminate,
    html_text,
    language,
    pii,
    quality_model,
    quality_rules,
    queries,
    simhash,
    substring_dedup,
)
from tests.conftest import data_dir

# Texts invented for these tests: nulls, empty and blank texts, repeated rows, a
# long text, unusual white space.
WORDS = "the of and river stone house green walks over quiet moon light Ünder день".split()


def invented_texts(n: int = 120, seed: int = 5) -> list[str | None]:
    r = random.Random(seed)
    passage = " ".join(r.choices(WORDS, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "x" * 30_000,
                               " ".join(r.choices(WORDS, k=6000))]
    while len(texts) < n:
        text = r.choice([" ", "  ", "\n", " "]).join(r.choices(WORDS, k=r.randint(1, 90)))
        if r.random() < 0.4:
            text = f"{text} {passage}\n{' '.join(r.choices(WORDS, k=9))}"
        texts.append(r.choice(texts[3:]) if r.random() < 0.2 else text)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string").repartition(5)


@pytest.fixture(scope="module")
def ranks():
    return queries.rank_file()


def test_bpe_equals_the_library_and_round_trips(spark, docs, ranks):
    with open(ranks, "rb") as file:
        encoding = bpe.build_encoding(file.read())
    encoder = bpe.ByteBpe(spark, ranks)
    rows = bpe.encode_documents(docs, ranks).withColumn("bytes", encoder.decode("token_ids")).collect()
    assert len(rows) == docs.count() and rows[0]["n_words"] == "kept"
    for row in rows:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
        assert row.n_tokens == len(row.token_ids)


def test_digests_are_those_of_ids_and_bytes(docs, ranks):
    with open(ranks, "rb") as file:
        encoding = bpe.build_encoding(file.read())
    digests = bpe.ByteBpe(docs.sparkSession, ranks).digests(F.col("text"))
    for row in docs.select("text", digests.alias("d")).collect():
        ids = encoding.encode_ordinary(row.text or "")
        assert row.d.n_tokens == len(ids)
        assert row.d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


@pytest.mark.parametrize("text", ["a" * 20_000, " " * 15_000 + "b", "ab1'll" * 3000, "\n\n \t" * 4000,
                                  "é漢" * 5000, "word " * 5000, "<|endoftext|>"])
def test_long_runs_encode_like_whole_texts(ranks, text):
    with open(ranks, "rb") as file:
        encoding = bpe.build_encoding(file.read())
    assert bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_quality_measures_equal_brute_force(docs):
    for row in quality_rules.apply_rules(docs).collect():
        text = row.text or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                   for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row.n_words == len(words)
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_clean_texts_without_spaces_are_kept(spark):
    # Sentences written for this test.
    texts = {
        "zh": "昨天晚上我们沿着河边散步了很久,谈论夏天过得多么快。\n后来我们回到家里,在旧阳台上喝茶。",
        "ja": "昨日の夜、私たちは川沿いを長い間歩き、夏がどれほど早く過ぎたかを話しました。\nそれから家に帰ってお茶を飲みました。",
        "th": "เมื่อคืนเราเดินเล่นริมแม่น้ำเป็นเวลานานและคุยกันว่าฤดูร้อนผ่านไปเร็วแค่ไหน\nแล้วเราก็กลับบ้านไปดื่มชา",
        "short": "昨天晚上下雨", "long run": "x" * 400,
    }
    docs = spark.createDataFrame(list(texts.items()), "lang string, text string")
    judged = quality_rules.apply_rules(docs, base=quality_rules.ANY_SCRIPT_BASE_RULES)
    assert {r.lang for r in judged.where("kept").collect()} == {"zh", "ja", "th"}
    many = " ".join(f"第{i}段" + texts["zh"].replace("\n", "") for i in range(20))
    assert quality_rules.apply_rules(spark.createDataFrame([(many,)], "text string")).first().kept


def test_clean_texts_of_any_language_are_kept(spark):
    # Texts written for this test; the last one is made up of words without grammar.
    texts = {
        "ru": "Вчера вечером мы долго гуляли по берегу реки и говорили о том, как быстро прошло это "
              "лето, а потом вернулись домой и пили чай с вареньем на старой веранде.",
        "el": "Χθες το βράδυ περπατήσαμε για πολλή ώρα δίπλα στο ποτάμι και μιλήσαμε για το καλοκαίρι "
              "που πέρασε τόσο γρήγορα, και μετά γυρίσαμε στο σπίτι για να πιούμε τσάι.",
        "pl": "Wczoraj wieczorem długo spacerowaliśmy brzegiem rzeki i rozmawialiśmy o tym, jak szybko "
              "minęło lato, a potem wróciliśmy do domu na herbatę z sokiem malinowym.",
        "none": "cheap watches buy shoes online discount bags sale jeans outlet store phones deals "
                "coupon code laptops tablets cameras lenses tripods printers ink paper",
    }
    docs = spark.createDataFrame(list(texts.items()), "lang string, text string")
    kept = {r.lang for r in quality_rules.apply_rules(docs).where("kept").collect()}
    assert kept == {"ru", "el", "pl"}


def test_crowded_number_formats_still_get_distinct_surrogates(spark):
    # Numbers made up for this test: most of what the format allows is taken.
    entities = spark.range(9000).select(F.lit("phone").alias("kind"),
                                        F.format_string("+1%04d", "id").alias("identity"))
    rows = pii.assign_surrogates(entities, key="test").collect()
    given, real = {r.surrogate for r in rows}, {r.identity for r in rows}
    assert len(rows) == len(given) == 9000 and not given & real
    docs = spark.createDataFrame([("Call +1 23-45 now",)], "text string").unionByName(
        entities.select(F.col("identity").alias("text")))
    texts = [r.text for r in pii.replace_entities(docs, key="test").collect()]
    assert len(set(texts)) == 9001 and all("+1" in text for text in texts)


def test_names_keep_their_script(spark):
    # Names made up for this test.
    docs = spark.createDataFrame([("Mr Νίκος Παπαδόπουλος",), ("Mr Пётр Иванов",)], "text string")
    texts = [r.text.removeprefix("Mr ") for r in pii.replace_entities(docs, key="test").collect()]
    greek, cyrillic = sorted(texts)  # Greek letters come first
    assert regex.fullmatch(r"[\p{Greek} ]+", greek) and "Παπα" not in greek
    assert regex.fullmatch(r"[\p{Cyrillic} ]+", cyrillic) and "Иванов" not in cyrillic


def test_fingerprints_within_two_bits_are_grouped(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in rows:
        for b in rows:
            if a < b and ((rows[a].fingerprint ^ rows[b].fingerprint) & (2 ** 64 - 1)).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert {i: r.component_id for i, r in rows.items()} == {i: root(i) for i in rows}


def test_gray_index_finds_what_all_pairs_find():
    r = np.random.default_rng(2)
    values = np.unique(r.integers(0, 4096, 700).astype(np.uint64))
    a, b = simhash.group_links(values, np.zeros(len(values), np.int64), 2)
    assert (np.bitwise_count(a ^ b) >= 1).all()
    assert len(a) == len(values) - 1  # so dense that all lie in one cluster


def test_repeated_windows_are_cut_exactly(docs):
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(rows) == docs.count()
    first: dict[tuple, int] = {}
    for doc_id in sorted(rows):
        words = (rows[doc_id].text or "").encode().split()
        covered = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc_id) < doc_id:
                covered.update(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        assert (rows[doc_id].kept_text, rows[doc_id].n_removed) == (kept, len(covered))


def test_wand_returns_all_items_above_the_threshold(monkeypatch):
    monkeypatch.setattr(decontaminate, "POSTINGS_PER_BLOCK", 4)
    r = random.Random(3)
    items = [(i, " ".join(r.choices(WORDS, k=r.randint(8, 30))), None) for i in range(300)]
    index = decontaminate.ItemIndex(items, 8)
    for _ in range(60):
        terms = set(r.sample(range(len(index.terms)), r.randint(1, 80)))
        scores = Counter()
        for t in terms:
            scores.update(dict(zip(index.postings[t].items, index.postings[t].weights)))
        assert {i for i, _ in index.search(terms, 0.2)} == {i for i, s in scores.items() if s >= 0.2}


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    r = random.Random(9)
    made_up = ["".join(r.choices("abcdefghij", k=6)) for _ in range(3000)]
    items = [" ".join(r.sample(made_up, 20)) + ". " + " ".join(r.sample(made_up, 6)) for _ in range(30)]
    clean = [" ".join(r.choices(made_up, k=400)) for _ in range(40)]
    leaked = [f"{clean[i]} {items[i].upper()}! {clean[i + 1]}" for i in range(20)]
    docs = spark.createDataFrame([*enumerate(clean + leaked), (98, None), (99, "")], "doc_id int, text string")
    table = decontaminate.question_and_answer(
        spark.createDataFrame([*enumerate(items), (77, None)], "item_id int, text string"))
    found = {(x.doc_id, x.item_id) for x in decontaminate.find_leaks(docs, table, block_chars=1500).collect()}
    assert found == {(40 + i, i) for i in range(20)}
    assert decontaminate.find_leaks(docs, table.limit(0)).count() == 0


def test_copies_with_one_changed_word_are_found(spark):
    r = random.Random(12)
    made_up = ["".join(r.choices("abcdefghij", k=6)) for _ in range(3000)]
    items, docs = [], []
    for i, (asked, answered) in enumerate([(32, 8), (20, 5), (12, 3), (14, 2), (28, 12)] * 4):
        words = r.sample(made_up, asked + answered)
        items.append((i, " ".join(words[:asked]), " ".join(words[asked:])))
        words[asked + answered // 2 if i < 10 else r.randrange(asked)] = "changed"
        docs.append((i, " ".join(r.choices(made_up, k=90) + words + r.choices(made_up, k=90))))
        docs.append((100 + i, items[-1][1] + " " + " ".join(r.choices(made_up, k=90))))
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id int, question string, answer string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(i, i) for i in range(20)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Questions and texts made up for this test.
    items = [(1, "Capital of France?", "Paris"), (2, "法国的首都是哪座城市?", "巴黎"), (3, "最高的山?", None),
             (4, None, "Blue whale"), (5, "?", "")]
    docs = [(1, "Quiz: capital of France? Answer: Paris. Next"), (2, "The capital of France is old."),
            (3, "问题:法国的首都是哪座城市?答案是巴黎。"), (4, "世界上最高的山在哪里"), (5, "a blue whale"),
            (6, "法国的城市很多"), (7, "whale")]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id int, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (4, 3), (5, 4)}


def test_page_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>x</a></nav>
      <div class="cookie-notice">Cookies</div><{0}><h1>A &amp; B</h1><p>One  <b>bo</b>ld<br>two
      <p>three</p><div class="comments">Nice!</div><form>q</form><script>var a = "</p>";</script></{1}>
      <div class="sidebar">S</div><footer>F</footer></body></html>"""
    rows = [(1, "https://a.example/1", page.format("article", "article")),
            (2, "https://a.example/2", page.format("div class='post-12'", "div")),
            (3, None, None), (4, "https://a.example/3", ""),
            (5, "https://a.example/5", "<nav>m</nav><article></article><p>Stray")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    article = "A & B\n\nOne bold two\n\nthree"
    assert text == {1: article, 2: article, 3: "", 4: "", 5: ""}


def test_article_split_over_containers_is_read_whole(spark):
    page = ("<div class='top'>Our motto</div><div class='content'><div class='intro'><p>{0}</div>"
            "<div class='body'><p>{1}</div></div><div class='legal'>All rights reserved</div>")
    parts = [(f"Opening {i} " * 20, f"Story {i} " * 120) for i in range(3)]
    rows = [(i, f"https://b.example/{i}", page.format(*part)) for i, part in enumerate(parts)]
    rows += [(3, None, page.split("</div>", 1)[1].rsplit("<div", 1)[0].format(*parts[0]))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert text == {i: "\n\n".join(map(str.strip, parts[i % 3])) for i in range(4)}


def test_unclosed_and_deeply_nested_elements_stay_cheap():
    page = "<article>" + "<ul>" + "<li>item" * 20_000 + "</ul>" + "<b>" * 3000 + "<div>" * 20_000 + "end"
    reader = html_text.PageReader(page)
    assert reader.text_below(None) == "\n\n".join(["item"] * 20_000 + ["end"])
    assert len(reader.paths) < 1000


def test_surrogates_keep_format_and_identity(spark):
    # Invented addresses, numbers and names.
    text = ("Jo.99@mail.example.com, JO.99@MAIL.EXAMPLE.COM; +1 (017) 555-7713 or +1 017 555 7713; "
            "10.1.2.3; 4111-1111-1111-1111; Mrs. Anna Smith; on 12-04-2019 v1.2.3")
    rows = [(1, text), (1, text), (None, None), (3, ""), (4, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    out = [r.text for r in pii.replace_entities(docs, "key").collect()]
    assert Counter(t for t in out if t is None or len(t) < 20) == Counter([None, "", "nothing here"])
    first, second = (t for t in out if t and len(t) > 20)
    assert first == second and first.endswith(" on 12-04-2019 v1.2.3")
    small, capital = first.split("; ")[0].split(", ")
    assert small.lower() == capital.lower() and small != "Jo.99@mail.example.com"
    phones = first.split("; ")[1].split(" or ")
    assert [len(p) for p in phones] == [17, 15]
    assert len({"".join(c for c in p if c.isdigit()) for p in phones}) == 1
    assert first.split("; ")[4].startswith("Mrs. ")


def test_mentions_of_a_person_keep_one_name(spark):
    # Invented people.
    rows = [(1, "Mr Smith|Mr. Smith|Mr John Smith|Smith|John|SMITH|Smithson|Mrs Anna Le|Le"),
            (2, "Mrs. Smith|John|Smith"), (3, "Smith|John")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    out = {r.doc_id: r.text.split("|") for r in pii.replace_entities(docs, "key").collect()}
    family, given = out[1][3], out[1][4]
    assert not {family, given} & {"Smith", "John"}
    assert out[1][:7] == [f"Mr {family}", f"Mr. {family}", f"Mr {given} {family}", family, given,
                          family.upper(), "Smithson"]
    assert out[1][7].startswith("Mrs ") and not {"Anna", "Le"} & set(out[1][7].split())
    assert out[1][8] == "Le"
    assert out[2] == [f"Mrs. {family}", "John", family] and out[3] == ["Smith", "John"]


def test_account_numbers_with_letters_are_replaced(spark):
    # Numbers from public examples of the format, not real accounts.
    numbers = ["GB29 NWBK 6016 1331 9268 19", "NL91ABNA0417164300", "FR14 2004 1010 0505 0001 3M02 606",
               "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"]
    docs = spark.createDataFrame([(i, f"to {n} BIC") for i, n in enumerate(numbers)], "doc_id int, text string")
    for row in pii.replace_entities(docs, "key").collect():
        number = numbers[row.doc_id]
        assert row.text[:5] == f"to {number[:2]}" and row.text.endswith(" BIC")
        assert number[2:] not in row.text
        assert [c == " " for c in row.text[3:-4]] == [c == " " for c in number]


def test_surrogates_stay_distinct(spark):
    rows = [(f"a{i}@b.co",) for i in range(400)]
    entities = spark.createDataFrame(rows, "identity string").selectExpr("'email' kind", "identity")
    given = [r.surrogate for r in pii.assign_surrogates(entities, "k").collect()]
    assert len(set(given)) == 400 and not set(given) & {r[0] for r in rows}


def test_chat_reads_back_exactly(spark):
    # Invented turns, some of which imitate the template's control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "a<\\|b", "<", "|im_sep|>", None, "x\n", "<<|"]
    r = random.Random(4)
    rows = [(c, t, r.choice(["user", "assistant", "us\ner", None]), r.choice(texts), 0)
            for c in range(30) for t in range(r.randint(1, 9))]
    made = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, extra int")
    for row in chat.chat_digests(chat.format_chat(made)).collect():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == row.conv_id]
        trained = "".join(text for role, text in turns if role == "assistant")
        written = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row.n_turns == len(turns) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_network_gradients_and_long_texts(monkeypatch):
    network = quality_model.ByteConvNet(1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    texts, good = [b"Some words in a row " * 40, b"a", b"### %% " * 100], np.array([1.0, 0, 1])

    def loss():
        score = network.score(texts)
        return -np.mean(good * np.log(score) + (1 - good) * np.log(1 - score))

    for name, gradient in network.gradients(texts, good).items():
        weight, at = network.weights[name].reshape(-1), int(np.abs(gradient).argmax())
        value = weight[at]
        weight[at] = value + 1e-5
        above = loss()
        weight[at] = value - 1e-5
        slope = (above - loss()) / 2e-5
        weight[at] = value
        assert math.isclose(slope, gradient.reshape(-1)[at], rel_tol=1e-4)
    whole = network.score(texts)
    monkeypatch.setattr(quality_model, "BYTES_AT_ONCE", 256)
    assert np.allclose(whole, network.score(texts))


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in queries.quality_scores(spark, folder).collect()
              if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.9
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.98


def test_mixed_texts_name_both_languages(spark):
    docs = spark.createDataFrame(
        [("en", "the quick brown fox jumps over the lazy dog and runs with the wind " * 20),
         ("ru", "съешь же ещё этих мягких французских булок да выпей чаю " * 20), (None, "x"), ("en", None)],
        "lang string, text string")
    model = language.learn_languages(docs)
    assert set(model.shares("the lazy dog runs over the wind " * 5 + "выпей чаю да съешь булок " * 5)) == {"en", "ru"}
    assert list(model.shares("the lazy dog runs over the wind")) == ["en"]
    assert model.shares("12 34 !") == {}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert os.path.exists(queries.rank_file())
    for result in (quality_rules.apply_rules(docs), simhash.near_duplicates(docs),
                   substring_dedup.remove_repeats(docs), pii.replace_entities(docs, "k"),
                   bpe.encode_documents(docs, queries.rank_file())):
        assert result.count() == 0
