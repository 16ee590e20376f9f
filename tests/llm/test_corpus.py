"""Corpus operators on small made-up rows, against plain Python versions of what they compute."""

import math
import os
import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from centinela.llm import (byte_pairs, chat, decontamination, language_model, near_duplicates, pseudonyms, quality,
                           quality_rules, toxicity, url_filter)

SCHEMA = "doc_id long, text string, copy string, key string, score string"


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "c", "k", "s") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \t\n", "x", "The same line\nThe same line\n", "#" * 50, "ÀÉ ñ 日本語 \u0085 \U0001f600"]


def test_quality_rules_count_like_plain_python(spark):
    texts = [*ODD, " ".join(words(1, 30) * 3), "a b a b a b a b", "a\nb\n\na\r\n a", " ".join(words(2, 3000, "ab"))]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered)), text
        assert rows[i].base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))


@pytest.fixture(scope="module")
def labelled(spark):
    good = [" ".join(words(i, 60)) for i in range(60)]
    bad = [" ".join(w + "###" for w in words(i, 60)) for i in range(100, 130)]
    rude = [" ".join([*words(i, 40), "blockhead" + "sxyz"[i % 4], *words(i + 9, 20)]) for i in range(200, 230)]
    texts = [*good, *bad, *rude, *ODD]
    labels = [(i, int(not 60 <= i < 90), int(90 <= i < 120)) for i in range(120)] + [(None, 1, 1), (5, None, None), (9999, 1, 1)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("fit, score, wrong", [
    (quality.fit_quality, quality.score_quality, range(60, 90)),
    (toxicity.fit_toxicity, toxicity.score_toxicity, range(90, 120))])
def test_classifiers_tell_held_out_documents_apart(labelled, fit, score, wrong):
    texts, labels = labelled
    scores = {r.doc_id: r.score for r in score(texts, fit(texts, labels, labels.doc_id % 3 != 0)).collect()}
    assert len(scores) == 120 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    inside = [scores[i] for i in wrong if i % 3 == 0]
    others = [scores[i] for i in range(120) if i % 3 == 0 and i not in wrong]
    if fit is quality.fit_quality:
        inside, others = others, inside
    assert np.mean([x > y for x, y in product(inside, others)]) > 0.95


def test_classifiers_without_labels_or_documents(spark, labelled):
    texts, labels = labelled
    none = labels.where("false")
    assert {round(r.score, 3) for r in toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, none)).collect()} == {0.5}
    assert quality.keep_good(texts.where("false"), quality.fit_quality(texts, none)).collect() == []


def test_tokens_match_the_public_library_and_decode_back(spark):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "a" * 3000, " don't  stop\n\n 12345", " ".join(words(3, 500)), "é" * 70 + "".join(words(4, 60))]
    rows = byte_pairs.encode_texts(documents(spark, texts), byte_pairs.read_ranks(path)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: public.encode_ordinary(t or "") for i, t in enumerate(texts)}
    codec = byte_pairs.codec(byte_pairs.read_ranks(path))
    assert codec.decode(*codec.encode(texts)) == [(t or "").encode() for t in texts]


def test_pseudonyms_keep_format_links_and_everything_else(spark):
    # All of these values are made up for the test.
    texts = ["mail ann.b7@mail.example.com now", "ann.b7@mail.example.com", "card 4111 1111 1111 1111.", "card 4111111111111112",
             "on 1999-12-31 or 31/12/1999", "on 2023-02-30", "ip 10.20.30.40 not 999.1.1.1", "+1 (543) 555-9258",
             "password=hunter2hunter2", None, "", "version 4.0 of 2024"]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    assert [out[i] for i in (3, 5, 9, 10, 11)] == [texts[i] for i in (3, 5, 9, 10, 11)]
    assert out[0] == f"mail {out[1]} now" and re.fullmatch(r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com", out[1]) and out[1] != texts[1]
    digits = [int(d) for d in re.sub(r"\D", "", out[2])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0 and out[2] != texts[2]
    year, month, day, again = re.fullmatch(r"on (\d{4})-(\d\d)-(\d\d) or (.*)", out[4]).groups()
    assert again == f"{day}/{month}/{year}" and out[4] != texts[4]
    assert re.fullmatch(r"ip \d+\.\d+\.\d+\.\d+ not 999\.1\.1\.1", out[6])
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", out[7]) and out[7] != texts[7]
    assert out[8].startswith("password=") and out[8] != texts[8]


def test_cards_beside_other_digits_and_international_phones_are_replaced(spark):
    # All of these values are made up for the test.
    card, phones = "4111 1111 1111 1111", ["+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958",
                                           "0033 1 23 45 67 89", "+4930123456", "+351 912 345 678"]
    texts = [card, f"{card} 12/27", f"{card} 123", f"12 {card}", f"{card}-123", "4111111111111111 123", "4111 1111 1111 1112 12",
             "3782 822463 10005 1234", "543 555 9258 543 555 9259", *(f"{p} 20 x" for p in phones)]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    new = out[0]
    assert new != card and [out[i] for i in range(1, 5)] == [f"{new} 12/27", f"{new} 123", f"12 {new}", f"{new}-123"]
    assert out[5] != texts[5] and out[5].endswith(" 123") and out[6] == texts[6]
    assert out[7][:17] != texts[7][:17] and out[7].endswith(" 1234")
    assert out[8][:12] != texts[8][:12] and out[8][13:] != texts[8][13:]
    for i, phone in enumerate(phones, 9):
        assert out[i][:3] == phone[:3] and out[i] != texts[i] and re.sub(r"\d", "0", out[i]) == re.sub(r"\d", "0", texts[i])
        assert phone not in out[i]


def test_feistel_is_a_permutation(spark):
    from pyspark.sql import functions as F

    pairs = spark.range(17 * 23).select(F.array(F.col("id") % 17, F.floor(F.col("id") / 17)).alias("v"))
    moved = pairs.select(pseudonyms.feistel(F.col("v"), F.array(F.lit(17), F.lit(23)), "k").alias("m")).distinct()
    assert moved.count() == 17 * 23 and moved.where("m[0] >= 17 OR m[1] >= 23 OR m[0] < 0 OR m[1] < 0").count() == 0


def test_near_duplicate_classes_match_all_pairs(spark):
    base = [words(i, 120) for i in range(6)]
    texts = [" ".join(b) for b in base]
    for i, edits in product(range(4), (1, 2, 3, 9)):
        copy = list(base[i])
        for k in random.Random(i * 10 + edits).sample(range(120), edits):
            copy[k] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], *ODD, None, "x", "one two three", " ".join(base[4][:60] + base[5][60:])]
    shingles = [{tuple((t or "").lower().split()[k:k + 5]) for k in range(max(1, len((t or "").split()) - 4))} for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or (shingles[i] != {()} != shingles[j] and len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    table = documents(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.label_documents(table).collect()} == {i: root(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_per_class(table.union(table)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({root(i) for i in range(len(texts))}) and kept[0].copy == "c"
    assert near_duplicates.label_documents(table.where("false")).collect() == []


def test_short_texts_with_one_more_word_are_near_duplicates(spark):
    pairs = [(" ".join(words(i, n)), " ".join([*words(i, n), "more"])) for n in (8, 9, 10, 14) for i in range(n * 100, n * 100 + 50)]
    classes = near_duplicates.label_documents(documents(spark, [text for pair in pairs for text in pair])).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - i % 2 for i in range(2 * len(pairs))}


def test_leaks_with_exchanged_numbers_and_names(spark):
    question = "Anna has 12 apples and gives 5 of them to Bob who then eats them all"
    texts = [f"So. {question} Yes", question.replace("12", "30").replace("5", "7").replace("Anna", "Carla").replace("Bob", "Dan"),
             question.replace("apples", "pears").replace("them", "some"), None, "", "Anna has 12 apples"]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "the"), (None, "")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    kept = decontamination.remove_leaks(documents(spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 4, 5] and kept[0].key == "k"


def test_leaks_of_items_with_few_ordinary_words(spark):
    items = ["What is the capital of France?", "What is 12 times 7 plus 3?", "Who wrote Hamlet?", "yes",
             "Ada Bea Cleo Dora Emma Fay Gina Hope Ines Jane Kate"]
    texts = [f"Quiz: {items[0]} Paris.", f"so {items[1].lower()} 87", f"{items[2]} yes", "Yes!", f"names {items[4]}",
             "What is the capital of Spain?", "What is 12 times 7 plus 4?", "Who wrote Faust?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_windows) for r in found} == {(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2)}


def test_leaks_are_found_in_one_pass_over_the_documents(spark, scratch):
    question = "Anna has 12 apples and gives 5 of them to Bob who then eats them all"
    before, after = " ".join(words(1, 40)), " ".join(words(2, 40))
    texts = [f"{before} {question} {after}", f"{question} {after}", f"{before} {question}", f"{before} {after}"]
    documents(spark, texts).write.parquet(f"{scratch}/documents")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.find_leaks(spark.read.parquet(f"{scratch}/documents"), benchmark)
    assert not [f for f in found.inputFiles() if scratch in f]
    assert {(r.doc_id, r.n_windows) for r in found.collect()} == {(0, 7), (1, 7), (2, 7)}


def test_url_rules_and_reputation(spark):
    rules = (url_filter.UrlRule("com", "/", "allow"), url_filter.UrlRule("bad.org", "/", "block"),
             url_filter.UrlRule("a.com", "/x/", "block"))
    link = '<a href="http://www.evil.org/">'
    pages = [(1, "http://A.com/x/1?q", ""), (2, "http://b.a.com/y#f", ""), (3, "https://bad.org/", ""), (4, None, None),
             (5, "no scheme", ""), (6, "http://friend.net/", '<a href="http://bad.org/q">'), (7, "http://alone.net/", link)]
    rows = {r.page_id: r for r in url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules, threshold=0.4).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in rows.items()} == {
        1: ("a.com", "/x/1", "a.com/x/", "block"), 2: ("b.a.com", "/y", "com/", "allow"), 3: ("bad.org", "/", "bad.org/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("friend.net", "/", None, "block"),
        7: ("alone.net", "/", None, "allow")}


def test_distrust_does_not_depend_on_the_number_of_links(spark):
    rules = (url_filter.UrlRule("bad.org", "/", "block"), url_filter.UrlRule("good.org", "/", "allow"))
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    pages = [(0, "http://bad.org/", ""), (1, "http://good.org/", ""), (2, "http://fair.net/", link("good.org", "x.net", "y.net", "bad.org")),
             (3, "http://alone.net/", ""), *((i, f"http://h{i}.net/", link("bad.org")) for i in range(10, 30))]
    rows = {r.page_id: r for r in url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in rows.items() if r.verdict == "block"} == {0, *range(10, 30)}
    assert all(0 <= r.trust <= 1.000001 and 0 <= r.distrust <= 1.000001 for r in rows.values())


def test_language_model_counts_and_proper_classes(spark):
    from pyspark.sql import functions as F

    texts = [*ODD, *(" ".join(words(i, 80, "abc")) for i in range(12))]
    rows = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    count = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in split(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in split(text))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(split(text)), sum(count[w] > 0 for w in split(text)), total)
        assert math.isclose(rows[i].base_score, base, abs_tol=1e-6) and rows[i].score <= 0


def test_words_of_one_ending_depend_on_the_word_before(spark):
    from pyspark.sql import functions as F

    # "walking" and "talking" share their ending and are equally frequent.
    texts = ["dogs walking birds talking", "birds talking dogs walking"] * 150 + [
        "dogs walking", "dogs talking", "birds talking", "birds walking"]
    rows = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") < 300).collect()}
    assert rows[300] > rows[301] + 0.5 and rows[302] > rows[303] + 0.5
    # The probabilities of all words in one place, each with the end after it, add up to at most one.
    assert sum(10 ** rows[i] for i in range(300, 304)) <= 1


def test_language_model_leaves_no_copies_of_its_weights_on_disk(spark):
    from pyspark.sql import functions as F

    # Spark keeps whatever the driver shares with tasks in this folder until it is destroyed.
    folder = Path(spark.sparkContext._temp_dir)
    held = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = held()
    language_model.score_texts(documents(spark, ["dogs walking", "birds talking"] * 5), F.lit(True)).collect()
    assert held() - before < 1 << 20


def test_packed_sums_keep_sixteen_bits():
    sums = np.array([[0, 1, -2.5, 1e-3], [3e8, -7e-9, 0.1, 255]], np.float32)
    back = language_model._unpack(language_model._pack(sums), sums.size).reshape(2, -1)
    assert np.allclose(back, sums, rtol=1 / 256, atol=0)


def test_role_repair_is_the_cheapest_and_blocks_agree(spark):
    def cost(roles, to):
        state, total = chat.START, 0.0
        for role, r in zip(roles, to):
            total += chat.STEP.get((state, r), chat.NEVER) + chat._cost(role, r)
            state = r
        return total

    for roles in product([*chat.ROLES, None], repeat=4):
        best = min(cost(roles, to) for to in product(range(3), repeat=4))
        assert cost(roles, chat.repair(list(roles))) == best
    long = [(1, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(600)]
    rows = [*long, long[3], (2, 0, "assistant", "hi"), (2, None, None, None), (None, 0, "user", "n")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    rendered = {r.conv_id: r.rendered for r in out}
    assert len(out) == 3 and rendered[1] == chat.render([t[3] for t in long], [1, 2] * 300)
    assert rendered[2].startswith("<|user|>\n\n<|end|>\n<|assistant|>\nhi")


def test_text_without_spaces_has_the_same_tokens(monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        data = file.read()
    codec = byte_pairs.codec(data)
    tokens = list(codec.vocabulary)
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.vocabulary, special_tokens={})
    rng = random.Random(7)
    texts = ["".join(chr(rng.randrange(first, last)) for _ in range(rng.randint(1, 90)))
             for first, last in ((0x4E00, 0x9FFF), (0xE01, 0xE2F), (0x3041, 0x3090)) for _ in range(60)]
    texts += [b"".join(rng.choices(tokens, k=40)).decode("utf-8", "ignore").replace(" ", "") for _ in range(100)]
    ids, counts = codec.encode(texts)
    assert [t.tolist() for t in np.split(ids, np.cumsum(counts)[:-1])] == [public.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "IDLE", 0.0)
    byte_pairs.task_ended()
    byte_pairs._release[-1].join()
    assert not byte_pairs._held


def test_texts_around_one_passage_meet_only_if_similar(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 2)
    passage = words(0, 90)
    # 60 texts that share three quarters of their words, and near copies of two of them.
    texts = [[*words(i, 15), *passage, *words(i + 500, 15)] for i in range(1, 61)]
    texts += [[*texts[i][:40], "changed", *texts[i][41:]] for i in (3, 44)]
    pairs, found = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda p, *rest: pairs.append(p.distinct().count()) or found(p, *rest))
    classes = near_duplicates.label_documents(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.class_id for r in classes} == {**{i: i for i in range(60)}, 60: 3, 61: 44}
    assert pairs[1] < 2 * len(texts)


def test_stages_keep_columns_with_clashing_names(spark):
    rows = [(1, "a b c d e f g", "x", 1), (2, "a b c d e f g", "y", 2), (3, None, "z", 3), (3, None, "z", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _digest string, _leak int")
    kept = near_duplicates.keep_one_per_class(table).collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[2]]
    benchmark = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.remove_leaks(table, benchmark).collect()] == rows[2:]


def test_hosts_below_a_public_suffix_are_strangers(spark):
    pages = [(1, "http://a.co.uk/", ""), (2, "http://b.co.uk/", ""), (3, "http://x.a.co.uk/", "")]
    links = url_filter.host_links(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {tuple(r) for r in links.collect()} == {("x.a.co.uk", "a.co.uk"), ("a.co.uk", "x.a.co.uk")}


def test_marked_texts_pass_and_most_others_do_not(spark):
    rows = spark.range(20000).selectExpr("unhex(md5(cast(id AS string))) AS digest", "if(id = 7, NULL, id) AS doc_id", "cast(id AS string) AS text")
    chosen = rows.where("text % 10 = 7").selectExpr("digest AS _digest", "doc_id AS _id")
    kept = {int(r.text) for r in near_duplicates._marked(rows, chosen).collect()}
    assert kept >= set(range(7, 20000, 10)) and len(kept) < 2010
