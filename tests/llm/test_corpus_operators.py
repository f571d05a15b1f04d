"""Corpus operators on small rows made for the tests: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from adcast.llm import (decontaminate, html_text, key_totals, license_scan, line_dedup, packing, quality_model, quality_rules, simhash,
                        token_output, url_filter)
from adcast.llm.components import connected_components
from adcast.llm.tokenizing import piece_encoder, vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"


def documents(spark, texts, lang="en"):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(k, t, lang, None, len(t) if t else None, "r", "w") for k, t in texts]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "x" * 100_000), (6, "same text"), (6, "same text"), (None, "no id"),
       (7, "naïve café, it's 3\xa0km!\n\n end <|endoftext|>")]


@pytest.mark.parametrize("name,keeps", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_encode_like_whole_texts(name, keeps):
    encoder, rng = piece_encoder(vocabulary(name), keeps), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "B", "'s", ".", ",", "!", "9", "é", "　", "\x1c", "foo", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choice(parts) for _ in range(12)) for _ in range(1500)] + ["", "plain words here"]
    library = Tokenizer.from_file(vocabulary(name))
    whole = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])] == whole


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_output.write_tokens(token_output.tokenize_in_order(documents(spark, ODD), vocabulary("byte_bpe_50k.json"), 2), path)
    rows = sorted(token_output.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert [r["doc_id"] for r in rows] == sorted((k for k, _ in ODD), key=lambda k: -1 if k is None else k)
    tokenizer, texts = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), dict(ODD)
    for r in rows:
        assert r["ids"] == tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]


def test_packing_places_every_token_once(spark):
    rng = random.Random(2)
    docs = documents(spark, ODD + [(k, words(rng, rng.randint(1, 1500))) for k in range(10, 90)])
    pieces = packing.pieces_of(docs, vocabulary("word_bpe_49k.json"), 2, with_ids=True).cache()
    rows = packing.pack(pieces, bucket_rows=10).collect()
    assert len(rows) == pieces.count()
    by_sequence: dict = {}
    for r in rows:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 4096 * 1.05 + 2


def test_fingerprints_link_like_brute_force(spark):
    rng = random.Random(3)
    start = [rng.getrandbits(64) for _ in range(40)]
    found = set(start)
    for x in start:
        for _ in range(12):
            found.add(x ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 6))))
    found |= {start[0] ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)}  # a crowd
    found = sorted(simhash._signed(x) for x in found)
    near = {(a, b) for a in found for b in found if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}
    label = {x: x for x in found}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in near:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    links = simhash.similar_fingerprints(spark.createDataFrame([(x,) for x in found], "fp long"))
    assert {(r["node"], r["component"]) for r in connected_components(links).collect()} == {
        (x, root(x)) for p in near for x in p}


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    found = {r["doc_id"]: r for r in rows}
    assert found[2]["fingerprint"] == found[3]["fingerprint"] == "0" * 16
    assert {found[k]["component_id"] for k in (1, 2, 3)} == {1} and found[6]["component_id"] == 6


def test_line_runs_lose_later_copies(spark):
    rng = random.Random(4)
    run = [words(rng, 20) for _ in range(4)]
    own = [words(rng, 60) for _ in range(6)]
    texts = [(1, "\n".join([own[0], *run, own[1]])), (2, "\n".join([own[2], *run[:3], "short", own[3]])),
             (3, "\n".join([*run[1:], "", own[4]])), (4, "\n".join([run[0], own[5]])), (5, "\n".join([run[0]] * 5)),
             (8, None), (9, "")]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    texts = dict(texts)
    assert found[1]["text"] == texts[1] and found[4]["text"] == texts[4]
    assert found[2]["text"] == "\n".join([own[2], "short", own[3]]) and found[2]["removed_lines"] == 3
    assert found[3]["text"] == own[4] and found[3]["n_chars"] == len(own[4])
    assert found[5]["text"] == "\n".join([run[0]] * 3)
    assert found[8]["text"] is None and found[9]["text"] == ""


def test_leaks_despite_substitutions(spark):
    rng = random.Random(5)
    item = words(rng, 30).split()
    changed = [w if k % 7 else "other" for k, w in enumerate(item)]
    docs = documents(spark, ODD + [(20, words(rng, 50) + ". " + " ".join(item).upper() + "! " + words(rng, 9)),
                                   (21, " ".join(changed)), (22, words(rng, 400)), (23, " ".join(item[:9]))])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (None, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(found) == {20, 21} and found[20]["first_word"] == 50 and found[20]["similarity"] == 1


def test_short_items_are_found_with_all_edits_allowed(spark):
    """A fifth of an item's words may differ; shorter items than three words are no evidence."""
    rng, items, texts, want = random.Random(11), [], [], set()
    for n in range(2, 20):
        for copy in range(6):
            item, key = words(rng, n).split(), n * 10 + copy
            items.append((key, " ".join(item)))
            for other in rng.sample(range(n), n // 5):
                item[other] = f"other{other}"
            texts.append((key, " ".join([words(rng, 30), *item, words(rng, 30)])))
            want |= {key} if n > 2 else set()
            wrong = [w if k > n // 5 else "wrong" for k, w in enumerate(items[-1][1].split())]
            texts.append((1000 + key, " ".join(wrong)))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(
        items, "item_id long, text string")).collect()}
    assert all(d == i for d, i in found)
    short = {k for k in want if k < 160}
    assert short <= {d for d, _ in found} and len(found) >= 0.9 * len(want)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    texts = [(k, words(rng, 80) if k % 2 else " | ".join(words(rng, 60).upper().split())) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    docs = documents(spark, texts + [(300, None), (301, "")])
    rows = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 200]
    assert len(rows) == 202 and held and all(r["predicted"] == r["doc_id"] % 2 for r in held)


def test_rule_counts_by_hand():
    text = "a b c\n a b c\n\nx|y #1 é\na b c".encode()
    assert quality_rules.text_counts(text) == (12, 15, 2, 1, 9)
    assert quality_rules.text_counts(b"") == (0, 0, 0, 0, 0)


def test_rules_keep_a_row_for_each(spark):
    rng = random.Random(7)
    docs = documents(spark, ODD + [(k, words(rng, 80)) for k in range(10, 40)] + [(50, "?! " * 30 + words(rng, 50).upper())])
    found = {r["doc_id"]: r["kept"] for r in quality_rules.judge_texts(docs).collect()}
    assert not any(found[k] for k in (1, 2, 3, 4, 50)) and all(found[k] for k in range(10, 40))


@pytest.mark.parametrize("edits", [0, 2])
def test_copies_do_not_narrow_the_band(spark, edits):
    rng = random.Random(8)
    texts, copied = [(k, words(rng, 120)) for k in range(60)], words(rng, 120).split()
    for k in range(100, 500):
        near = list(copied)
        for at in rng.sample(range(len(near)), edits):
            near[at] = words(rng, 1)
        texts.append((k, " ".join(near)))
    rows = quality_rules.judge_texts(documents(spark, texts)).collect()
    assert sum(r["kept"] for r in rows if r["doc_id"] < 100) >= 58


def test_noise_in_any_script_and_shuffled_words(spark):
    rng, letters = random.Random(9), "абвгдежзиклмнопрст"  # all words are made up for the test
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(150)]
    after = {w: rng.sample(vocabulary, 3) for w in vocabulary}

    def prose():
        out = [rng.choice(vocabulary)]
        while len(out) < 150:
            out.append(rng.choice(after[out[-1]]))
        return out
    shuffled = prose()
    rng.shuffle(shuffled)
    noise = ["".join(rng.choice(letters) for _ in w) for w in prose()]
    docs = documents(spark, [(k, " ".join(prose())) for k in range(100)] + [(200, " ".join(shuffled)), (201, " ".join(noise))])
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_texts(docs).collect()}
    assert not kept[200] and not kept[201] and sum(kept.values()) >= 95


def test_word_costs_count_every_pair_once_for_each_group_of_copies(spark):
    rng, pool = random.Random(10), [words(random.Random(k), 1) for k in range(60)]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    texts += texts[:20] + [f"{t} {rng.choice(pool)}" for t in texts[:30]] + [None, "", "one"]
    groups, pairs = {}, Counter()
    for text in texts:
        found = (text or "").encode().split()
        groups.setdefault(quality_rules.likeness(quality_rules.word_windows(found)) if found else None, set()).update(zip(found, found[1:]))
    for group in groups.values():
        pairs.update(group)
    first, second, total = Counter(), Counter(), sum(pairs.values())
    for (v, w), n in pairs.items():
        first[v] += n
        second[w] += n
    prior = quality_rules.PRIOR_PAIRS
    expected = {k: np.mean([-np.log((pairs[v, w] - 1 + prior * (second[w] - 0.5) / total) / (first[v] - 1 + prior)) for v, w in group])
                for k, group in groups.items() if group}
    docs = documents(spark, list(enumerate(texts))).repartition(7)
    assert {r["alike"]: r["word_cost"] for r in quality_rules.word_costs(docs).collect()} == pytest.approx(expected)

def test_counting_word_pairs_takes_little_memory_and_sends_each_word_once():
    rng, pool = random.Random(11), [words(random.Random(k), 1) for k in range(3000)]
    texts = [(7, " ".join(rng.choices(pool, k=400)).encode()) for _ in range(500)]
    tracemalloc.start()
    pairs = quality_rules.word_pairs(texts, np.arange(len(texts)), np.ones(len(texts), dtype=bool))
    keys, counts = pairs.keys(), pairs.counts()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = Counter(pair for _, text in texts for pair in {*zip(text.split(), text.split()[1:])})
    assert len(keys) == len(found) + len({w for pair in found for w in pair}) + 1
    assert counts[0, -1] == sum(found.values()) and counts[:, len(found):-1].sum(axis=1).tolist() == [counts[0, -1]] * 2
    assert peak < 60 * sum(found.values())


def test_totals_of_keys_return_in_order_and_take_few_bytes(spark):
    rng = np.random.default_rng(1)
    asked = [(np.unique(rng.integers(0, 1 << 48, 50_000)), k) for k in range(5)] + [(np.array([7, 1 << 48]), 3), (np.array([7]), 4), (np.array([], int), 0)]
    elements = [(keys, np.full(len(keys), k), k) for keys, k in asked]
    found = key_totals.combined(spark.sparkContext.parallelize(elements, 3), np.add).collect()
    assert [kept for _, kept in found] == [k for _, k in asked]
    assert [key_totals.unpacked(data).tolist() for data, _ in found[5:]] == [[7, 3], [7], []]
    keys = asked[0][0]
    assert len(key_totals._packed(step=np.diff(keys, prepend=0), value=np.ones(len(keys), int))) < 6 * len(keys)


def test_notices_and_their_edits():
    search = license_scan.NoticeSearch()
    found = search.scan(b"Code Under the MIT-License. under the mit license")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (9, 2, 1, 5)
    edited = search.scan(b"released under the mit licence today")
    assert (edited["n_base"], edited["labels"]) == (0, "mit") and 0.9 < edited["score"] < 1
    assert search.scan(b"")["labels"] == "" and search.scan(b"under the bus")["score"] == 0


@pytest.mark.parametrize("text,labels", [
    ("released under the MPL license", "mpl"), ("under the git license", ""), ("Apache License, Version 1.1", ""),
    ("licensed under the Apache License, Version 1.1", "apache"), ("Apache Licence Version 2.0", "apache-2"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"), ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-Licence-Identifier: Apache-2.0", "apache-2"), ("the GNU Lesser General Public License", "lgpl"), ("GNU General Public Licence", "gpl")])
def test_edits_never_change_the_license(text, labels):
    assert license_scan.NoticeSearch().scan(text.encode())["labels"] == labels


def test_base_phrases_equal_a_search_by_words():
    rng, search = random.Random(9), license_scan.NoticeSearch()
    for _ in range(300):
        text = "".join(rng.choice(["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "é", "x"]) + rng.choice(" -.\n")
                       for _ in range(rng.randint(0, 60)))
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        places = [(k, label) for phrase, label in license_scan.EXACT.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        found = search.scan(text.encode())
        assert (found["n_words"], found["n_base"], found["base_labels"]) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (found["first_word"], found["last_word"]) == (min(places)[0] if places else None, max(places)[0] if places else None)
        assert all(words[x["first_word"]] and x["first_word"] + x["n_words"] <= len(words) for x in found["spans"])


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/1", "http://example.org/en/15?x", "http://x.org", "https://b.com/de/2",
            "http://b.com/de2/7"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert found == {0: ("", "", None), 1: ("", "", None), 2: ("a.example.org", "/es/1", "example.org/es/"),
                     3: ("example.org", "/en/15", "example.org/en/1"), 4: ("x.org", "", None),
                     5: ("b.com", "/de/2", "com/de/"), 6: ("b.com", "/de2/7", None)}
    assert {r["verdict"] for r in rows} <= {"allow", "block"}


def test_page_texts_decide_where_no_rule_fits(spark):
    clean, noise = "<p>" + "a clean text " * 40, "<p>" + "noise%%% of### signs*** " * 40  # both made up for the test
    urls = ([("http://a.com/de/x", clean)] * 40 + [("http://a.com/en/x", clean), ("http://a.com/new/x", None)]
            + [("http://a.com/spam/x", noise)] * 40 + [("http://b.net/en/x", clean)] * 3)
    pages = spark.createDataFrame([(k, *u) for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = {(r["host"] + r["path"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == {("a.com/de/x", "block"), ("a.com/en/x", "allow"), ("a.com/new/x", "allow"), ("a.com/spam/x", "block"),
                     ("b.net/en/x", "allow")}


def test_templates_are_as_deep_as_the_paths(spark):
    clean, noise = "<p>" + "a clean text " * 40, "<p>" + "noise%%% of### signs*** " * 40  # both made up for the test
    urls = [(f"http://a.net/x/{k}/y/{k % 7}/{part}/{k}", text) for k in range(200) for part, text in (("news", clean), ("spam", noise))]
    new = [("http://a.net/x/new/y/other/spam/1", None), ("http://a.net/x/new/y/other/news/1", None), ("http://a.net/" + "a/" * 500, None)]
    pages = spark.createDataFrame([(k, *u) for k, u in enumerate(urls + new)], "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert all(found[k] == ("block" if "/spam/" in url else "allow") for k, (url, _) in enumerate(urls))
    assert found[len(urls) + 1] == found[len(urls) + 2] == "allow" and len(found) == len(urls + new)


def test_main_text_of_a_page():
    page = """<html><body class="has-menu"><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Title &amp; more</h1><p>It is the story of a fox and   the hound that was<br>in the woods for all of the night.
      <p>Short.<script>var t="</p>";</script></p><div class="comments"><p>Nice one</p></div></article>
      <aside>More</aside><footer>&copy; 2020</footer>"""
    assert html_text.main_text(page) == ("Title & more\nIt is the story of a fox and the hound that was in the woods for all of the "
                                         "night.\nShort.")
    assert html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("left_out", [
    "<nav><ul>" + "<li>Home" * 200 + "</ul></nav>", "<select>" + "<option>One" * 200 + "</select>",
    "<aside><table>" + "<tr><td>a<td>b" * 100 + "</table></aside>", "<ul><li class=ad>Buy<li>", '<p class="ad">Buy<p>',
    "<dl><dt class=ad>Buy<dd>", "<table><tr class=ad><td>Buy<tr><td>", "<head><title>Fox</title><body>",
    "<nav>" + "<div>" * 200 + "</nav>", "<nav><table>" + "<tr><td>Home" * 60 + "</nav>"])
def test_text_after_elements_without_end_tags(left_out):
    story = "It is the story of a fox and the hound that was in the woods for all of the night."
    assert html_text.main_text(f"{left_out}{story}") == story


def test_tags_end_nothing_outside_their_list_or_cell():
    story = "It is the story of a fox and the hound that was in the woods for all of the night."
    assert html_text.main_text(f"<ul><li class=ad>Buy<ul><li>{story}</ul>{story}<li>{story}</ul>") == story
    assert html_text.main_text(f"<div><table class=ad><tr><td></div>{story}</table>{story}</div>") == story


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>{}</div>', '<article class="post comments-open"><p>{}</article>',
    '<div class="sidebar"><article><p>{}</article></div>', '<form id="search"><main class="widget">{}</main></form>',
    '<main><article class="related">{}<div class="comments"><article>{}</article></div></article></main>'])
def test_names_never_leave_out_the_article(page):
    story = "It is the story of a fox and the hound that was in the woods for all of the night."
    assert html_text.main_text(page.replace("{}", story, 1).replace("{}", "Nice one, it is the best of all that was in the news.")
                               ) == story


STORIES = {
    "ru": "Лиса долго шла по лесу и увидела собаку, которая спала под старым деревом у самой реки всю ночь.",
    "pt": "A raposa andou muito tempo pela floresta e viu um cachorro que dormia debaixo de uma árvore velha perto do rio.",
    "fi": "Kettu kulki kauan metsässä ja näki koiran, joka nukkui vanhan puun alla aivan joen rannalla koko yön ajan."}


@pytest.mark.parametrize("story", STORIES.values(), ids=list(STORIES))
def test_articles_in_other_languages(story):
    assert html_text.main_text(f"<nav><a href=/>Home</a></nav><div>{story}</div><div><a href=/x>{story}</a></div>") == story


def test_a_short_article_element_does_not_hide_the_story():
    story = "It is the story of a fox and the hound that was in the woods for all of the night. " * 5
    assert story.strip() in html_text.main_text(f"<article><p>Read the next one</article><div>{story}</div>").split("\n")


@pytest.mark.parametrize("name", ["cookie-notice", "comment-list", "site_footer", "ad-slot"])
def test_compound_names(name):
    story = "It is the story of a fox and the hound that was in the woods for all of the night."
    other = "We are of the view that it is as good as the one that was on in the town."
    assert html_text.main_text(f"<div>{story}</div><div class={name}><p>{other}</div>") == story
    assert html_text.main_text(f"<div class={name}><p>{story}</div>") == story  # nothing else is there


def test_empty_tables(spark):
    docs = documents(spark, [])
    for job in (simhash.near_duplicates, line_dedup.drop_repeated_lines, quality_rules.judge_texts, license_scan.scan_notices,
                packing.pack_documents):
        assert job(docs).count() == 0
