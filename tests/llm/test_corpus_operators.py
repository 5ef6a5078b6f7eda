"""Corpus operators on small invented rows, compared with plain Python or checked for their guarantees.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchlake.llm import (components, decontaminate, language, linededup, maintext, mixing, quality, sampling, scratch, simhash,
                           tokencount, toxicity, urlrules)

WORDS = "river stone cloud paper green walks under seven birds evening light market quiet over music bridge train apple".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with NULLs, empty and long texts, repeated rows, and columns named like results."""
    long = prose(1, 30_000)
    rows = [(1, prose(2, 80), "a"), (1, prose(2, 80), "a"), (2, None, "a"), (3, "", None), (4, " \n\t", "b"), (5, long, "b"),
            (None, prose(3, 40), "c"), (6, None, None), (7, "\n".join([prose(4, 12)] * 3), "c")]
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows],
                                 "doc_id long, text string, source string, size int, target string, component string")


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(500, 500 + i) for i in range(200)] + [(7, 7)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: find(x) for x in parent if find(x) != x}


def test_fingerprint_definition():
    text = "The QUICK brown\tfox jumps  over É the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text) % 2**64 == want
    assert simhash.fingerprint_of("two words") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


@pytest.mark.parametrize("block", [4, 4096])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                p ^= 1 << bit
            prints.append(p)
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(signed, "id long, fingerprint long"))
    assert {r.id: r.component for r in got.collect()} == dict(enumerate(root))


def test_one_document_per_group_stays(odd):
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns
    # 2, 3, 4 and 6 have no word and are one group; the repeated row counts once.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 5, 7]  + [None]


def test_rows_without_an_id_of_their_own_are_told_apart(spark):
    notice = "Read our other stories about the river every week."
    rows = [(None, prose(31, 40)), (None, prose(32, 40)), (5, prose(33, 40)), (5, prose(34, 40)), (5, prose(31, 40)), (None, prose(35, 40))]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)
    rows = [(1, notice), (5, f"{notice}\nOne."), (5, "Two.\nThree."), (None, "Four."), (None, "Five.\nFour.")]
    left = linededup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, notice), (5, "One."), (5, "Two.\nThree."), (None, "Four."), (None, "Five.")], key=str)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(600):
        a = [rng.choice("abé") for _ in range(rng.randint(5, 14))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b))
            b[at:at + 1] = rng.choice(["", "a", "b", "bé"])
            b = b or ["a"]
        pairs.append(tuple(sorted(("".join(a), "".join(b)), key=len, reverse=True)))
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.where(linededup.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_edit_distance_of_lines_with_common_words(spark):
    rng = random.Random(3)
    pairs = [("a b c", "a c"), ("a a a", "a a"), ("a", "a "), (" a", "a"), ("a b", "ab"), ("", "a"), ("a b", "a b")]
    for _ in range(600):
        a = [rng.choice(["a", "b", "ab", "é", ""]) for _ in range(rng.randint(1, 9))]
        b = list(a)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["bb"], ["é", "a"]])
        pairs.append((" ".join(a), " ".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in range(5):
        assert df.where(linededup.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines_finds_every_pair(spark, edits):
    rng = random.Random(7)
    lines = [prose(i, 8) for i in range(40)]
    for line in list(lines):
        chars = list(line)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(chars))
            chars[at:at + 1] = rng.choice(["", "x", chars[at] + "y"])
        lines.append("".join(chars))
    df = spark.createDataFrame([(x,) for x in set(lines)], "line string")
    close = df.alias("a").join(df.alias("b"), (F.col("a.line") < F.col("b.line")) & (F.levenshtein("a.line", "b.line") <= edits))
    want = {frozenset(r) for r in close.select(F.xxhash64("a.line"), F.xxhash64("b.line")).collect()}
    assert want and {frozenset(r) for r in linededup.similar_lines(df, edits).collect()} == want


def test_allowed_edits_grow_with_the_line(spark):
    rng = random.Random(11)
    lines = [prose(500 + i, 2 + i) for i in range(50)] + [prose(600 + i, 3 + i).replace(" ", "") for i in range(20)]
    for line in list(lines):
        for share in (0.5, 0.9, 1.2):
            chars = list(line)
            for _ in range(round(share * len(line) / linededup.CHARS_PER_EDIT)):
                at = rng.randrange(len(chars))
                chars[at:at + 1] = rng.choice(["", "é", chars[at] + " "])
            lines.append("".join(chars))
    df = spark.createDataFrame([(x,) for x in set(lines)], "line string")
    allowed = F.floor(F.least(F.length("a.line"), F.length("b.line")) / linededup.CHARS_PER_EDIT)
    close = df.alias("a").join(df.alias("b"), (F.col("a.line") < F.col("b.line")) & (F.levenshtein("a.line", "b.line") <= allowed))
    want = {frozenset(r) for r in close.select(F.xxhash64("a.line"), F.xxhash64("b.line")).collect()}
    assert len(want) > 100 and {frozenset(r) for r in linededup.similar_lines(df).collect()} == want


def test_lines_compared_in_shares_give_the_same_pairs(spark, monkeypatch):
    lines = [prose(700 + i, 3 + i % 40) for i in range(120)]
    lines += [x[:30] + "x" + x[31:] for x in lines if len(x) > 40] + [x.replace(" ", "") for x in lines] + [x.replace(" ", "", 1) for x in lines]
    df = spark.createDataFrame([(x,) for x in set(lines)], "line string")
    want = {frozenset(r) for r in linededup.similar_lines(df).collect()}
    monkeypatch.setattr(linededup, "LEAST_SHARE", 1)
    assert len(want) > 100 and {frozenset(r) for r in linededup.similar_lines(df).collect()} == want


def test_shuffled_files_go_once_a_table_is_written(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    before = shuffled()
    table = scratch.written(spark.range(1000).repartition(3).groupBy(F.col("id") % 7).count(), "counts")
    deadline = time.time() + 20
    while shuffled() > before and time.time() < deadline:
        time.sleep(0.2)
    assert shuffled() <= before and table.count() == 7


def test_line_with_one_word_changed_is_removed(spark):
    line = "The old bridge over the river stays closed to all traffic until the evening, as the town council said in a short notice."
    docs = spark.createDataFrame([(1, line), (2, line.replace("evening", "weekend"))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in linededup.without_repeated_lines(docs).collect()} == {1: line, 2: ""}


def test_repeated_lines_are_removed_once(spark, odd):
    notice = "Read our other stories about the river every week."
    docs = spark.createDataFrame([(2, f"{notice}\nNew text."), (1, f"Own text.\n{notice}\n\nEnd"), (3, notice.replace("week", "weeks")), (4, None)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.text for r in linededup.without_repeated_lines(docs).collect()} == {
        1: f"Own text.\n{notice}\n\nEnd", 2: "New text.", 3: "", 4: None}
    assert linededup.without_repeated_lines(odd).count() == odd.count()


def test_toxicity_is_learned_from_document_labels(spark, odd):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        sentences = [prose(1000 * i + k, 8) for k in range(rng.randint(1, 6))]
        if toxic := i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " you " + rng.choice(["grumpf", "blarg"])
        rows.append((i, ". ".join(sentences), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    held_out = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == bool(r.toxic) for r in held_out]) > 0.97
    found = [s.sentence for r in held_out for s in r.t.sentences]
    assert found and all("grumpf" in s or "blarg" in s for s in found)
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(F.col("text"), model)["score"]).collect())
    assert toxicity.train(docs, docs.select("doc_id", "toxic").where("toxic = 0")).judge("any", toxicity._WordWeights({}))[0] == pytest.approx(0)


def test_leaked_items(spark, odd, monkeypatch):
    items = spark.createDataFrame([(i, prose(50 + i, 20 + i)) for i in range(12)] + [(90, "too short"), (91, None)], "item_id int, text string")
    text = {i: f"{prose(900 + i, 200)} {prose(50 + i, 20 + i).upper()}! {prose(800 + i, 50)}" for i in range(5)}
    docs = spark.createDataFrame([*text.items(), (7, prose(77, 300)), (8, " ".join(prose(57, 27).split()[:12]))], "doc_id int, text string")
    for part in (10**9, 500):
        monkeypatch.setattr(decontaminate, "PART_CHARS", part)
        found = docs.select("doc_id", F.explode(decontaminate.leaked_items(F.col("text"), items))).select("doc_id", "col.*").collect()
        assert {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found} == {(i, i, 200, 1.0) for i in range(5)}
    assert odd.where(F.size(decontaminate.leaked_items(F.col("text"), items)) > 0).count() == 0
    assert odd.where(F.size(decontaminate.leaked_items(F.col("text"), items.limit(0))) > 0).count() == 0


def test_every_edited_leak_above_the_threshold_is_found():
    rng = random.Random(12)
    items = [(i, prose(300 + i, 15 + i)) for i in range(40)]
    finder = decontaminate.LeakFinder(items, 0.8)
    texts = []
    for i in range(1600):
        words = items[i % 40][1].split()
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([["other"], [], [words[at], "other"]])
        texts.append((i % 40, f"{prose(10_000 + i, 20)} {' '.join(words)} {prose(20_000 + i, 20)}"))
    similar = 0
    for (item, text), found in zip(texts, finder.find(t for _, t in texts)):
        hashes, weights = decontaminate.shingles_of(decontaminate.words_of(text))
        n = len(finder.shingles[item])
        best = max(finder._similarity(hashes[at:at + n].tolist(), weights[at:at + n].tolist(), item) for at in range(len(hashes) - n + 1))
        assert [(f["item_id"], f["similarity"]) for f in found] == ([(item, best)] if best >= 0.8 else [])
        similar += best >= 0.8
    assert similar > 200


def test_leaks_are_found_across_the_cuts_of_a_long_text(monkeypatch):
    """A text made of benchmark items only is searched in pieces, whose ends fall inside items."""
    monkeypatch.setattr(decontaminate, "STRETCH", 500)
    items = [(i, prose(400 + i, 20 + i)) for i in range(60)]
    found, = decontaminate.LeakFinder(items, 0.8).find([" ".join(text for _, text in items)])
    assert [(f["item_id"], f["similarity"]) for f in found] == [(i, 1.0) for i in range(60)]


def test_apportionment_is_sainte_lague(spark):
    votes = [53000, 24000, 23000, 0, 12, 7000.5]
    for seats in (0, 1, 7, 100, 4321):
        want = [0] * len(votes)
        for _ in range(seats):
            want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        df = spark.createDataFrame([(0, i, float(v), seats) for i, v in enumerate(votes)], "g int, p int, v double, seats long")
        assert {r.p: r.n for r in mixing.apportion(df, "g", ["p"], "v", "seats", "n").collect()} == dict(enumerate(want))


def test_mix_meets_targets(spark, odd):
    docs = spark.createDataFrame([(i, prose(i, 50 + i % 200), "abcd"[i % 7 % 4], 1) for i in range(400)],
                                 "doc_id long, text string, source string, taken int")
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    for source in "abcd":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 3 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    texts = mixing.mixed_texts(mixed)
    assert texts.where(mixing.word_count(F.col("text")) != F.col("taken")).count() == 0
    assert texts.agg(F.sum("taken")).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix(odd).count() == odd.count() and mixing.mix(odd.limit(0)).count() == 0


def test_quality_figures_match_plain_python(spark, odd):
    rng = random.Random(9)
    texts = ["\n".join(" ".join(rng.choice(["a", "bé", "#c", "d|", "e."]) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 6)))
             for _ in range(150)]
    rows = quality.judge(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = r.text.split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
        lines = [x for x in r.text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert [r.kept for r in quality.judge(odd.where("text IS NULL OR text = ''")).collect()] == [False] * 3


def test_failing_lines_are_cut(spark):
    good = "The river runs quietly past the old stone bridge in the evening light."
    text = "\n".join([good, "Home | News | Sport | Weather | Contact", "All rights reserved.", "Menu", good[::-1] + "."])
    r = quality.judge(spark.createDataFrame([(text,)], "text string")).first()
    assert r.clean_text == f"{good}\n{good[::-1]}." and r.kept


def test_url_rules_match_plain_python(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.a.net", "/en/x"), ("allow", "com", "/q"), ("block", "com", "/q/r")]
    rng = random.Random(10)
    urls = ["http://" + ".".join(rng.choice("abz") for _ in range(rng.randint(0, 2))) + rng.choice([".", "", "x."]) + rng.choice(["net", "A.net", "com", "a-net"])
            + rng.choice(["", "/", "/en/", "/en/xy", "/q", "/q/r?s", "/EN/"]) + rng.choice(["", "?a", "#b/"]) for _ in range(400)] + [None, "", "no url"] + ["http://a.net/en/1"] * 300
    got = urlrules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
                              spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow"))


def test_language_is_learned_from_texts(spark, odd):
    speech = {"aa": "tha ing ound erly wer", "bb": "iño ción dad es ente", "cc": "sch keit ung der lich"}
    rows = [(i, lang, " ".join("".join(random.Random(i * 99 + k).choices(speech[lang].split(), k=2)) for k in range(30)))
            for i, lang in enumerate([*speech] * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    model = language.train(docs.where("doc_id < 120"))
    held_out = docs.where("doc_id >= 120").select("lang", language.language(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in held_out]) > 0.98 and all(0 <= r.p.score <= 1 for r in held_out)
    assert [model.predict(t) for t in (None, "", "12 %", "5² ½")] == [("und", 0.0)] * 4
    assert odd.select(language.language(F.col("text"), model)["lang"]).count() == odd.count()


def test_token_counts_match_best_split():
    scores = {p: -i / 4 - 1 for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "ba", "abb", "▁ab", "bab"])}

    def best(text: str) -> tuple[float, int]:
        options = [(0.0, 0)] if not text else []
        for end in range(1, len(text) + 1):
            if (piece := text[:end]) in scores or end == 1:
                score, n = best(text[end:])
                unknown = piece not in scores
                options.append((score + (scores.get(piece) or (min(scores.values()) - 10)), n - 1))
                assert not unknown
        return max(options)

    words = ["".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(200)]
    counter = tokencount.TokenCounter(scores)
    assert counter.count([None, "", *words]) == [0, 0, *(-best("▁" + w)[1] for w in words)]
    assert counter.count([" ".join(words)]) == [sum(-best("▁" + w)[1] for w in words)]
    assert counter.count(["é"]) == [1 + 2]


def test_main_text_of_unseen_templates(spark):
    text = "Some long prose text, with commas and more words. And another sentence follows here, as usual in an article."
    page = "<body><nav><li><a href=/>Home</a></li></nav><article><h1>Title {0}</h1>{1}</article><footer><p>About us</p></footer></body>"
    pages = spark.createDataFrame([(i, page.format(i, f"<p>{text} {prose(i, 20)}.</p>" * 3)) for i in range(40)], "page_id int, html string")
    model = maintext.train(pages)
    html = ("<html><script>if (a<b) x='</p>';</script><div class='menu'><ul><li><a>One</a></li><li><a>Two</a></li></ul></div>"
            f"<div class='post-body'><p>{text}<p>Caf&eacute;  <b>bold</b>\n and {text}</div><div class='comments'><p>{text}</p></div></html>")
    assert model.extract(html) == f"{text}\nCafé bold and {text}"
    odd_pages = [None, "", "<", "plain", "<p>" * 3000 + "deep", "</div></p>x"]
    assert all(isinstance(model.extract(h), str) for h in odd_pages)
    assert maintext.train(pages.limit(0)) is None
    assert pages.select(maintext.main_text(F.col("html"), None).alias("t")).where("t != ''").count() == 0


def page_text(html: str) -> list[str]:
    """All text of a page in order, whatever element it is in."""
    return [x.strip() for node in maintext.elements(maintext.parse(html)) for x in node.items if isinstance(x, str) and x.strip()]


@pytest.mark.parametrize("html, want", [
    ("<p title='it's'>Hello world, text.</p><p>It's fine</p><p>End</p>", ["Hello world, text.", "It's fine", "End"]),
    ('<p class="x" ">One</p><p>Two "quoted" words</p>', ["One", 'Two "quoted" words']),
    ('<p title="never closed>One</p><p>Two</p>', ["One", "Two"]),
    ('<p title="a > b">One</p><p title = \'>\' id=x>Two</p>', ["One", "Two"]),
    ("<a href=/it's/>One</a> don't", ["One", "don't"]),
    ("<!-->One<!-- a > b -->Two<!doctype html>Three</3>Four", ["One", "Two", "Three", "Four"]),
    ("1 < 2 and <b>3</b><p class='cut o", ["1 < 2 and", "3"]),
    ('<svg class="icon"/>One<svg><text>no</text></svg>', ["One"]),
])
def test_faulty_markup_loses_no_text(html, want):
    assert sorted(page_text(html)) == sorted(want)


def test_omitted_end_tags():
    root = maintext.parse("<table><tr><td>a<p>b<td>c<tr><td>d</table><ul><li>e<ul><li>f</ul><li>g</ul>")
    path = lambda node: "" if node.parent is None else f"{path(node.parent)}/{node.tag}"
    found = {x: path(node) for node in maintext.elements(root) for x in node.items if isinstance(x, str)}
    assert found == {"a": "/table/tr/td", "b": "/table/tr/td/p", "c": "/table/tr/td", "d": "/table/tr/td",
                     "e": "/ul/li", "f": "/ul/li/ul/li", "g": "/ul/li"}


@pytest.mark.parametrize("part", ["<span>", "<p title='", '<p title="x>', "<b>x</i>", "<li>x", "<!x", "<x", "</p"])
def test_reading_a_page_takes_linear_time(part):
    start = time.perf_counter()
    maintext.elements(maintext.parse(part * 100_000))
    assert time.perf_counter() - start < 10


def test_articles_are_learned_from_pages_without_article_elements(spark):
    page = ("<body><div class='nav'><a href=/>Home</a></div><div class='content'><p>{0}, and more.</p><p>{1}, and the end.</p></div>"
            "<div class='footer'><p>About us</p></div></body>")
    pages = spark.createDataFrame([(i, page.format(prose(i, 30), prose(i + 99, 30))) for i in range(60)], "page_id int, html string")
    texts = pages.select("page_id", maintext.main_text(F.col("html"), maintext.train(pages)).alias("text")).collect()
    assert {r.page_id: r.text for r in texts} == {i: f"{prose(i, 30)}, and more.\n{prose(i + 99, 30)}, and the end." for i in range(60)}


def test_lowest_hashes_are_those_of_the_whole_table(spark):
    rows = spark.range(3000).select(F.xxhash64("id").alias("h"), "id")
    want = sorted((r.h, r.id) for r in rows.collect())
    assert [tuple(r) for r in sampling.lowest_hashes(rows, 20, 3000)] == want[:20]
    rare = rows.where("id % 100 = 0")
    assert [tuple(r) for r in sampling.lowest_hashes(rare, 20, 3000)] == [r for r in want if r[1] % 100 == 0][:20]
    assert len(sampling.lowest_hashes(rare, 50, 3000)) == 30 and sampling.lowest_hashes(rare.limit(0), 5, 0) == []
