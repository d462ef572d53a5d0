"""Corpus operators on small rows, against brute force, exact round trips and
held-out accuracy.  All texts, pages and credentials here are made up for the
tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (credentials, decontamination, language, mixing, near_duplicates, page_text, quality,
                           snapshots, token_counts, token_files)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, key string"


def frame(spark, rows):
    """Documents with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, lang, source, 0, "x", "y", "z") for i, t, lang, source in rows], SCHEMA)


def texts(spark, *values):
    return frame(spark, [(i, text, "en", "a") for i, text in enumerate(values)])


def by_id(df):
    return {row[0]: row for row in df.collect()}


WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("ba", "de", "fi", "go", "hu", "st", "tr")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", prose(rng, 6000)]
    for _ in range(6):
        base = prose(rng, 80).split()
        for changes in (0, 0, 1, 1, 2, 3, 4, 5, 8, 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append(" ".join(copy).upper() if changes == 2 else " ".join(copy))
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = by_id(near_duplicates.near_duplicates(texts(spark, *rows)))
    assert [found[i].component_id for i in range(len(rows))] == group
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())


def test_blocks_find_the_same_links(monkeypatch, spark):
    rng = random.Random(4)
    base = prose(rng, 60)
    rows = [base + " " + prose(rng, 3) for _ in range(20)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 200)
    assert {r.component_id for r in near_duplicates.near_duplicates(texts(spark, *rows)).collect()} == {0}


def test_exact_copies(spark):
    df = texts(spark, None, "", "Abc", "aBC", "abc ", "É", "é", "abc", None)
    found = by_id(snapshots.exact_duplicates(*(snapshots.digests(df).where(F.col("id") % 2 == k) for k in (0, 1))))
    assert [found[i].keep_id for i in range(9)] == [8, 8, 7, 7, 4, 5, 6, 7, 8]
    assert [found[i].group_size for i in range(9)] == [3, 3, 3, 3, 1, 1, 1, 3, 3]
    assert found[2].digest == hashlib.sha256(b"abc").hexdigest()
    none = snapshots.digests(df.limit(0))
    assert snapshots.exact_duplicates(none, none).count() == 0


def test_copies_equal_brute_force_and_reuse_the_snapshot(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    rows = [(rng.randrange(80) if i % 9 else None, rng.choice([None, "", "A b", "a B", "a", "b", "c", "D", str(i)])) for i in range(120)]
    earlier, later = (snapshots.digests(frame(spark, [(i, text, None, None) for i, text in part])) for part in (rows[:70], rows[70:]))
    snapshots.write_snapshot(earlier, f"{tmp_path}/first")
    monkeypatch.setattr(snapshots, "build_filters", None)  # no filter is built for a stored snapshot
    monkeypatch.setattr(snapshots, "SHARD", 7)
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").lower(), []).append(i)
    expected = []
    for i, text in rows:
        ids = groups[(text or "").lower()]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").lower().encode()).hexdigest()))
    found = snapshots.exact_duplicates(earlier, later, f"{tmp_path}/first").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_equal_digests_do_not_join_different_texts(spark):
    def forced(*rows):  # made up for the test: all digests are the same
        return spark.createDataFrame(rows, "id long, text string").withColumn("digest", F.lit("ab" * 32))

    apart = by_id(snapshots.exact_duplicates(forced((1, "x")), forced((2, "y"))))
    assert [tuple(apart[i])[1:4] for i in (1, 2)] == [(1, 1, True), (2, 1, True)]
    alike = by_id(snapshots.exact_duplicates(forced((1, "x")), forced((2, "x"))))
    assert [tuple(alike[i])[1:4] for i in (1, 2)] == [(2, 2, False), (2, 2, True)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 50_000])
def test_fuse_filter_knows_every_member(size):
    np = pytest.importorskip("numpy")
    keys = np.random.RandomState(size).randint(0, 1 << 60, size)
    made = snapshots.FuseFilter.build(keys)
    assert made.may_hold(keys).all()
    others = np.random.RandomState(size + 1).randint(0, 1 << 60, 20_000)
    assert made.may_hold(others).mean() < 0.02 or size == 0


def test_leaks_with_changed_slots(spark):
    item = "a farmer named Anna sells 12 apples for 3 euros and then buys 12 pears while Anna waits near the gate"
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    changed = item.replace("12", "45").replace("Anna", "Berta").replace("3 euros", "8 dollars")
    mixed = item.replace("sells 12", "sells 45")  # the repeated number no longer agrees
    rows = ["before it. " + item + " and after", "so " + changed + " indeed", mixed, "a farmer sells apples", None, ""]
    found = {(r.doc_id, r.item_id): r.altered for r in decontamination.find_leaks(texts(spark, *rows), bench).collect()}
    assert found == {(0, 7): False, (1, 7): True}
    assert decontamination.find_leaks(texts(spark, *rows), bench.limit(0)).count() == 0


#: Made up for the tests: 41 words, with "3 hours" near the start and near the end.
LONG_ITEM = ("a small ferry needs 3 hours to cross the wide bay when the wind is calm and the captain keeps a steady course "
             "along the coast but on the way back it waits 3 hours near the old harbour wall")


def test_leaks_of_partial_items(spark):
    bench = spark.createDataFrame([(7, LONG_ITEM)], "item_id long, text string")
    excerpt = " ".join(LONG_ITEM.split()[:28])
    rows = [excerpt, excerpt + " and nobody there has ever seen such a thing before or since that day in May"]
    found = {r.doc_id: r.altered for r in decontamination.find_leaks(texts(spark, *rows), bench).collect()}
    assert found == {0: False, 1: False}


def test_leaks_with_words_put_in(spark):
    bench = spark.createDataFrame([(7, LONG_ITEM)], "item_id long, text string")
    words = LONG_ITEM.split()
    one_more = " ".join(words[:20] + ["really"] + words[20:])
    rows = [one_more, one_more.replace("3 hours", "5 days"), one_more.replace("3 hours", "5 hours", 1),
            " ".join(words[:15]) + " other" * 200 + " " + " ".join(words[26:])]
    found = {r.doc_id: (r.altered, r.coverage) for r in decontamination.find_leaks(texts(spark, *rows), bench).collect()}
    windows = len(words) - 7
    assert found == {0: (False, (windows - 7) / windows), 1: (True, (windows - 7) / windows)}


def test_leaks_with_longer_names(spark):
    item = ("every morning the baker Anna puts 40 loaves on the shelf by the window and in the evening "
            "the neighbours of Anna carry the last 6 of them home to their children")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_leaks(texts(spark, item.replace("Anna", "Mary Ann")), bench).collect()
    assert [(r.item_id, r.altered) for r in found] == [(7, True)]


def test_leaks_with_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    bench = spark.createDataFrame([(7, item), (8, "Paris lies on which river"), (9, "1 2 3 4 5 6 7 8 9")],
                                  "item_id long, text string")
    changed = item.replace("Tom", "Anna").replace("5", "7").replace("3", "4")
    rows = [changed, "question: " + changed, changed.replace("Anna", "Berta", 1), "question: Paris lies on which river",
            "PARIS LIES ON WHICH RIVER", "2 3 4 5 6 7 8 9 10 11 12", "so 1 2 3 4 5 6 7 8 9"]
    found = {(r.doc_id, r.item_id): r.altered for r in decontamination.find_leaks(texts(spark, *rows), bench).collect()}
    assert found == {(0, 7): True, (1, 7): True, (3, 8): False, (4, 8): False, (5, 9): False, (6, 9): False}


def test_leaks_of_short_and_repeated_items(spark):
    first, second = LONG_ITEM, "seven quiet painters carry their ladders over the bridge before the rain begins at noon"
    bench = spark.createDataFrame([(7, first), (7, second), (8, "What is salt?")], "item_id long, text string")
    rows = [second, first, "what is salt", "Quiz\n what is SALT \nend", "nobody asks what is salt here"]
    df = texts(spark, *rows).union(frame(spark, [(9, first[:90], "en", "a"), (9, first[90:], "en", "a")]))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(df, bench, covered=0.6).collect()}
    assert found == {(0, 7), (1, 7), (2, 8), (3, 8)}


def test_exact_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [prose(rng, rng.randint(5, 30)) for _ in range(30)]
    rows = [" ".join(rng.choice([prose(rng, rng.randint(1, 20)), rng.choice(items)]) for _ in range(4)) for _ in range(60)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(texts(spark, *rows), bench, covered=1.0).collect()}
    assert found == {(i, j) for i, row in enumerate(rows) for j, item in enumerate(items) if f" {item} " in f" {row} "}


def test_decontamination_runs_no_python(spark):
    plan = decontamination.benchmark_leaks(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_credentials(spark):
    access, key = "AKIA" + "Q7" * 8, "abcdEFGH12" * 4
    rows = [f'pässword = "hunter2hunter2" Api-Key api_key: short token=token=abcdefgh1', f"{access} then {key} at https://x.example/a",
            key + " alone at https://x.example/a", "0f" * 16 + "g", None, "",
            access + " " * 900 + key]
    found = by_id(credentials.scan_credentials(texts(spark, *rows)))

    def spans(i):
        return [(credentials.KINDS[s.kind], rows[i][s.start:s.end]) for s in found[i].spans]

    assert spans(0) == [("assign", "token=token=abcdefgh1")]
    assert spans(1) == [("access", access), ("key", key), ("endpoint", "https://x.example/a")]
    assert spans(2) == [] and found[4].spans == [] and found[5].spans == []
    assert spans(3) == [("hex", "0f" * 16)]
    assert spans(6) == [("access", access)]


def test_linked_parts_equal_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        starts = [rng.randrange(300) for _ in range(rng.randrange(9))]
        spans = sorted((start, rng.randrange(6), start + rng.choice([1, 5, 20, 150])) for start in starts)

        def others(i, kinds):
            return any(kind in kinds and max(start - spans[i][2], spans[i][0] - end) <= 30
                       for j, (start, kind, end) in enumerate(spans) if j != i)

        needs = {3: [(1, 5)], 4: [(1, 5), (0, 2, 3)], 5: [(0, 2, 3)]}
        expected = [span for i, span in enumerate(spans) if all(others(i, kinds) for kinds in needs.get(span[1], []))]
        assert credentials.link_parts(spans, scope=30) == expected


def test_credentials_of_repeated_rows_stay_apart(spark):
    # Made up for the test: no real identifiers or keys.
    access, key = "AKIA" + "Q7" * 8, "abcdEFGH12" * 4
    rows = [(1, access), (1, key), (None, f"user: alice {key}"), (None, f"user: alice"), (2, access), (2, access),
            (3, f"token={'x' * 300}{'0f' * 16}{'y' * 300} {access} db://x.example/a")]
    found = credentials.scan_credentials(frame(spark, [(i, text, None, None) for i, text in rows])).collect()
    kinds = [(row.doc_id, [credentials.KINDS[s.kind] for s in row.spans]) for row in found]
    assert sorted(kinds, key=str) == sorted([(1, ["access"]), (1, []), (None, ["user", "key"]), (None, []), (2, ["access"]),
                                             (2, ["access"]), (3, ["assign", "hex", "access", "endpoint"])], key=str)


def test_secret_counts_and_digest(spark, tmp_path):
    text = f"é password = 'hunter2hunter2' {'0f' * 16} AKIA{'Q7' * 8}"  # made up for the test
    texts(spark, text, None).write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(credentials.document_secrets(spark, str(tmp_path)))
    spans = "assign:2:28,hex:30:62,access:63:83"
    assert tuple(found[0]) == (0, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(found[1]) == (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_sources_come_near_their_targets(spark):
    found = mixing.document_mix(spark, data_dir("sf0.01")).join(
        spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "source"), "doc_id")
    totals = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert totals and all(abs(row.taken - row.target) <= 0.02 * row.target for row in totals)


def test_mix_fills_targets_up_to_the_limit(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 1000), ("d", 500), (None, 0)]
    df = spark.createDataFrame(sizes, "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(df).collect()}
    weights, total, open_sources = dict(zip([s for s, _ in sizes], (5, 2, 1, 5, 2))), 1.5 * 2510, dict(sizes)
    expected = {}
    while True:  # share, cut, share the rest again
        level = total / sum(weights[s] for s in open_sources)
        full = [s for s, n in open_sources.items() if level * weights[s] > 2 * n]
        if not full:
            break
        for source in full:
            expected[source] = 2.0 * open_sources.pop(source)
            total -= expected[source]
    expected |= {s: level * weights[s] for s in open_sources}
    assert found == pytest.approx(expected)


def test_mix_emits_what_it_counts(spark):
    df = frame(spark, [(i, "w " * (i % 7), "en", "ab"[i % 2] if i % 5 else None) for i in range(300)] + [(None, None, None, None)])
    counted = mixing.with_copies(df)
    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns
    assert mixed.count() == counted.agg(F.sum("copies")).first()[0]
    assert counted.where("copies > 2").count() == 0
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_root):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = ["Hello, World!\nIt's  fine", None, "", "naïve Ünï ΣΑΣ 123", "<|endoftext|> x", "tab\tand space", "z" * 5000]
    files = token_files.write_token_files(texts(spark, *rows), tmp_root, path)
    files = spark.createDataFrame(files.collect(), files.schema)
    found = by_id(token_files.read_token_files(files, tmp_root))
    plain, start = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    import zlib

    for i, text in enumerate(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)


def test_damaged_records_are_refused():
    import io

    record = bytearray(token_files.frame(b"abcdef"))
    assert token_files.read_record(io.BytesIO(record)) == b"abcdef"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_files.read_record(io.BytesIO(record))


def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    words = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0)] + list(words.items())
    exact = Tokenizer(models.Unigram(pieces, 0, False))
    counter, rng = token_counts.PieceCounter(words), random.Random(5)
    ties = token_counts.PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0})
    tied = Tokenizer(models.Unigram([("<unk>", -9.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0)], 0, False))
    for _ in range(300):
        text = " ".join("".join(rng.choice("abcdefghilmnoprstuéñ.,") for _ in range(rng.randrange(1, 14))) for _ in range(5))
        assert counter.count(text, {}) == len(exact.encode("▁" + text.replace(" ", "▁")).ids)
        short = "".join(rng.choice("ab") for _ in range(9))
        assert ties.chunk(short) == len(tied.encode(short).ids)
    assert counter.count(None, {}) == counter.count("", {}) == 0


def test_pages():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Top</header>
      <nav><a href=x>Menu</a></nav><div class="cookie-notice"><div>We</div> use</div><article><h1>Head &amp; more</h1>
      <p>One <b>two</b>\n&nbsp; three<br>four<p>Five<aside>Side</aside></article>
      <section id="comments"><article>Me too</article></section><form>Send</form><footer>&copy;</footer></body>"""
    assert page_text.page_blocks(page) == (["Head & more", "One two three four", "Five"], True)
    assert page_text.page_blocks("") == ([], False)
    assert page_text.page_blocks("<div class='ad'>never closed<article><p>Text < 5") == (["Text < 5"], True)
    assert page_text.page_blocks("<p>if x < 3 then the pump stops") == (["if x < 3 then the pump stops"], False)
    assert page_text.page_blocks("<p>cut off <a href='x") == (["cut off"], False)


def test_hiding_elements_without_end_tag():
    for part, kept in [
        ("<ul><li class='related'>r<li>keep</ul><p>z</p>", ["keep", "z"]),
        ("<ul><li class='related'>r<ul><li>s<li>t</ul>u<li>keep</ul>z", ["keep", "z"]),
        ("<ul><li class='related'>r</ul>z", ["z"]),
        ("<ul><li class='related'><ul><li>s</li></ul></li><li>keep</li></ul>z", ["keep", "z"]),
        ("<p class='ad'>r <b>s</b><p>keep", ["keep"]),
        ("<p class='ad'>r</p>keep", ["keep"]),
        ("<table><tr><td class='ad'>r<td>keep<tr class='ad'><td>s<td>t<tr><td>too</table>z", ["keep", "too", "z"]),
        ("<dl><dt class='ad'>r<dd>keep</dl>z", ["keep", "z"]),
        ("<div class='user-comments'><div>r</div></div><div class='comment-body'>s</div>z", ["z"]),
    ]:
        assert page_text.page_blocks(f"<article>{part}</article>") == (kept, True), part


def test_names_hide_no_text():
    assert page_text.page_blocks('<article class="post comments-open"><p>Text</article>') == (["Text"], True)
    assert page_text.page_blocks('<article class="search"><h2 class="banner">Head</h2><p>Text</article>') == (["Head", "Text"], True)
    page = """<body class="no-sidebar"><section id="related-work"><h2 id="search">Methods</h2><p>Text</section>
      <div class="wide sidebar">Side</div><div class="cookie-banner">We</div></body>"""
    assert page_text.page_blocks(page) == (["Methods", "Text"], False)


def test_repeated_runs_leave_unmarked_pages(spark):
    shared = "you are reading the daily paper of our small town"
    pages = spark.createDataFrame(
        [(i, f"http://h{i // 3}.example/{i}", f"<div>{shared}</div><div>{i} has own words {i * 7}</div>") for i in range(4)]
        + [(8, "http://h9.example/", "<article><h1>Head</h1><p>One<br>two</p></article>"), (9, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_page_text(pages).collect()}
    assert found[0] == "0 has own words 0" and found[2] == "2 has own words 14"
    assert found[3].startswith(shared) and found[9] == ""
    assert found[8] == "Head\n\nOne two"


def test_articles_under_several_addresses_stay(spark):
    article = "the old mill by the river was sold to a young couple last week"
    quote = "we will never give up this mill said the mayor"
    blocks = [[article], [article], [article], [article, "Print view"]] + [[f"{n} hears: {quote} and leaves {n}"] for n in "abcd"]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", "".join(f"<div>{x}</div>" for x in page))
                                   for i, page in enumerate(blocks)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_page_text(pages).collect()}
    assert found == {i: "\n\n".join(page) for i, page in enumerate(blocks)}


def test_notices_in_most_articles_of_a_host_go(spark):
    notice = "sign up for our weekly letter and be the first to know"
    shared = "the old mill by the river was sold to a young couple last week"
    texts = [[f"Report {i}", *([shared] if i < 10 else []), f"End {i}"] for i in range(20)]
    pages = spark.createDataFrame(
        [(None if i < 2 else 7, f"http://{host}.example/{i}", "<article>" + "".join(f"<p>{x}</p>" for x in [*text, notice]) + "</article>")
         for host, count in (("large", 20), ("small", 9)) for i, text in enumerate(texts[:count])]
        + [(8, f"http://copies.example/{i}", f"<main>{notice}</main>") for i in range(20)], "page_id long, url string, html string")
    found = {r.url: r.text for r in page_text.extract_page_text(pages).collect()}
    assert found == {**{f"http://large.example/{i}": "\n\n".join(x) for i, x in enumerate(texts)},
                     **{f"http://small.example/{i}": "\n\n".join([*x, notice]) for i, x in enumerate(texts[:9])},
                     **{f"http://copies.example/{i}": notice for i in range(20)}}


def test_language_of_unseen_documents(spark):
    found = language.document_languages(spark, data_dir("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right, total = found.join(truth, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.98 * total
    model = language.fit_language_model(frame(spark, [(1, "the cat", "en", None), (2, "le chat", "fr", None), (3, None, None, None)]))
    odd = by_id(language.identify_language(texts(spark, None, "", "12 ²!", "the", "CHAT"), model))
    assert [odd[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    untaught = language.fit_language_model(texts(spark).limit(0))
    assert language.identify_language(texts(spark, "a"), untaught).first().lang_pred == "und"


def test_quality_of_unseen_documents(spark):
    folder = data_dir("sf0.1")
    found = quality.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, total = found.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert right >= 0.95 * total
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    rows = texts(spark, "a", None, "")
    assert {r.score for r in quality.score_quality(rows, quality.fit_quality_model(rows, labels)).collect()} == {1.0}
