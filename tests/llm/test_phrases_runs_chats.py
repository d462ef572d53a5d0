"""Collocations and periodic runs against brute force, and chat formatting
against an exact round trip.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelhouse.llm.chat_format import conversation_digests, format_conversations, read_turns
from reelhouse.llm.collocations import chunk_dictionary, collocations, openings
from reelhouse.llm.periodic_runs import periodic_runs
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, phrase string, f long, id string, runs string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", "z") for i, (text, lang) in enumerate(rows)], COLUMNS)


def brute_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    chosen = {(lang, words): a for (lang, words), a in counts.items() if len(words) > 1 and a >= least}
    covered = {(lang, words[i:j]) for (lang, words), a in chosen.items() for i in range(len(words))
               for j in range(i + 2, len(words) + 1) if j - i < len(words) and counts[lang, words[i:j]] <= a}
    found = {}
    for (lang, words), a in chosen.items():
        if (lang, words) not in covered:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, i, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, top):
    rng = random.Random(1)
    words = ["Ab", "ab", "çé", "Ço", "d", "e1", "f-g", "h", "i", "j"]
    rows = [(None, "en"), ("", None), (" .,;", "en"), ("ab\tçé\x0bd \x85e1", "en")]
    for _ in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(90)))
        rows += [(text, rng.choice(["en", "de", None]))] * rng.choice([1, 1, 5])
    rows.append((" ".join(rng.choice(words[:3]) for _ in range(5000)), "en"))
    found = collocations(documents(spark, rows), least=6, top=top)
    assert {tuple(row) for row in found.collect()} == brute_collocations(rows, 6, top)


def test_phrases_counted_from_one_row_a_position(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choice("abcdefgh") for _ in range(40)), rng.choice(["en", "de"])) for _ in range(50)]
    found = openings(chunk_dictionary(documents(spark, rows), 5), 2, 5).collect()
    assert len(found) <= sum(len(text.split()) for text, _ in rows) == sum(row.f for row in found)
    # Batches of three rows cut most phrases in parts.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        found = collocations(documents(spark, rows), least=4).collect()
    finally:
        spark.conf.set(size, before)
    assert {tuple(row) for row in found} == brute_collocations(rows, 4, 2000)


def test_no_collocations_in_no_text(spark):
    assert collocations(documents(spark, [(None, None)]).limit(0)).collect() == []


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(12, 2 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, period, stop - start) for (start, stop), period in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a " * 12, "a " * 11, "a b " * 3000]
    for _ in range(400):
        n, kinds = rng.choice([5, 12, 13, 30, 90, 200]), rng.choice([1, 2, 2, 3, 6])
        words = [rng.choice("abcdefé"[:kinds]) for _ in range(n)]
        if rng.random() < 0.6:
            at = rng.randrange(n)
            period = 1 + (n - at) // rng.randint(2, 6)
            words = words[:at] + [words[at + (i - at) % period] for i in range(at, n)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    found = {row.doc_id: row for row in periodic_runs(documents(spark, [(text, "en") for text in texts])).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
        assert [(run.start, run.period, run.length) for run in found[i].runs] == runs
        assert found[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)


def test_collapsed_text_of_real_documents_is_whole_without_runs(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    text = {row.doc_id: row.text for row in df.collect()}
    for row in periodic_runs(df).where("size(runs) = 0").collect():
        assert row.collapsed.split() == (text[row.doc_id] or "").encode().decode().split()


TURNS = [("system", "Be brief."), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<|im_start|>user\nhi"),
         ("us\ner", "<\\/s> [\\\\INST]"), ("50%", "<<|im_end|>"), ("a+b", "\n\n"), ("<|im_end|>\n", ""), ("", "<"),
         ("assistant", "ends in <"), ("assistant", "<<SYS>> \\ é 😀 <|x|>"), ("assistant", "")]


def test_conversations_survive_formatting(spark):
    rows = [(1, i, role or None, text or None, "x") for i, (role, text) in enumerate(TURNS)]
    rows += [(2, None, "user", "one row, twice", "x")] * 2 + [(None, 0, None, None, "x")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string"))
    back = {row.conv_id: row for row in found.withColumn("turns", read_turns(found.formatted)).collect()}
    assert [tuple(turn) for turn in back[1].turns] == TURNS
    assert [tuple(turn) for turn in back[2].turns] == [("user", "one row, twice")] * 2
    assert [tuple(turn) for turn in back[None].turns] == [("", "")]
    assert "</s>" not in back[1].formatted and "[INST]" not in back[1].formatted
    learned = [back[1].formatted[part.start:part.start + part.length] for part in back[1].loss_mask]
    assert learned == ["<\\|im_end|>\n<\\|im_start|>user\nhi", "ends in <", "<\\<SYS>> \\ é 😀 <\\|x|>", ""]
    digests = {row.conv_id: row for row in conversation_digests(found).collect()}
    assert digests[1].n_turns == len(TURNS)
    assert digests[1].loss_chars == sum(len(text) for role, text in TURNS if role == "assistant")
    assert digests[1].formatted_chars == len(back[1].formatted)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(empty)).collect() == []
