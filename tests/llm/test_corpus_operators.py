"""Each corpus operator against a plain reading of what it should return.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weathervane.llm import (byte_bpe, fingerprints, jaccard_join, language_id, license_scan, line_rules, packing,
                             sharding, token_counts, toxicity)
from weathervane.llm.license_texts import LICENSE_TEXTS

ODD = ["", None, " ", "a", "a  b", " x\n\ny ", "one two\tthree", "<|endoftext|>", "a<|endoftext|> b", "▁x ▁", "été 漢字 😀",
       "it's 12½ !!", "\x00\x1c", "word " * 3000, "z" * 5000, "a", "a"]


def table(spark, texts, first_id=0):
    """Documents with ids in order and an extra column whose name the operators use themselves."""
    rows = [(i, t, "extra") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + rng.choice("aeiou") for _ in range(n))


def test_token_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = by_id(token_counts.count_tokens(table(spark, ODD), max_tokens=4000))
    for i, text in enumerate(ODD):
        n = len(model.encode(text or ""))
        assert (got[i].n_tokens, got[i].over_limit, got[i].n_bytes) == (n, n > 4000, len((text or "").encode()))


def test_encoding_equals_the_library_and_decodes_back(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = byte_bpe.encode_documents(table(spark, ODD))
    decoded = by_id(byte_bpe.decode_documents(encoded))
    for i, row in by_id(encoded).items():
        assert row.ids == library.encode(ODD[i] or "", add_special_tokens=False).ids
        assert decoded[i].text == (ODD[i] or "")


def test_packing_places_every_token_once(spark):
    texts = ODD + [prose(i, 40 * i) for i in range(40)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        end = 0
        for start, length, total in sorted(pieces[i]):
            assert start == end and length > 0
            end += length
        assert end == total == len(library.encode(text or "", add_special_tokens=False).ids) + 1
    fill = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        fill += end
    assert fill > 0.95 * 256 * len(sequences)


def test_line_rules(spark):
    good = "\n".join(prose(i, 30).capitalize() + "." for i in range(4))
    menu = "Home | News | Sport | Contact"
    texts = [good, good + "\n" + menu + "\nAll rights reserved.", "\n".join([menu] * 30), good[:60], None, "",
             "same three words " * 40, good + "\n" + "\n".join(f"%%% {w}!! ###" for w in prose(9, 60).split())]
    got = by_id(line_rules.apply_rules(table(spark, texts)))
    assert [got[i].kept for i in range(len(texts))] == [True, True, False, False, False, False, False, False]
    assert got[1].clean_text == good
    assert got[2].n_dup_lines == 29 and got[2].n_symbols == 90
    assert got[6].n_repeat_words == 120 and got[6].base_failed
    assert line_rules.keep_clean(table(spark, texts)).columns == ["doc_id", "text", "a"]


def test_repeated_words_by_brute_force():
    rng = random.Random(2)
    for _ in range(500):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 12))]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert line_rules.repeated_words(words) == len(inside)


def test_near_duplicates_by_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "One two", "three"] + [prose(i, 60) for i in range(20)]
    base = prose(99, 80).split()
    for _ in range(60):  # one large family whose members are not all alike
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice("pq rs tu".split())
        texts.append(" ".join(words))
    texts += [texts[7], texts[7] + " more words at the end"]
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = by_id(jaccard_join.near_duplicates(table(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_families_without_a_typical_member(spark, monkeypatch):
    """A chain of texts, each similar only to its neighbours, and copies of both ends: every block meeting counts."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    words = prose(12, 60).split()
    chain = [" ".join(words)]
    for i in range(40):
        words[(i * 13) % 60] = f"new{i}"
        chain.append(" ".join(words))
    texts = chain + [chain[0] + f" tail{i}" for i in range(25)] + [chain[-1] + f" end{i}" for i in range(25)]
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    ids = {t: i for i, t in enumerate(texts)}
    links = jaccard_join._family_links(table(spark, texts)).collect()
    name = {jaccard_join.group_of(jaccard_join.shingle_set(t)): i for t, i in ids.items()}
    linked = list(range(len(texts)))
    for a, b in links:
        old, new = max(linked[name[a]], linked[name[b]]), min(linked[name[a]], linked[name[b]])
        linked = [new if c == old else c for c in linked]
    assert linked == component


def test_repeated_rows_keep_the_links_of_a_large_family(spark):
    texts = [prose(99, 80)]
    for i in range(30):  # two changed words leave a similarity of 0.77 to the first text
        words = texts[0].split()
        words[10 + i], words[45 + i] = f"one{i}", f"other{i}"
        texts.append(" ".join(words))
    docs = table(spark, texts)
    rows = jaccard_join.near_duplicates(docs.union(docs)).collect()
    assert [r.component_id for r in rows] == [0] * 62


def test_one_row_is_kept_of_each_family(spark):
    first, clean, nameless = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, first), (1, first), (2, first + " more"), (2, clean), (None, first), (None, nameless), (None, nameless),
            (3, ""), (3, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(map(tuple, jaccard_join.keep_one_of_each(docs).collect()))
    assert kept == Counter([(1, first), (2, clean), (None, nameless), (3, ""), (3, ""), (None, None)])


def test_license_notices(spark):
    filler = prose(3, 20)
    apache = ("Licensed under the Apache License, Version 2.0; you really may not use this file except in compliance "
              "with the License")
    texts = [filler, f"{filler} MIT license, CC-BY and mit LICENSE", apache, None, "", "mit", "gnu general public",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU will",
             "This program is free software: you can redistribute it and/or modify it under the terms of my own will"]
    got = by_id(license_scan.scan_licenses(table(spark, texts)))
    assert [got[i].n_base for i in range(8)] == [0, 3, 1, 0, 0, 0, 0, 0]
    assert (got[1].first_word, got[1].last_word, got[1].base_labels) == (20, 25, "cc-by,mit")
    assert got[2].labels == "apache" and got[0].labels == "" and got[0].first_word is None
    assert got[7].base_labels == "" and got[7].labels == "gpl" and 0.6 <= got[7].score < 1
    assert got[8].labels == ""  # 16 of the notice's 28 word pairs are less than 60 %
    assert [got[i].n_words for i in (0, 3, 4, 5)] == [20, 0, 0, 1]


def test_license_spans_are_verified(spark):
    whole = {label: text.split() for label, text in LICENSE_TEXTS.items()}
    filler = prose(5, 30)
    cut = lambda label, start, end: f"{filler} {' '.join(whole[label][start:end])} {filler}"
    texts = [filler + " creative commons" * 50, "the software is provided " * 200, cut("mit", 60, 110), cut("bsd", 120, 175),
             cut("bsd", 120, 135), cut("apache", 30, 75), (filler + " ") * 2000 + cut("isc", 0, 99)]
    texts += [" ".join(words) for words in whole.values()]
    got = by_id(license_scan.scan_licenses(table(spark, texts)))
    assert [got[i].labels for i in range(len(texts))] == ["", "", "mit", "bsd", "", "apache", "isc", *whole]


def test_license_phrases_by_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["GNU", "general", "public", "license", "Apache", "cc", "by", "mit"])
                      for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += ["gnu general public license apache license mit license"] * 2
    got = by_id(license_scan.scan_licenses(table(spark, texts)))
    for i, text in enumerate(texts):
        words = text.lower().split()
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert got[i].n_base == len(places)
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert (got[i].first_word, got[i].last_word) == (min(places)[0] if places else None, max(places)[0] if places else None)


def test_fingerprints_estimate_resemblance(spark):
    words = [prose(i, 900).split() for i in range(4)]
    texts = [" ".join(words[0]), " ".join(words[0][:600] + words[1][:300]), " ".join(words[0]), "", None, "a b", "é" * 7]
    docs = table(spark, texts)
    got = by_id(fingerprints.fingerprint_edits(docs))
    assert got[0].fingerprint == got[2].fingerprint != got[1].fingerprint
    exact = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts[:2]]
    assert abs(got[0].near_next - len(exact[0] & exact[1]) / len(exact[0] | exact[1])) < 0.15
    assert abs(got[0].n_shingles / len(exact[0]) - 1) < 0.3
    edited = F.sha2(F.lit("é" * 4 + texts[0][:3]), 256)  # the last document is followed by the first
    assert got[6].edited_sha256 == spark.range(1).select(edited).first()[0]
    sketched = docs.where("doc_id < 2").select(F.lit(1).alias("part"), fingerprints.sketch(F.col("text")).alias("sketch"))
    parts = [r.sketch for r in sketched.collect()]
    assert fingerprints.sketch_groups(sketched, "part").first().sketch == sorted({*parts[0], *parts[1]})[:128]


@pytest.mark.parametrize("ids", [range(40), [i * i * 10 ** 12 for i in range(40)], [None, None, 3, 3] + [7] * 30 + [9]])
def test_edited_texts_by_brute_force(spark, monkeypatch, ids):
    """However ids are spread over buckets, the next document is found."""
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 6)
    rng = random.Random(6)
    rows = sorted(((i, prose(rng.random(), rng.randint(0, 30))) for i in ids), key=lambda r: (r[0] is not None, r))
    want = Counter()
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        want[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = fingerprints.fingerprint_edits(docs).select("doc_id", "n_chars", "edited_sha256")
    assert Counter(map(tuple, got.collect())) == want


def test_frequent_words_of_several_tokens_are_known_at_once(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = token_counts.frequent_word_lengths(table(spark, ["xqzvw and xqzvw", "and once", None]), model)
    assert known == {"xqzvw": len(model.encode("xqzvw")), "and": 1} and known["xqzvw"] > 1


def test_shards_are_contiguous_and_balanced(spark):
    texts = ODD[:12] + [prose(i, 5 + i) for i in range(200)]
    rows = sorted(sharding.shard_documents(table(spark, texts), 5).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, seen = Counter(), Counter()
    for r in rows:
        assert r.slot == seen[r.shard] and r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        seen[r.shard] += 1
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_toxic_passages(spark):
    texts = [prose(i, 80) + (" grobword" * 2 + " uglyword " + prose(i, 9) if i % 5 == 0 else "") for i in range(100)]
    docs = table(spark, texts + [None, "", "uglyword grobword"])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)], "doc_id long, toxic int")
    terms = toxicity.fit_terms(toxicity.training_sample(docs, labels, F.lit(True)))
    assert set(terms) == {b"grobword", b"uglyword"}
    got = by_id(toxicity.score_documents(docs, terms))
    assert [got[i].predicted for i in range(80, 103)] == [int(i % 5 == 0) for i in range(80, 100)] + [0, 0, 1]
    assert [(p.first, p.last) for p in got[85].passages] == [(80, 82)]


def test_top_segments_by_brute_force():
    def best_first(scores, lo, hi):
        spans = [(sum(scores[i:j + 1]), i, j) for i in range(lo, hi) for j in range(i, hi)]
        top = max(spans, default=(0, 0, 0))
        return [] if top[0] <= 0 else best_first(scores, lo, top[1]) + [top] + best_first(scores, top[2] + 1, hi)

    rng = random.Random(1)
    for _ in range(300):
        scores = [toxicity.CALM if rng.random() < 0.5 else rng.uniform(0.1, 2.5) for _ in range(rng.randint(1, 12))]
        got = toxicity.top_segments((i, s) for i, s in enumerate(scores) if s > 0)
        assert [x[1:] for x in got] == [x[1:] for x in best_first(scores, 0, len(scores))]


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": "ba la mi no".split(), "bb": "krz szt wro pch".split(), "cc": "ße ün öst eich".split()}
    rng = random.Random(7)
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 3)))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang) for i, lang in enumerate(sorted(syllables) * 40)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !?", None), (903, "jxq vvq qqxj " * 20, None),
           (904, "12 ½ ²", None), (905, "Ⅷ ① ٣", None), (906, "½ ba la", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    models = language_id.train(docs, F.col("doc_id") < 60)
    got = by_id(language_id.identify(docs, models))
    assert all(got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 904, 905, 906)] == ["und"] * 5 + ["aa"]
    assert not got[903].accepted
    assert language_id.keep_identified(docs, models).count() == len(rows) + 1


def test_texts_without_labels_have_no_language(spark):
    docs = table(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    models = language_id.train(docs, F.lit(True))
    assert [r[1:] for r in language_id.identify(docs, models).collect()] == [("und", 0.0, False)] * 2
    assert language_id.keep_identified(docs, models).count() == 0


def with_trained_models(use):
    """An operator that learns languages from the same documents, all of one language, before ``use``."""
    def operator(docs):
        docs = docs.withColumn("lang", F.lit("aa"))
        return use(docs, language_id.train(docs, F.lit(True)))
    return operator


@pytest.mark.parametrize("operator", [
    token_counts.count_tokens, byte_bpe.encoding_digests, packing.pack_documents, line_rules.apply_rules,
    jaccard_join.near_duplicates, license_scan.scan_licenses, fingerprints.fingerprint_edits, sharding.shard_documents,
    lambda docs: toxicity.score_documents(docs, {b"x": 3.0}),
    with_trained_models(language_id.identify), with_trained_models(language_id.keep_identified)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, ["x"]).where("doc_id < 0")).count() == 0
