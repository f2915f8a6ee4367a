"""The training-data operators against brute force, exact round trips and held-out labels.

All texts, pages, vectors and personal data here are made up for the tests.
"""

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import packing, personal_data, quality_model, quality_rules, repeats, sentencepieces, simhash, toxicity, vector_search, warc
from tillwise.llm.common import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdeéñ", k=random.randint(1, 7))) for _ in range(300)]


def sentence(n):
    return " ".join(random.choices(VOCABULARY, k=n))


SHARED = sentence(60)
TEXTS = [None, "", " \t\n", "one", "a b c  d <|endoftext|>", "▁x ▁▁ ý H̱ ΣΑΣ it's", sentence(9000),
         *(sentence(random.randint(1, 300)) for _ in range(40)), *(f"{sentence(30)}\n{SHARED}  {sentence(9)}" for _ in range(8))]
TEXTS += TEXTS[5:12] * 2  # copies


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with repeated rows, a null id and columns that clash with helper names."""
    rows = [(i, t, "en", "s", -1, "kept") for i, t in enumerate(TEXTS)]
    rows += [rows[9], (None, "no id", None, None, None, None)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row int, _chunk string").repartition(3), "texts")


@pytest.fixture(scope="module")
def rows(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_ids_and_decoded_texts_are_those_of_the_library(documents, rows):
    import sentencepiece
    model = sentencepieces.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = sentencepieces.decode(sentencepieces.encode(documents, model), model).collect()
    ids = [library.encode(t or "", add_eos=True) for _, t in rows]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == Counter((i, tuple(x), library.decode(x)) for (i, _), x in zip(rows, ids))


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(documents, rows):
    from tokenizers import Tokenizer
    model = Tokenizer.from_str(packing.tokenizer_file())
    model.encode_special_tokens = True
    found = packing.pack(packing.cut_documents(documents, packing.tokenizer_file())).collect()
    want = Counter()
    for i, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((i, n, s, np.array(ids[s:s + 2048], "<u4").tobytes()) for n, s in enumerate(range(0, len(ids), 2048)))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert len(sequences) <= -(-sum(r.length for r in found) // 2048) + 1


def test_lengths_that_fit_no_sequence_stay_unpacked(spark):
    found = packing.pack(spark.createDataFrame([(5,), (0,), (None,), (11,), (5,)], "length long"), 10).collect()
    assert sorted((r.length, r.sequence_id, r.offset) for r in found if r.sequence_id is not None) == [(5, 0, 0), (5, 0, 5)]
    assert len(found) == 5


def test_archives_return_every_page(spark, tmp_path):
    marked = "x" + warc.SEPARATOR.decode() + "".join(map(chr, random.sample(range(300, 50_000), 200)))
    pages = [(1, "http://a/\r\nb", "<p>same"), (7, None, "<p>same"), (7, None, "<p>same"), (3, "u", None), (4, "u", ""), (5, "u", marked), (None, "u", "z")]
    pages += [(100 + i, "http://a/b", f"<html><body>{sentence(40)}") for i in range(60)]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.read_archive(spark, path).collect()
    assert len(found) == len(pages)
    payloads = {r.record_id: bytes(r.payload).decode() for r in found if r.record_type == "response"}
    assert payloads["5"] == marked and payloads["7"] == "<p>same" and payloads["null"] == "z"
    assert sorted((r.record_id, r.refers_to, r.payload_bytes) for r in found if r.record_type == "revisit") == [("1", "7", 7), ("3", "4", 0)]


def test_rules_count_as_brute_force_and_keep_ordinary_texts(documents, rows):
    found = quality_rules.judge(stored(quality_rules.measured(documents), "counted")).collect()
    want = Counter()
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        many = Counter(windows)
        covered = {k + n for k, w in enumerate(windows) if many[w] > 1 for n in range(3)}
        want[i, len(words), sum(map(len, words)), len(covered)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in found) == want
    assert all(r.kept == (not r.base_failed) for r in found)


def test_symbols_beyond_what_is_usual_are_rejected(spark):
    texts = [(i, sentence(80), "en", "s") for i in range(300)] + [(999, " ".join(w + "###" for w in sentence(80).split()), "en", "s")]
    found = quality_rules.judge(stored(quality_rules.measured(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")), "counted"))
    assert [r.doc_id for r in found.filter("not kept").collect()] == [999]


def test_sources_full_of_symbols_are_rejected_and_those_with_some_are_kept(spark):
    spam = lambda: " ".join(w + "###" for w in sentence(80).split())
    texts = [("clean", sentence(80)) for _ in range(600)] + [("markup", sentence(80) + " #" * 18) for _ in range(250)]
    texts += [("mixed", spam() if i % 5 < 2 else sentence(80)) for i in range(300)] + [("spam", spam()) for _ in range(250)]
    df = spark.createDataFrame([(t, "en", s) for s, t in texts], "text string, lang string, source string")
    found = quality_rules.judge(stored(quality_rules.measured(df), "counted")).groupBy("source", "kept").count().collect()
    assert {tuple(r) for r in found} == {("clean", True, 600), ("markup", True, 250), ("mixed", True, 180), ("mixed", False, 120), ("spam", False, 250)}


def test_toxicity_sees_through_disguise_and_spares_exceptions(spark):
    texts = ["you IDI0T", "such а mоron", "the trash can is full", "", None, "idiotic"]  # the second has Cyrillic letters
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    lexicon = toxicity.learn_lexicon(df.limit(0).withColumn("label", F.lit(1)))
    scores = [r.toxicity for r in toxicity.score(df, lexicon).orderBy("i").collect()]
    assert min(scores[:2]) > toxicity.THRESHOLD and scores[2:] == [0.0] * 4


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.9), (quality_model.document_quality, "quality", 0.95)])
def test_held_out_labels_are_predicted(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    both = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert both.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_known_spans_and_values_behind_trusted_labels(spark):
    texts = [f"see contact: jo{i}@mail.example here" for i in range(8)]
    texts += ["é 1.2.3.4.5.6.7.300 +1 (22) 333-4444 or 4111 1111 1111 1111", "contact: 77-1234-X9 now", "time: 12:30:55", None, "a@b.c" + "d" * 50_000]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "_row int, text string, own string")
    found = personal_data.find_personal_data(df).withColumn("masked", personal_data.redact(F.col("own"), F.col("spans")))
    masked = {r._row: r.masked for r in found.collect()}
    assert masked[0] == "see contact: <email> here"
    assert masked[8] == "é <ip>.5.6.7.300 <phone> or <card>"
    assert (masked[9], masked[10], masked[11], masked[12]) == ("contact: <id> now", "time: 12:30:55", None, "<email>")


def test_labelled_values_are_taken_to_their_end(spark):
    values = ["1234-5678-X9", "12345678-9abc-4def-8123-456789abcdef", "20231234567A", "DE89 3704 0044 0532 0130 00", "AB 12 34 56 C",
              "030 - 1234567", "+1 (22) 333-4444", "1234 5678-x9", "12:30:55", "k1" * 300, "a.b/c?d=1"]
    df = spark.createDataFrame([(v, f'see id: {v}, or "id={v}" and more') for v in values], "value string, text string")
    for r in df.select("value", personal_data.announced_values(F.col("text")).alias("found")).collect():
        assert [f.value for f in r.found] == [r.value] * 2


def test_patterns_are_learned_from_values_found_behind_others(spark):
    rows = [("contact:", f"jo{i}@mail.example", True) for i in range(9)] + [("contact:", f"K-{i:05}", False) for i in range(50)]
    rows += [("member:", f"K-{i:05}", False) for i in range(70)] + [("my account is", f"K-{i:05}", False) for i in range(45, 75)]
    rows += [("colour:", f"jo{i}@mail.example", True) for i in range(6)] + [("colour:", f"red{i}", False) for i in range(9)]
    rows += [("one of the", f"jo{i}@mail.example", True) for i in range(6)] + [("one of the", f"2023-{i:05}", False) for i in range(9)]
    rows += [("order:", f"2024-{i:05}", False) for i in range(50)]
    found = personal_data.announcing_patterns(spark.createDataFrame(rows, "pattern string, value string, seed boolean"))
    assert {r.pattern for r in found.collect()} == {"contact:", "member:", "my account is"}


def test_identifiers_behind_words_that_announce_personal_data(spark):
    texts = [f"Hello, you can reach me at jo{i}@mail.example or later" for i in range(12)]  # makes "reach me at" a pattern
    texts += [f"reach me at X{i}-4455{i}. My passport number is X{i}-4455{i}, thanks" for i in range(6)]  # and so "passport number is"
    texts += ["é my passport number is C01X00T47.", "My Passport Number is 99 1234 567 and the lot number is C01X00T48", "the passport number is unknown in 2024"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("own", F.col("text"))
    masked = [r[1] for r in sorted(personal_data.find_personal_data(df).select("n", personal_data.redact(F.col("own"), F.col("spans"))).collect())]
    assert masked[0] == "Hello, you can reach me at <email> or later"
    assert masked[12:18] == ["reach me at <id>. My passport number is <id>, thanks"] * 6
    assert masked[18:] == ["é my passport number is <id>.", "My Passport Number is <id> and the lot number is C01X00T48", texts[20]]


def test_values_that_known_spans_overlap(spark):
    rng = random.Random(4)
    draw = lambda n: sorted((a, a + rng.randint(1, 9)) for a in rng.sample(range(400), n))
    known, values = draw(30), draw(60)
    df = spark.createDataFrame([([(a, 0, b, "ip") for a, b in known], [(a, "p", "x" * (b - a)) for a, b in values])],
                               f"k array<{personal_data.SPAN}>, v array<struct<start:int,pattern:string,value:string>>")
    got = {(r.start, r.end): r.seed for r in df.select(F.inline(personal_data.with_seeds(F.col("v"), F.col("k")))).collect()}
    assert got == {(a, b): any(c < b and d > a for c, d in known) for a, b in values}


def test_groups_of_near_duplicates(documents, rows):
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = {p: {p} for p in prints}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    ids = lambda p: [i for (i, _), q in zip(rows, prints) if q in group[p] and i is not None]
    want = Counter((i, p, min(ids(p), default=None)) for (i, _), p in zip(rows, prints))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents).collect()) == want


def test_links_reach_all_close_fingerprints():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 2**64, 3000, np.uint64)
    near = points[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64))
    every = np.unique(np.concatenate([points, near]))
    tree = simhash.tree(every, len(every), 500, 3, rng)
    linked = {frozenset(e) for _, shard in simhash.deal(every, tree, 3) for e in simhash.link(shard, 3)}
    assert all(frozenset((int(a), int(b))) in linked for a, b in zip(points[:900], near) if a != b)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    data[5:25] = data[4]  # ties
    odd = [(9000, None), (9001, [0.0] * 24), (9020, [float("nan")] * 24), (9040, [None] * 24)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.search(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for i in range(0, 3000, 20):
        scores = (data * data[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:20]
        hits += len(set(best) & set(found[i]))
    assert len(found) == 150 and hits / 3000 >= 0.9


def test_repeated_passages_go_where_they_occur_again(documents, rows):
    order = lambda i: -1 if i is None else i
    first, want = {}, Counter()
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in texts:
        for s in range(len(words) - 19):
            key = tuple(words[s:s + 20])
            first[key] = min(first.get(key, order(i)), order(i))
    for i, words in texts:
        gone, seen = set(), set()
        for s in range(len(words) - 19):
            key = tuple(words[s:s + 20])
            if first[key] < order(i) or key in seen:
                gone.update(range(s, s + 20))
            seen.add(key)
        want[i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = repeats.remove_repeats(documents).collect()
    assert Counter((r.doc_id, r.n_words, " ".join(WORD.findall(r.text or ""))) for r in found) == want
    assert sum(r.n_removed for r in found) > 400


def test_empty_tables(spark):
    none = stored(spark.createDataFrame([], "doc_id long, text string, lang string, source string"), "none")
    tokens = packing.cut_documents(none, packing.tokenizer_file())
    for df in (packing.pack(tokens), simhash.near_duplicates(none), repeats.remove_repeats(none), personal_data.find_personal_data(none),
               quality_rules.judge(stored(quality_rules.measured(none), "counted")),
               vector_search.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 5)):
        assert df.count() == 0


def test_texts_with_very_many_matches_take_seconds(spark):
    """A log of addresses, and a text full of phrases that are no insult."""
    addresses = [f"10.{i % 250}.{i // 250 % 250}.7" for i in range(60_000)]
    df = stored(spark.createDataFrame([("é " + " x ".join(addresses), "trash can " * 60_000)], "log string, phrases string"), "long")
    began = time.monotonic()
    spans, masked = df.select(personal_data.known_spans(F.col("log")).alias("s"), "log").select("s", personal_data.redact(F.col("log"), F.col("s"))).first()
    assert len(spans) == len(addresses) and masked == "é " + " x ".join(["<ip>"] * len(addresses))
    assert (spans[-1].start, spans[-1].end) == (len("é " + " x ".join(addresses)) - len(addresses[-1]), len("é " + " x ".join(addresses)))
    assert toxicity.score(df, {" trash ": 1.0}, "phrases", ("trash can",)).first().toxicity == 0
    assert time.monotonic() - began < 60


def test_overlapping_spans_are_masked_as_their_first(spark):
    spans = [(2, 0, 5, "a"), (4, 1, 9, "b"), (6, 0, 7, "c"), (9, 2, 10, "d"), (12, 0, 12, "e")]
    df = spark.createDataFrame([("0123456789ABCDE", spans), ("none", []), (None, [])], f"t string, s array<{personal_data.SPAN}>")
    assert [r[0] for r in df.select(personal_data.redact(F.col("t"), F.col("s"))).collect()] == ["01<a><d>AB<e>CDE", "none", None]
