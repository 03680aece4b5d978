"""The corpus operators against brute force, on small rows made up for the tests."""

import dataclasses
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import bpe, decontaminate, exact_dedup, features, lm_score, near_dedup, substring_dedup, token_files, toxicity
from starforge.llm import quality as quality_module
from starforge.llm.attention import Attention, score_sequences

SCHEMA = "doc_id long, text string, text_key string, row string"
BLANK_WORDS = re.compile("[^\x20\x09-\x0D]+")


def made_up_rows():
    """Documents with shared passages, copies, repeated rows, nulls, odd spaces and a long text."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, base = text(60), text(80)
    rows = [(i, text(pick.randint(1, 90))) for i in range(20)]
    rows += [(20 + i, f"{text(12)} {passage}\n{text(9)}") for i in range(6)]
    rows += [(30, base), (31, base.upper().replace("É", "é")), (32, base + " one more"), (33, base), (33, base)]
    rows += [(40, None), (41, ""), (None, text(30)), (None, None), (42, "  \n \t x"), (43, "a b"), (44, "same " * 70), (45, text(6000))]
    return [(i, t, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ordered(rows):
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def rank(doc_id):
    return (doc_id is not None, doc_id or 0)


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, largest[lower(t)], len(groups[lower(t)]), i == largest[lower(t)]) for i, t, *_ in rows]
    for digest_bytes in (16, 1):  # one byte makes chunks clash
        found = exact_dedup.exact_duplicates(docs, digest_bytes).select("doc_id", "keep_id", "group_size", "kept").collect()
        assert ordered(map(tuple, found)) == ordered(expected)
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_encoding_equals_the_library_and_decodes(docs, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    coder = bpe.BytePairs(bpe.read_vocabulary())
    odd = ["a  b", " \n \n x", "it's<|endoftext|> 12", "tail \n ", "漢字 é́", "a" * 5000]
    for text in [*odd, *(t or "" for _, t, *_ in rows)]:
        ids = coder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text
    found = bpe.encode_and_decode(docs, bpe.read_vocabulary()).select("text", "decoded_text").collect()
    assert all((r[0] or "") == r[1] for r in found)


def test_many_texts_decode_as_each_alone():
    coder = bpe.BytePairs(bpe.read_vocabulary())
    texts = [coder.encode(t).tolist() for t in ("", "plain words", "é中🙂", "")]
    for ids in (texts, [*texts, coder.encode("🙂").tolist()[:1], [0, 1]], []):
        flat = np.array([i for t in ids for i in t], np.int32)
        assert coder.decode_all(flat, np.cumsum([*map(len, ids)], dtype=np.int64)).to_pylist() == [*map(coder.decode, ids)]


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        spec = file.read()
    library, start, expected = Tokenizer.from_str(spec), 0, []
    for i, t, *_ in sorted(rows, key=lambda r: (rank(r[0]), r[1] or "")):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}", spec, file_tokens=500)
    found = [(r["doc_id"], r["start"], bytes(r["ids"])) for r in token_files.read_token_files(spark, f"file://{tmp_path}", manifest).collect()]
    assert manifest.count() > 3 and ordered(found) == ordered(expected)


def test_benchmark_windows(spark, docs, rows):
    passage = rows[20][1].split()
    items = [("b2", " ".join(passage[15:40])), ("b10", "a, B!"), ("b3", None), ("b4", "...")]
    windows = defaultdict(set)
    for item, text in items:
        words = [w.decode() for w in decontaminate.words_of((text or "").encode())]
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    expected = []
    for i, t, *_ in rows:
        words, hit, owners = [w.decode() for w in decontaminate.words_of((t or "").encode())], set(), set()
        for window, items_of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    owners |= items_of
        expected.append((i, len(words), len(hit), ",".join(sorted(owners))))
    table = spark.createDataFrame(items, "item_id string, text string")
    for shard_words in (1_000_000, 5):
        found = decontaminate.benchmark_spans(docs, table, shard_words=shard_words)
        found = found.select("doc_id", "n_words", decontaminate.words_hit(), "items").collect()
        assert ordered((*r[:3], ",".join(r[3])) for r in found) == ordered(expected)
    cleaned = decontaminate.remove_benchmark_passages(docs, table)
    assert cleaned.columns == docs.columns
    again = decontaminate.benchmark_spans(cleaned, table.where("item_id = 'b2'"))
    assert again.where("size(spans) > 0").count() == 0


def test_near_duplicates_are_components_of_links(docs, rows):
    def shingles(text):
        words = BLANK_WORDS.findall(lower(text))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    label = [i for i, _ in sets]
    for _ in rows:
        for a, (_, x) in enumerate(sets):
            near = [label[b] for b, (_, y) in enumerate(sets) if x and 100 * len(x & y) >= 75 * len(x | y) and label[b] is not None]
            label[a] = min(near, default=label[a])
    found = near_dedup.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(map(tuple, found)) == ordered((i, len(s), c) for (i, s), c in zip(sets, label))


def test_links_within_a_large_family_of_texts(spark):
    """Texts made up for the test from common passages: most pairs are about 64 % alike, and
    150 planted ones about 77 %."""
    pick = np.random.default_rng(11)
    chosen = [set(pick.choice(200, 156, replace=False).tolist()) for _ in range(3000)]
    for i in range(0, 300, 2):
        gone = set(pick.choice(sorted(chosen[i]), 20, replace=False).tolist())
        chosen[i + 1] = chosen[i] - gone | set(pick.choice(sorted(set(range(200)) - chosen[i]), 20, replace=False).tolist())
    # With four dots around each word, every shingle belongs to just one of them.
    texts = [". . . . " + " . . . . ".join(f"w{p}" for p in sorted(c)) + " . . . ." for c in chosen]
    has = np.array([[p in c for p in range(200)] for c in chosen], np.float32)
    both = has @ has.T
    linked = 100 * both >= 75 * (2 * 156 - both)
    label = np.arange(len(texts))
    while (least := np.where(linked, label, len(label)).min(1)).tolist() != label.tolist():
        label = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert [i for i in found if found[i] != label[i]] == []


def test_repeated_words(docs, rows):
    first, size, expected = {}, substring_dedup.WINDOW, []
    texts = [(i, BLANK_WORDS.findall(t or "")) for i, t, *_ in rows]
    for i, w in texts:
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(first.get(key, (rank(i), k)), (rank(i), k))
    for i, w in texts:
        gone = {b for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < (rank(i), k) for b in range(k, k + size)}
        expected.append((i, len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone)))
    assert ordered(map(tuple, substring_dedup.without_repeated_words(docs).collect())) == ordered(expected)


def test_word_counts_behind_the_language_model(docs, rows):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    texts = [(i, [*BLANK_WORDS.findall(lower(t)), "\n"]) for i, t, *_ in rows]
    count = Counter(w for i, words in texts if not held(i) for w in words)
    total = sum(count.values())
    share = lambda w: np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1)))
    expected = ordered((i, held(i), len(w), sum(count[x] > 0 for x in w), total, round(sum(map(share, w)), 6)) for i, w in texts)
    found = lm_score.score_documents(docs, bpe.read_vocabulary()).collect()
    assert ordered((*r[:5], round(r[5], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_attention_learns_from_whole_texts(docs, rows):
    texts = lm_score.id_and_text(docs)
    model, _ = lm_score.count_corpus(texts, bpe.read_vocabulary())
    found = Counter()
    for window in lm_score.training_windows(texts, model).collect():
        found.update(c for c in window["target"] if c >= 0)
    words = (w for _, t, *_ in rows for w in lm_score.words_of((t or "").encode()))
    assert found == Counter(map(model.word_class, words)) + Counter({lm_score.END: len(rows)})


def test_attention_scores_each_token_once():
    model = Attention.untrained(np.array([0.5, 0.25, 0.25]))
    classes, lengths = np.array([0, 1, 2] * 60), np.array([1, 100, 79])
    found = score_sequences(model, classes, lengths)
    expected = np.add.reduceat(np.log([0.5, 0.25, 0.25])[classes], [0, 1, 101])
    assert np.allclose(found, expected, atol=1e-3)


def test_classifiers_find_unseen_documents(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghij", k=4))
    rows, labels = [], []
    for i in range(1200):
        words, toxic, good = [word() for _ in range(40)], i % 5 == 0, i % 4 != 0
        words = words if good else words[:2] * 20
        rows.append((i, " ".join([*words, "zzvile"] if toxic else words)))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    chain = toxicity.train_toxicity(docs, table.where("doc_id < 900"))
    judged = {r["doc_id"]: r["rejected"] for r in toxicity.score_toxicity(docs, chain).collect()}
    assert judged.pop(5000) is False
    assert sum(judged[i] == bool(t) for i, _, t in labels if i >= 900) >= 295
    machine = quality_module.train_quality(docs, table)
    unseen = {i for i in range(1200) if zlib.crc32(str(i).encode()) % 4 == 2}
    scores = {r["doc_id"]: r["score"] for r in quality_module.score_quality(docs, machine).collect()}
    assert sum((scores[i] >= 0.7) == bool(q) for i, q, _ in labels if i in unseen) >= 0.95 * len(unseen)


def test_only_copies_with_equal_labels_are_left_out_of_training(spark):
    shared = "one passage that every text has " * 3
    docs = spark.createDataFrame([(i, shared + f"ending {i % 6}") for i in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i != 11)) for i in range(12)] + [(0, 0)], "doc_id long, quality int")
    sample = features.labelled_sample(docs, labels, F.lit(True), 100)
    assert {r["doc_id"]: r["quality"] for r in sample.collect()} == {i: int(i != 11) for i in range(12)}
    found = features.sample_features(sample, ["quality"], prefixes=False)
    assert sorted(found["labels"][:, 0].tolist()) == [0] + [1] * 6
