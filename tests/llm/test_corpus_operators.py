"""The corpus operators against brute force, round trips and planted cases.

All texts are made up for the tests.
"""

import os
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm import (
    decontamination, encoding, fixity, mixture, quality_classifier, quality_rules, repeated_text, simhash, token_archive, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, id string, kept string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORDS = "river stone amber falcon meadow copper lantern violet harbor thunder willow ember quartz saddle orchid".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 90)
    return [None, "", " \n\t ", "one", "Two words", long, long, long + " end", prose(2, 60) + long[:300], "a" * 450, "é" * 90 + " x\x1cy",
            "don't STOP!!! <|endoftext|> it's 'sup, é≠ ok.", prose(3, 3000), prose(4, 50) + "\n" + prose(4, 50)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i == 3 else "en", f"s{i % 2}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()  # row 5 is repeated


@pytest.fixture(scope="module")
def encoded(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library(documents, encoded):
    rows = token_counts.count_tokens(documents, TOKENIZER).collect()
    assert len(rows) == len(encoded) + 1
    assert all(r["n_tokens"] == len(encoded[r["doc_id"]]) for r in rows)


def test_token_files_round_trip(spark, documents, encoded, tmp_path):
    path = f"{tmp_path}/tokens"
    token_archive.write_tokens(documents, path, TOKENIZER, 2)
    rows = token_archive.read_documents(spark, path).orderBy("start").collect()
    expected = [np.array([*encoded[i], 2], "<u4") for i in sorted([*range(len(encoded)), 5])]
    assert [zlib.crc32(r["tokens"]) for r in rows] == [zlib.crc32(e.tobytes()) for e in expected]
    whole = np.concatenate(expected)
    assert (token_archive.read_range(spark, path, 100, 900) == whole[100:900]).all()


@pytest.mark.parametrize("largest", [40_000, 65_535, 65_536, 200_000])
def test_shards_of_any_vocabulary_get_a_grammar(largest):
    tokens = np.tile(np.random.default_rng(1).integers(0, largest, 500), 100).astype(np.uint32)
    tokens[7] = largest
    first, rules, lengths, symbols = token_archive.compress_shard(tokens)
    assert len(rules) and len(symbols) < len(tokens) / 4
    assert (token_archive.decode(first, rules, lengths, symbols) == tokens).all()


def test_few_repeats_keep_narrow_symbols():
    tokens = np.random.default_rng(1).permutation(65_536).astype(np.uint32)
    assert token_archive.symbol_width(*token_archive.compress_shard(tokens)[:2]) == 2


def test_repeated_strings_equal_brute_force(documents, texts):
    found, seen = {r["doc_id"]: r for r in repeated_text.remove_repeats(documents).collect()}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                keep[start : start + 100] = False
            seen.add(string)
        assert found[i]["kept"] == np.frombuffer(data, np.uint8)[keep].tobytes(), i


@pytest.mark.parametrize("size", [2_000, 9_000_000])
def test_finding_repeated_strings_takes_bounded_memory(size):
    data = np.random.default_rng(1).integers(97, 123, 9_000_000, np.uint8).tobytes()
    texts = [data[i : i + size] for i in range(0, len(data), size)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts, "version": [1] * len(texts)})
    tracemalloc.start()
    for part, piece, ends, start in repeated_text._pieces([batch]):
        *hashes, at, sample = repeated_text.sampled_strings(piece, ends)
        repeated_text._rows(part, ends, start, *repeated_text.named_runs(*hashes, at, sample, 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20


def test_near_duplicates_equal_brute_force(documents, texts):
    rows = simhash.near_duplicates(documents).collect()
    code = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in enumerate(texts)}
    group = {i: i for i in code}
    for _ in code:
        for a in code:
            for b in code:
                if (code[a] ^ code[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows} == {(i, f"{c:016x}", group[i]) for i, c in code.items()}


def test_repeated_words_equal_brute_force(documents, texts):
    for r in quality_rules.clean_documents(documents).collect():
        words = (texts[r["doc_id"]] or "").encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 500 else set()
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(covered))


def test_substituted_passage_is_found(spark):
    item = prose(7, 40)
    words = item.split()
    words[10] = words[25] = "changed"
    rows = [(1, prose(8, 50) + " " + " ".join(words).upper() + ". " + prose(9, 9)), (2, prose(10, 200)), (3, None), (4, words[0])]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 5, 50, 40, 38)]


@pytest.mark.parametrize("n", range(1, 25))
def test_masks_hit_wherever_words_are_replaced(n):
    masks = [(int(m, 2) << at) for m in decontamination.masks_for(n) for at in range(n - len(m) + 1)]
    for places in combinations(range(n), n // 5):
        replaced = sum(1 << i for i in places)
        assert any(not m & replaced for m in masks), places


def test_replaced_words_are_found_in_short_and_long_items(spark):
    items, rows = [], []
    for n in (3, 5, 6, 7, 8, 10, 12, 13, 15, 20):
        items.append((n, " ".join(f"w{n}x{i}" for i in range(n))))
        for places in [*combinations(range(n), n // 5)][:: 1 if n < 15 else 37] + ([(1, 2, 8, 9)] if n == 20 else []):
            words = ["changed" if i in places else w for i, w in enumerate(items[-1][1].split())]
            rows.append((len(rows), n, " ".join(["before", *words, "after"])))
        words = ["changed" if i <= n // 5 else w for i, w in enumerate(items[-1][1].split())]
        rows.append((len(rows), None if n < 15 else n, " ".join(words)))  # one word too many, unless the rest is long enough
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, n long, text string"), spark.createDataFrame(items, "item_id long, text string"), min_words=1).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, n) for d, n, _ in rows if n}
    assert all(r["n_words"] >= min(13, r["item_id"]) and r["n_equal"] >= 0.8 * r["n_words"] for r in found)


def test_items_of_few_words_condemn_no_document(spark):
    rows = [(1, "yes it is true and they said yes"), (2, "Answer: one two three four five six seven eight."), (3, "one two three four five six seven")]
    items = [(1, "Yes"), (2, "it is true"), (3, "One two three four five six seven eight"), (4, "one two three four five six seven")]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(2, 3)}


@pytest.mark.parametrize("line", ["The catalog in the library lists four hundred old maps", "Bake the cookies for ten minutes", "He wrote the editor in JavaScript", "Children should read more books",
                                  "Read more books this year", "They had to sign in ink", "Copyright is a right of authors", "Many people subscribe to that view"])
def test_prose_is_no_boilerplate(line):
    assert quality_rules.line_fault(line) is None


@pytest.mark.parametrize("line", ["We use cookies to improve your visit.", "© 2019 Example. All rights reserved.", "Read more", "> Log in", "Subscribe to our newsletter", "Please enable JavaScript", "Click here to go on"])
def test_notices_are_boilerplate(line):
    assert quality_rules.line_fault(line) == "boilerplate"


def test_encoded_words_equal_the_library():
    from tokenizers import Tokenizer

    pick, letters = random.Random(4), [chr(c) for c in range(33, 0x250) if not chr(c).isspace()] + list("'st'll") * 9 + ["\u0301", "\u1100", "\u1161", "\u03a3", "\ufb01"]
    words = ["".join(pick.choices(letters, k=pick.randrange(1, 12))) for _ in range(20_000)] + ["<|endoftext|>", "\u0130stanbul", "river", "A" * 300]
    coder = encoding.encoder(TOKENIZER)
    assert coder._symbols and coder._encode_words(words) == [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch(words, add_special_tokens=False)]


def test_looser_rules_find_all_their_passages(spark):
    item = [f"w{i}" for i in range(20)]
    rows = [(i, " ".join("changed" if k in places else w for k, w in enumerate(item))) for i, places in enumerate([(1, 4, 7, 10, 13, 16), (2, 5, 8, 11, 14, 17)])]
    rows.append((2, " ".join(item[4:10]).replace("w6", "changed")))
    documents, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_overlaps(documents, items, min_equal=0.7).collect()} == {0, 1}
    assert {r["doc_id"] for r in decontamination.find_overlaps(documents, items, min_overlap=6).collect()} == {0, 2}  # 0 ends with five of six


def test_damaged_records_are_located(spark):
    rows = [("a", i * 70_000, f"record {i}") for i in range(100)] + [("b", 0, None)]
    schema = "archive string, offset long, record string"
    copy = [(a, o, r + "!" if o == 70_000 else r) for a, o, r in rows if o != 140_000] + [("b", 5, "new")]
    left, right = (fixity.build_tree(spark.createDataFrame(x, schema)) for x in (rows, copy))
    assert fixity.compare_trees(left, left).count() == 0
    assert {tuple(r) for r in fixity.compare_trees(left, right).collect()} == {("a", 70_000, "changed"), ("a", 140_000, "missing"), ("b", 5, "extra")}


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000), (None, "d", 0)], "top string, leaf string, supply long")
    plan = {r["leaf"]: r["budget"] for r in mixture.leaf_budgets(leaves, ["top", "leaf"], 400.0, {}, 1).collect()}
    assert plan == pytest.approx({"a": 10, "b": 190, "c": 200, "d": 0})


def test_classifiers_on_held_out_rows(spark):
    rows = [(i, prose(i, 40) if i % 4 else " ".join(w + "###" for w in prose(i, 40).split()), "en", f"s{i % 3}") for i in range(400)]
    rows = [(i, t + (" you moron" if i % 5 == 0 else ""), a, b) for i, t, a, b in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = quality_classifier.classify(docs, quality_classifier.fit(docs, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in kept)
    model = toxicity.fit(docs, labels.withColumnRenamed("toxic", "grade"))
    assert all(r["toxic"] == (r["doc_id"] % 5 == 0) for r in toxicity.score_severity(docs, model).collect())


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert simhash.near_duplicates(none).count() == repeated_text.remove_repeats(none).count() == 0
    assert quality_rules.clean_documents(none).count() == token_counts.count_tokens(none, TOKENIZER).count() == 0
    assert mixture.mix(none.selectExpr("*", "1 n_tokens"), ["lang"], {}).count() == 0
    items = none.selectExpr("doc_id item_id", "text")
    assert decontamination.find_overlaps(documents, items).count() == decontamination.find_overlaps(none, items).count() == 0
