"""License scan, periodic runs and whitening against brute force and dense algebra.

All texts and vectors are made up for the tests.
"""

import math
import random
import re

import numpy as np
import pytest

from farelane.llm import jobs, license_scan, periodic_runs, whitening

SCHEMA = "doc_id long, text string, id string, runs string, words int, n int, matches int, row int, x int"


def documents(spark, texts):
    rows = [(i, t, "x", None, 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], SCHEMA).repartition(3)  # the last row is repeated


def runs_of(words, exponent, least):
    """Every stretch that keeps a period, tried one period after another."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        equal = "".join("=" if a == b else "x" for a, b in zip(words, words[q:]))
        for m in re.finditer("=+", equal):
            if m.end() - m.start() + q >= max(least, exponent * q):
                found.setdefault((m.start(), m.end() - m.start() + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("seed", range(300))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    texts = []
    for _ in range(pick.randrange(1, 5)):
        words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(70))]
        if words and pick.random() < 0.6:
            at, period = pick.randrange(len(words)), pick.randrange(1, 9)
            words = words[:at] + (words[at : at + period] * len(words))[: len(words) - at]
        texts.append(words)
    exponent, least = pick.choice([(4, 6), (2, 1), (3, 9)])
    starts = np.cumsum([0, *map(len, texts)])
    got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), starts, exponent, least)
    assert got.tolist() == [[s + at, n, q] for at, words in zip(starts.tolist(), texts) for s, n, q in runs_of(words, exponent, least)]


def test_repeated_periods_are_collapsed(spark):
    texts = [None, "", " \n", "la la la la la la end", "a b  a b a\tb a b c", "x " * 5, "one", "w " + "p q r " * 30_000]
    got = periodic_runs.periodic_runs(documents(spark, texts)).collect()
    assert len(got) == len(texts) + 1
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in got}
    assert runs == {0: [], 1: [], 2: [], 3: [(0, 6, 1)], 4: [(0, 8, 2)], 5: [], 6: [], 7: [(1, 90_000, 3)]}
    assert {r["doc_id"]: r["collapsed"] for r in got} == {0: "", 1: "", 2: "", 3: "la end", 4: "a b c", 5: "x x x x x", 6: "one", 7: "w p q r"}


def test_digests_name_the_run_with_most_periods(spark):
    text = "z z z z z z a b a b a b a b a b a b y y y y y y"
    row = jobs.run_digests(documents(spark, [text])).first()
    assert tuple(row)[:6] == (0, 3, 0, 6, 1, 6000)


def matching_blocks(words, template):
    """Every block that holds enough of the template's words, compared one by one."""
    wanted, size = set(license_scan.template_words(template.text)), license_scan.block_size(template)
    blocks = [(k, words[k : k + size]) for k in range(0, len(words), size // 2)]
    return {(k, round(len(wanted & set(b)) / len(wanted), 9)) for k, b in blocks if len(wanted & set(b)) >= template.containment * len(wanted) - 1e-9}


def test_license_blocks_equal_brute_force(spark):
    pick, vocabulary = random.Random(5), "red green blue amber violet grey black white the of".split()
    templates = [license_scan.Template(str(i), " ".join(pick.choices(vocabulary, k=n)), share) for i, (n, share) in enumerate([(1, 1.0), (3, 1.0), (6, 0.8), (9, 0.6), (12, 0.9)])]
    texts = [" ".join(pick.choices([*vocabulary, "other", "words"], k=pick.randrange(120))) for _ in range(40)]
    got = {r["doc_id"]: r for r in license_scan.find_licenses(documents(spark, texts), templates).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_words"] == len(text.split())
        for k, template in enumerate(templates):
            assert {(m["start"], round(m["containment"], 9)) for m in got[i]["matches"] if m["template"] == k} == matching_blocks(text.split(), template)


def test_license_phrases_and_changed_notices(spark, monkeypatch):
    notice = license_scan.NOTICES[0].text.replace("charge", "cost").replace("\"Software\"", "Programme")
    texts = [None, "", "free text", "x " * 7 + "Under the MIT-License, under\nthe mit license", "cc (by) nc é", notice, "under license the mit", "é" * 9 + " apache license version 2 0 " + "y " * 50_000]
    source = documents(spark, texts)
    monkeypatch.setattr(jobs, "table", lambda *_: source)
    got = {tuple(r)[:7] for r in jobs.license_labels(spark, "").collect()}
    n_notice = len(license_scan.template_words(notice))
    assert got == {(0, 0, 0, None, None, "", ""), (1, 0, 0, None, None, "", ""), (2, 2, 0, None, None, "", ""), (3, 15, 2, 7, 11, "mit", "mit"), (4, 4, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
                   (5, n_notice, 0, None, None, "", "mit"), (6, 4, 0, None, None, "", ""), (7, 50_006, 1, 1, 1, "apache-2", "apache-2")}


def scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["plain", "equal columns", "corners", "constant"])
def test_updated_spectrum_equals_the_scatter(kind):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(900, 12)) * rng.uniform(1, 90, 12)).astype(np.int64) + 1_000_000
    if kind == "equal columns":
        x[:, 3], x[:, 5:8] = x[:, 2], 7
    elif kind == "corners":
        x = np.eye(12, dtype=np.int64)[rng.integers(0, 12, 900)]
    elif kind == "constant":
        x[:] = 5
    total = whitening.Spectrum(12)
    for half in np.array_split(x, 2):
        part = whitening.Spectrum(12)
        for batch in np.array_split(half, 3):
            part.absorb_vectors(batch)
        total.absorb(part.n, part.sums, part.rows())
    assert total.n == 900 and (total.sums == x.sum(axis=0)).all()
    assert np.allclose(total.vectors * total.values @ total.vectors.T, scatter(x), rtol=1e-9, atol=1e-9 * max(1, scatter(x).max()))
    assert np.allclose(total.vectors.T @ total.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) * [9, 5, 4, 3, 2, 1])]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0] * 5), (None, vectors[0][1]), (0, vectors[0][1])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, n int, id string").repartition(3)
    got = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in vectors])).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(scatter(x) / 300)
    expected = (x - x.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    assert len(got) == 4 * 302 and got["vec_id"].isna().sum() == 4 and set(got["n"]) == {300}
    for i in range(1, 300):
        rows = got[got["vec_id"] == i].sort_values("component")
        assert np.allclose(np.abs(rows["whitened"]), np.abs(expected[i]), atol=1e-9)
        assert set(rows["deviation"]) == {int(((300 * x[i] - x.sum(axis=0)) ** 2).sum())}
    assert np.allclose(got.groupby("component")["explained"].first(), values[:1:-1] / values.sum()) and got["identity_error"].max() < 1e-9


def test_tables_without_rows_or_variance(spark):
    none = documents(spark, ["x"]).limit(0)
    assert periodic_runs.periodic_runs(none).count() == license_scan.find_licenses(none).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same.limit(0)).count() == whitening.whiten(same).count() == 0
