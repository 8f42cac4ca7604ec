"""Languages, collocations and hard negatives against plain versions, on small rows with odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from starweave.llm import collocations, hard_negatives, jobs, languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["да", "не", "ко", "ра"]}


def prose(lang: str, seed: int, n: int = 40) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def plain_bits(sample: list[bytes], text: bytes) -> float:
    """The code length of a text by the definition, one byte after the other."""
    start, most = b"\n" * languages.ORDER, languages.ORDER + 1
    counts = Counter()
    for t in sample:
        padded = start + t
        counts.update(padded[i - size + 1 : i + 1] for i in range(len(start), len(padded)) for size in range(1, most + 1))
    counts = {s: n for s, n in counts.items() if n > 1 or len(s) <= 2}
    after = {}
    for s, n in counts.items():
        total, different = after.get(s[:-1], (0, 0)) if len(s) else (0, 0)
        after[s[:-1]] = (total + n, different + 1)
    bits, padded = 0.0, start + text
    for i in range(len(start), len(padded)):
        for size in range(most, 0, -1):
            string = padded[i - size + 1 : i + 1]
            total, different = after.get(string[:-1], (0, 0))
            if string in counts:
                bits += math.log2((total + different) / counts[string])
                break
            bits += math.log2((total + different) / different) if total else 0
        else:
            bits += 8
    return bits


def test_languages_are_told_apart_by_exact_code_lengths(spark):
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 12)] + [(90, None, "aa"), (91, "stray", None), (92, "", "bb")]
    trees = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4))
    assert trees.languages == ["aa", "bb", "cc"]
    texts = [prose("aa", 500), "", "x", prose("cc", 501), "schungXYZ 12", "\x00\x00é"]
    got = trees.code_lengths([t.encode() for t in texts])
    for row, lang in zip(got, trees.languages):
        sample = [t.encode() for _, t, own in rows if own == lang and t is not None]
        assert row == pytest.approx([plain_bits(sample, t.encode()) for t in texts])

    asked = [(i, prose(lang, 900 + i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 5)] + [(20, None, "und"), (21, "12 ?", "und"), (22, "", "und")]
    found = languages.predict(spark.createDataFrame(asked, "doc_id long, text string, language string"), trees, keep=["doc_id", "text"]).collect()
    assert {r.doc_id: r.language.lang for r in found} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.language.score <= 1 for r in found) and {r.text for r in found} == {t for _, t, _ in asked}


def test_without_labels_no_language_is_known(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    trees = languages.fit(rows)
    assert [r.language for r in languages.predict(rows, trees).collect()] == [("und", 0.0)]
    assert languages.predict(rows.limit(0), trees).count() == 0


def test_held_out_languages(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = jobs.identify_languages(spark, folder).where("held_out")
    both = found.join(spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND length(text) > 20"), "doc_id")
    right, n = both.selectExpr("avg(double(lang = lang_pred))", "count(*)").first()
    assert n > 200 and right > 0.97


def plain_collocations(rows, least: int, limit: int):
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts = Counter()
        for text, own in rows:
            if (own or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n, found = sum(c for p, c in counts.items() if len(p) == 1), []
        often = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * c >= 50 * a and p in (q[:-1], q[1:]) for q, c in often.items()):
                continue
            score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((score, a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        found.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        out += [(lang, i + 1, p, a, left, right, n, score) for i, (score, a, p, left, right) in enumerate(found[:limit])]
    return sorted(out)


@pytest.mark.parametrize("limit", [5, 2000])
def test_collocations_by_brute_force(spark, limit):
    draw, words = random.Random(2), ["New", "york", "city", "a", "of", "the", "été", "x y", "z\x1c"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ; ", "\r\n"]
    rows = [("".join(w + draw.choice(ends) for w in draw.choices(words, range(9, 0, -1), k=60)), draw.choice(["en", "fr", None])) for _ in range(60)]
    rows += [("Ice cream! " * 12, "en"), ("ice cream " * 4, "en"), (None, "en"), ("", None), ("one", "de")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, w1 string").repartition(5)
    got = collocations.mine_collocations(docs, limit=limit).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows, 10, limit)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in usable:
        if i not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, k) for n, k, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(i, j, rank + 1, k, -p, -n) for rank, (n, k) in enumerate(fits[:10])}
    return out


def test_hard_negatives_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 9)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(400, 20))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[50:60] = vectors[10]  # ties
    rows = [(i, v.astype("f4").tolist(), int(draw.integers(3))) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (501, [math.nan] * 20, 1), (502, [None] * 20, 2), (503, rows[3][1], None), (504, rows[4][1], 9), (505, [0.0] * 20, 1), (506, [3.0] * 20, 0)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, id string").repartition(3)
    asked = {*range(0, 400, 20), 500, 501, 504, 505, 506, 51}
    got = hard_negatives.mine_hard_negatives(df, df.where(df.vec_id.isin(*asked))).collect()
    want = plain_negatives(rows, asked)
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    assert hard_negatives.mine_hard_negatives(df, df.limit(0)).count() == 0
