"""The corpus operators against brute force and exact round trips, on small rows with odd ones."""

from __future__ import annotations

import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import (
    batches,
    cleaning,
    components,
    decontamination,
    encoding,
    fixity,
    jaccard_join,
    licenses,
    packing,
    repetition,
    sharding,
    surrogates,
    token_files,
    token_trees,
)

SCHEMA = "doc_id long, text string, repetition string, ids string"
WORDS = ["Alpha", "beta", "gamma's", "delta,", "épsilon", "zeta.\n", "eta", "theta", "iota!!", "12,5", "\t", "  "]


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, short, long, repeated, nearly repeated and self-repeating texts."""
    base = sentence(1, 120)
    line = "the same line stands here again and again\n"
    odd = [None, "", " \n\t ", "one", "one two three", "One two THREE", base, base.upper(), base, f"{base} tail", line * 6, "<|endoftext|> inside", "x" * 5000, sentence(2, 4000), "a  b\n \nc d 你好 д"]
    return list(enumerate(odd + [sentence(s, 60) for s in range(10, 30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "old", "old") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition() -> str:
    return encoding.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoded(texts, definition) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts}


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, encoding.ID_TYPE).tolist()


@pytest.mark.parametrize("text", ["'the", "'secret", "a line\n'result of", "\t'many", "'s", "'ll", "(word", "1st", "\"quoted", "one 'two", "é", " x"])
def test_words_after_other_characters_encode_as_the_tokenizer_does(definition, text):
    from tokenizers import Tokenizer

    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert ids_of(encoding.Encoder(definition)([text.encode()])[0]) == want


def test_random_texts_with_control_characters_encode_as_the_tokenizer_does(definition, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(encoding, "MEMO_PIECES", 50)  # pieces are forgotten and met again
    draw, tokenizer, own = random.Random(4), Tokenizer.from_str(definition), encoding.Encoder(definition)
    for _ in range(3000):
        text = "".join(draw.choice("ab' s!1\n\t\x1c\x1f\x85\xa0\u2003é") for _ in range(draw.randrange(12)))
        assert ids_of(own([text.encode()])[0]) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, docs, encoded, definition, scratch):
    token_files.write_token_files(docs, f"{scratch}/t", definition, end_id=2)
    start, want = 0, []
    for i in sorted(encoded):
        want.append((i, start, [*encoded[i], 2]))
        start += len(encoded[i]) + 1
    read = token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, ids_of(r.ids)) for r in read] == want


def test_packing_keeps_every_token_once(docs, encoded, definition):
    pieces = packing.pack(docs, definition, end_id=0, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, ids_of(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    assert {d: [x for _, ids in sorted(v) for x in ids] for d, v in by_doc.items()} == {d: [*v, 0] for d, v in encoded.items()}
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert sum(64 - sum(n for _, n in v) for v in by_sequence.values()) < 64 * docs.rdd.getNumPartitions()


def test_balance_evens_the_cost():
    lengths = np.array([60, 50, 40, 30, 20, 10, 10, 10, 10, 10])
    placed = packing.balance(lengths, 64, 1.0, 1.0)
    assert sum(n for _, _, n, _ in placed) == lengths.sum() and len({s for *_, s in placed}) == 4


def test_repetition_counts(docs, texts):
    got = {r.doc_id: r.found for r in repetition.score_repetition(docs, out="found").collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        covered = {k for j in range(len(words) - 4) if seen[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(words), len(covered), sum(map(len, words))), i
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert repetition.score_repetition(docs).columns == ["doc_id", "text", "ids", "repetition"]


def test_longest_repeats_by_brute_force():
    draw = random.Random(5)
    for size in (1, 2, 7, 40):
        words, owner = np.array([draw.randrange(3) for _ in range(size)]), np.repeat([0, 1], [size // 2, size - size // 2])
        def common(i, j):
            n = 0
            while max(i, j) + n < size and words[i + n] == words[j + n] and owner[i + n] == owner[i] and owner[j + n] == owner[i]:
                n += 1
            return n
        want = [max((common(i, j) for j in range(size) if j != i and owner[i] == owner[j]), default=0) for i in range(size)]
        assert repetition.longest_repeats(words, owner).tolist() == want


def test_license_scan(spark):
    notice = licenses.NOTICES[0][1]
    rows = [(1, "Released under the MIT License."), (2, f"intro {notice.upper()} outro"), (3, " ".join(notice.split()[:8])), (4, None), (5, "CC-BY-NC cc by nc; Apache License, Version 2.0"), (6, "mit license"), (7, "x cc by nc " * 20_000)]
    got = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: "mit", 2: "mit", 3: "", 4: "", 5: "apache-2,cc-by-nc", 6: "", 7: "cc-by-nc"}
    assert (got[5].n_base, got[5].first_word, got[5].last_word, got[2].base_labels, got[4].n_words) == (3, 0, 6, "", 0)
    assert (got[7].n_base, got[7].first_word, got[7].last_word) == (20_000, 1, 79_997)


def test_surrogates(spark):
    # Invented people and credentials, made up for this test.
    rows = [
        (1, "Mail ann.lee@corp.example or ANN.LEE@corp.example, call +1 (212) 555-0199.", 0),
        (2, "Mrs. Anna Berg met Mr. Berg at 10.20.30.40; card 4111 1111 1111 1111", 0),
        (3, 'token = "0a1b2c3d4e5f6071" and ann.lee@corp.example', 0),
        (4, None, 0),
        (5, "nothing here", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    got = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_entities(docs, b"key").collect()}
    assert got[4] == (None, 0) and got[5] == ("nothing here", 0)
    mails = [m for i in (1, 3) for m in re.findall(r"\S+@[\w.]+", got[i][0])]
    assert len({m.lower().strip(".,") for m in mails}) == 1 and "corp" not in mails[0]
    assert not re.search("212|0199", got[1][0]) and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", got[1][0])
    name = re.match(r"Mrs\. (\w+) (\w+) met Mr\. (\w+) at", got[2][0])
    assert name[1] in surrogates.GIVEN["LATIN", "f"] and name[2] == name[3] != "Berg"
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})$", got[2][0])[1].replace(" ", "")
    assert surrogates._luhn(card) == 0 and card != "4" + "1" * 15


def test_surrogate_clashes_are_resolved(spark):
    found = spark.createDataFrame([("1", "ip", v) for v in "abcdefgh"], "doc string, kind string, value string")
    made = surrogates.resolve_clashes(found, b"", lambda kind, value, key, attempt: f"s{(ord(value) // 2 + 5 * attempt * ord(value)) % 23}").collect()
    assert len({r.made for r in made}) == len(made) == 8 and max(r.attempt for r in made) > 0


def test_leaks(spark, texts):
    items = [(1, sentence(77, 40)), (2, sentence(78, 30)), (3, "too short"), (4, None)]
    words = sentence(77, 40).split()
    near = " ".join(words[:20] + ["changed"] + words[21:])
    rows = [*texts, (100, f"{sentence(5, 50)} {items[0][1]} {sentence(6, 9)}"), (101, f"start {near.upper()} end"), (102, " ".join(words[:15])), (103, items[1][1])]
    docs, benchmark = (spark.createDataFrame(r, f"{c} long, text string") for r, c in ((rows, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(100, 1), (101, 1), (103, 2)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()} == {i for i, _ in rows} - {100, 101, 103}


def test_every_item_with_a_changed_word_is_a_leak(spark):
    items = [(i, sentence(1000 + i, 60).split()[:40]) for i in range(300)]
    docs = [(i, " ".join(["before", *words[:20], "changed", *words[21:], "after"])) for i, words in items]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i, _ in items}


def test_leaks_by_brute_force(spark):
    """Items with words changed at random, against a search over all windows of every document."""
    draw, want, docs = random.Random(6), set(), []
    items = {i: sentence(3000 + i, 90).lower().split()[: draw.randrange(12, 60)] for i in range(60)}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")

    def shingles(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    for i, item in items.items():
        for changes in range(4):
            own = list(item)
            for _ in range(changes):
                own[draw.randrange(len(own))] = f"new{draw.randrange(99)}"
            docs.append((len(docs), " ".join([*sentence(i, 15).split(), *own, *sentence(i + 1, 15).split()])))
    split = lambda text: [w for w in re.split(r"[\W_]+", text.lower()) if w]
    parts = {i: split(" ".join(w)) for i, w in items.items()}
    for d, text in docs:
        words, i = split(text), d // 4
        for start in range(len(words) - len(parts[i]) + 1):
            a, b = shingles(words[start : start + len(parts[i])]), shingles(parts[i])
            if (a & b).total() >= 0.75 * (a | b).total():
                want.add((d, i))
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got <= want | {(d, i) for d, i in got if i != d // 4} and len(got & want) >= 0.98 * len(want) > 60


def test_leaks_in_rows_that_share_an_id(spark):
    words = sentence(77, 60).split()[:40]
    whole, part = " ".join(words), " ".join(words[:12] + [f"other{k}" for k in range(28)])
    rows = [(i, text) for i in range(8) for text in ((whole, part) if i % 2 else (part, whole))] + [(None, part), (None, whole), (90, part)]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, whole)], "item_id long, text string")
    got = decontamination.find_leaks(docs.coalesce(1), items).collect()
    assert {(r.doc_id, r.similarity, r.first_word) for r in got} == {(i, 1.0, 0) for i in [*range(8), None]}


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_linked_sets_share_a_signature_hash():
    draw = np.random.default_rng(8)
    for common in range(3, 40):
        for more in range(1, common // 3 + 1):
            for first in range(more + 1):
                for _ in range(5):
                    hashes = draw.integers(0, 1 << 63, common + more, "u8")
                    a, b = np.sort(hashes[: common + first]), np.sort(np.delete(hashes, np.s_[common : common + first]))
                    assert np.intersect1d(jaccard_join.signature(a), jaccard_join.signature(b)).size, (len(a), len(b))


@pytest.mark.parametrize("tree", [1 << 22, 300])
def test_near_duplicates_by_brute_force(spark, texts, monkeypatch, tree):
    monkeypatch.setattr(jaccard_join, "TREE_SHINGLES", tree)  # the small one cuts groups into many trees
    draw, rows = random.Random(3), list(texts)
    for family in range(4):
        words = sentence(200 + family, 150).split()
        for _ in range(12):
            own = list(words)
            for _ in range(draw.randrange(9)):
                own[draw.randrange(len(own))] = f"w{draw.random()}"
            rows.append((len(rows), " ".join(own[draw.randrange(12) :])))
    for size in range(1, 13):  # short texts and the same with words appended
        for longer in range(size, 13):
            words = [f"s{size}-{longer}-{k}" for k in range(longer + 4)]
            rows += [(len(rows), " ".join(words[: size + 4])), (len(rows) + 1, " ".join(words))]
    got = jaccard_join.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_components(rows)


def test_near_duplicates_link_through_a_text_without_id(spark):
    words = [f"w{k}" for k in range(28)]
    first, between, last = (" ".join(words[k : k + 24]) for k in (0, 2, 4))  # only neighbours are similar enough
    rows = [(4, first), (None, between), (None, between), (9, last), (None, "something else")]
    got = jaccard_join.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 1, 0), (0, 20, 4), (0, 20, 4), (4, 20, 4), (9, 20, 4)]


def test_a_much_quoted_passage_does_not_gather_texts(spark, monkeypatch):
    passage, sizes, cut = " ".join(f"quoted{k}" for k in range(34)), [], jaccard_join._trees
    monkeypatch.setattr(jaccard_join, "_trees", lambda groups: sizes.extend(r["count"] for r in groups.groupBy("root").count().collect()) or cut(groups))
    rows = [(i, passage + " " + " ".join(f"own{i}-{k}" for k in range(60))) for i in range(200)]
    rows.append((200, rows[7][1] + " more"))
    got = jaccard_join.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(200)}, 200: 7}
    assert max(sizes) < 50


def test_components_of_a_chain_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (70, 70)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_token_trees_follow_edits(docs, texts, definition):
    trees = cleaning.with_cleaning_edits(token_trees.build_trees(docs, definition)).withColumn("edits", F.col("cleaning.edits"))
    encode = encoding.Encoder(definition)
    rows = token_trees.apply_edits(trees, definition).select("text", token_trees.token_count().alias("n")).collect()
    assert all(r.n == len(encode([(r.text or "").encode()])[0]) // 4 for r in rows)
    draw, text = random.Random(9), sentence(4, 900)
    runs = token_trees._cut(text, token_trees.LEAF_CHARS)
    tree = token_trees.TokenTree.build(runs, token_trees._count(encode, runs))
    for _ in range(150):
        at, new = draw.randrange(len(text)), draw.choice(["", " ", "\n", "it's", "  x ", "word " * 80])
        text, again = token_trees.edit(text, tree, at, min(draw.randrange(40), len(text) - at), new, encode)
        assert tree.tokens[1] == len(encode([text.encode()])[0]) // 4


def test_shards_fit_their_limit(spark):
    rows = [(7, "x" * 50)] * 40 + [(i, "y" * (i % 30)) for i in range(100)] + [(500, "z" * 900), (None, None)]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 200).collect()
    sizes = defaultdict(list)
    for r in shards:
        sizes[r.shard].append(r.n_bytes)
    assert len(shards) == len(rows) and all(sum(v) <= 200 or len(v) == 1 for v in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_fixity_audit_locates_damage(spark):
    rows = [(f"f{i % 3}", i, i * 30_000, f"payload {i}") for i in range(300)]
    damaged = [(f, i, o, "bad" if i == 17 else p) for f, i, o, p in rows if i != 250] + [("f9", 999, 0, None)]
    a, b = (spark.createDataFrame(r, "file string, record_id long, offset long, payload string") for r in (rows, damaged))
    assert {(r.record_id, r.status) for r in fixity.audit_replicas(a, b).collect()} == {("17", "altered"), ("250", "missing"), ("999", "extra")}
    assert fixity.audit_replicas(a, a).count() == 0


def test_empty_tables(spark, definition, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    token_files.write_token_files(none, f"{scratch}/e", definition, end_id=2)
    results = [
        token_files.read_token_files(spark, f"{scratch}/e"), packing.pack(none, definition, 0), repetition.score_repetition(none), licenses.scan_licenses(none),
        surrogates.replace_entities(none, b"k"), decontamination.find_leaks(none, items), jaccard_join.link_near_duplicates(none), sharding.assign_shards(none, 10), token_trees.build_trees(none, definition),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_slices_keep_rows_and_order():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 9, "", "c"]})
    parts = [texts for _, texts in batches.slices(batch, "text", 6)]
    assert parts == [[b"aaaaa", None], [b"bbbbbbbbb"], [b"", b"c"]] or sum(parts, []) == [b"aaaaa", None, b"bbbbbbbbb", b"", b"c"]


def test_encoder_knows_a_word_again_beside_punctuation(definition):
    encode = encoding.Encoder(definition)
    encode([b"see word"])
    before = set(encode.memo)
    want = encode.tokenizer.encode("see word, word", add_special_tokens=False).ids
    assert ids_of(encode([b"see word, word"])[0]) == want
    assert set(encode.memo) - before == {" word,", ","}


def test_texts_are_mapped_in_small_groups(spark):
    rows = spark.createDataFrame([(n, "a" * 300_000) for n in range(20)], "doc_id long, text string").coalesce(1)
    mapped = batches.map_texts(rows, "text", "group", "bytes long", lambda texts: [[sum(map(len, texts))] * len(texts)])
    sizes = [r.group.bytes for r in mapped.collect()]
    assert len(sizes) == 20 and max(sizes) <= 1 << 20


def test_encoder_memo_stays_small(definition, monkeypatch):
    encode = encoding.Encoder(definition)
    monkeypatch.setattr(encode, "_word", lambda word: b"1234")
    encode([" ".join(f"{n:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(800_000)).encode()])
    held = sys.getsizeof(encode.memo) + sum(sys.getsizeof(piece) for piece in encode.memo)
    assert held < 60_000_000
