"""The text jobs against brute force, exact round trips and held-out labels, on small rows."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontamination, language, line_dedup, line_quality, near_duplicates, secret_scan, token_counts, toxicity, warc
from vitrine.sources.storage import new_folder

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty kayak ledge marsh notch otter pond quay reef stone tide umber vale wharf yew zinc".split()
ODD = ["", None, " \t\n", "one", "a b c d", "é 日本 🙂 'll it's  two  \n\n x", "x" * 3000, "!!" * 40, "<|endoftext|> in the text"]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words)) + "."


def table(spark, texts, **more):
    """Documents with ids from 0 on, and columns whose names the jobs use inside."""
    columns = {"source": lambda i: f"s{i % 3}", "id": lambda i: None, "key": lambda i: i} | more
    rows = [(i, text, *(of(i) for of in columns.values())) for i, text in enumerate(texts)]
    kinds = {"id": "string", "source": "string", "lang": "string"}
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns))


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 80).split()
    edited = lambda at: " ".join(w if i not in at else "changed" for i, w in enumerate(base))
    texts = [*ODD, " ".join(base), " ".join(base).upper(), edited({40}), edited({10}), edited({5, 70}), prose(2, 80), prose(3, 4), prose(3, 4), *map(prose, range(50, 60), range(5, 15))]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and 100 * len(left & right) >= 75 * len(left | right):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, table(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_near_duplicates_inside_a_template(spark):
    # 400 pages of one template resemble each other at 0.70; of the first 60, each two neighbours do at 0.78.
    template = [f"t{i}" for i in range(304)]
    own = lambda page: [f"p{page // 2}w{i}" for i in range(20)] if page < 60 else []
    texts = [" ".join([*template, *own(page), *(f"q{page}w{i}" for i in range(64 - len(own(page))))]) for page in range(400)]
    found = near_duplicates.near_duplicates(spark, table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {page: page - page % 2 if page < 60 else page for page in range(400)}


def test_unsettled_texts_of_a_large_group_are_found_without_following_pairs(spark, monkeypatch):
    written = []
    write = near_duplicates.materialize

    def counted(rows, *names):
        written.append(write(rows, *names))
        return written[-1]

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    # Every text shares keys with each of four hubs; the last one lies in a component of its own.
    met = spark.createDataFrame([(hub, i, True, True) for hub in range(4) for i in range(4, 40)], "a long, b long, star boolean, open boolean")
    reached = spark.createDataFrame([(i, 0) for i in range(39)], "node long, component long")
    found = near_duplicates._unsettled(spark, met, reached).collect()
    assert sorted((r.id, r.component) for r in found) == [(i, 0) for i in range(39)] + [(39, 39)]
    assert max(rows.count() for rows in written) <= 40


def test_components_are_first_compared_by_their_central_texts(spark):
    rows = [(7, i, 1, 100, 75 + i % 25) for i in range(25)] + [(7, 99, 2, 100, 90)]
    starts = spark.createDataFrame(rows, "shingle long, id long, component long, size long, rest int")
    central = near_duplicates._central(starts)
    assert sorted(r.id for r in central.collect()) == [*range(25 - near_duplicates.CENTRAL, 25), 99]
    pairs = lambda rows: sorted((r.a, r.b) for r in near_duplicates._missing_pairs(rows).collect())
    assert pairs(central) == [(i, 99) for i in range(17, 25)]
    assert set(pairs(central)) < set(pairs(starts))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark, table(spark, ["x"]).limit(0)).count() == 0


def test_tokens_agree_with_the_tokenizer_libraries(spark):
    tiktoken, tokenizers = pytest.importorskip("tiktoken"), pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokens = byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = tiktoken.Encoding("test", pat_str=split, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    whole = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    random = np.random.default_rng(4)
    texts = [*ODD, *("".join(random.choice([*"'''  \n\t aesrtvmdl'lé1٣,.!日🙂éAB"], 60)) for _ in range(300))]
    docs = table(spark, texts)
    ids = byte_bpe.encode_text("text", tokens)
    counts = token_counts.count_tokens("text", f"{folder}/byte_bpe_50k.json")
    rows = docs.select("text", ids.alias("ids"), counts.alias("n")).withColumns({"back": byte_bpe.decode_ids("ids", tokens), "starts": byte_bpe.token_starts("text", "ids", tokens)}).collect()
    for row in rows:
        expected = ranks.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert bytes(row.back).decode() == (row.text or "")
        assert row.n == len(whole.encode(row.text or "", add_special_tokens=False).ids)
        assert len(row.starts) == len(expected) and row.starts == sorted(row.starts)
    both = byte_bpe.encode_and_decode(docs, tokens)
    assert {r.doc_id: bytes(r.decoded).decode() for r in both.collect()} == {i: text or "" for i, text in enumerate(texts)}


def test_language_on_held_out_text(spark):
    syllables = {"aa": "ka lo mi ru te", "bb": "sch ein ung ver ich", "cc": "eau ois que ent ais"}
    random = np.random.default_rng(5)
    text = lambda lang, n: " ".join("".join(random.choice(syllables[lang].split(), 3)) for _ in range(n))
    langs = [*syllables] * 30
    docs = table(spark, [text(lang, 30) for lang in langs], lang=lambda i: langs[i])
    samples = language.training_samples(docs.where("doc_id < 45"))
    held_out = docs.where("doc_id >= 45").select("lang", language.identify_language("text", samples).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in held_out)
    odd = table(spark, ["", None, "123 !", "日本"]).select(language.identify_language("text", samples).alias("p")).collect()
    assert [r.p.lang for r in odd[:3]] == ["und"] * 3 and odd[3].p.lang in syllables


def test_secrets_and_their_owners(spark):
    # Made-up credentials: one value in many sources, one in a single source.
    shared, own = "0123456789abcdef0123456789abcdef", "feedbeeffeedbeeffeedbeef77"
    texts = [f'é token = "{shared}"'] * 5 + [f"PASSWORD={own}", "token: token = abcdefg", "AKIA" + "B2" * 8, None, ""]
    docs = table(spark, texts, source=lambda i: f"s{i}")
    found = {r.doc_id: r.findings for r in secret_scan.find_secrets(spark, docs).collect()}
    assert [(f.kind, f.start, f.end, f.owners, f.live) for f in found[0]] == [("assign", 2, 43, 5, False), ("hex", 11, 43, 5, False)]
    assert [(f.kind, f.live) for f in found[5]] == [("assign", True), ("hex", True)]
    assert found[6] == [] and found[8] == [] and found[9] == []
    assert [(f.kind, f.start, f.end) for f in found[7]][0] == ("access", 0, 20)


def test_secret_patterns_read_only_texts_in_which_they_can_match(monkeypatch):
    # Made-up credentials and deliberately broken UTF-8.
    texts = [b"plain words, a token of thanks", b"\xff to\xe2\x84\xaaen=abcdefgh token=abcdefgh", b"AKIA" + b"B2" * 8, b"\xc3ghp_" + b"x.Y7" * 6, b"/a-long/path/of/many/letters/7", None, b""]
    plain = [secret_scan.find_candidates((text or b"").decode("utf-8", "replace")) for text in texts]
    asked, search = [], secret_scan.find_candidates
    monkeypatch.setattr(secret_scan, "find_candidates", lambda text, kinds: asked.append(kinds) or search(text, kinds))
    assert secret_scan._scan(pa.array(texts, pa.binary())).to_pylist() == plain
    assert [len(found) for found in plain] == [0, 1, 1, 1, 1, 0, 0]
    assert asked == [[0], [1], [3], [4]]


def test_text_statistics_match_brute_force(spark):
    texts = [*ODD, "a b c d e f g h i " * 3, "Same line here.\nSame line here.\n\n\nother", prose(7, 40), "Home | News | Shop | About | Help\n" + prose(8, 30)]
    rows = table(spark, texts).select("text", line_quality.text_statistics("text").alias("c")).collect()
    for text, c in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (c.n_words, c.word_chars, c.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert c.n_dup_lines == len(lines) - len(set(lines))
        assert c.n_symbols == sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    assert rows[-1].c.words_lost == 9 and rows[-2].c.words_lost == 0


def test_benchmark_items_are_found(spark):
    items = [prose(100 + i, 20 + 7 * i) for i in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, " ")], "item_id long, text string")
    edited = items[5].split()
    edited[25] = "changed"
    texts = [f"{prose(9, 150)} {items[0].upper()}\n{prose(10, 60)} {items[4]}", prose(11, 40) + " " + " ".join(edited), items[2], prose(12, 400), "", None]
    found = table(spark, texts).select("doc_id", decontamination.benchmark_matches("text", benchmark).alias("m")).collect()
    assert [[m.item_id for m in r.m] for r in found] == [[0, 4], [5], [2], [], [], []]
    assert found[0].m[0].similarity == 1 and (found[0].m[0].start_word, found[0].m[0].end_word) == (150, 170)
    assert 0.75 <= found[1].m[0].similarity < 1
    none = table(spark, texts).select(decontamination.benchmark_matches("text", benchmark.limit(0)).alias("m")).collect()
    assert all(r.m == [] for r in none)


@pytest.mark.parametrize("size", [25, 40, 60])
def test_edited_benchmark_items_are_found(size):
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    random = np.random.default_rng(size)
    items = [[*random.choice(vocabulary, size)] for _ in range(200)]
    match = decontamination.Matcher(tuple((i, " ".join(item)) for i, item in enumerate(items)))
    around = lambda words: " ".join([*random.choice(vocabulary, 50), *words, *random.choice(vocabulary, 50)]).encode()
    cut, at = size // 6, size // 2 if size > 30 else 1  # so that copies still reach the similarity
    edits = {
        "opening cut": lambda item: item[cut:],
        "end cut": lambda item: item[:-cut],
        "word changed": lambda item: [*item[:at], "changed", *item[at + 1 :]],
        "word added": lambda item: [*item[:at], "added", *item[at:]],
    }
    for name, edit in edits.items():
        found = match([around(edit(item)) for item in items])
        recall = np.mean([any(m["item_id"] == i for m in ms) for i, ms in enumerate(found)])
        assert recall >= 0.9, (name, recall)


def test_only_texts_that_share_enough_with_an_item_get_fingerprints(monkeypatch):
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]
    random = np.random.default_rng(9)
    words = lambda n: [*random.choice(vocabulary, n)]
    items = [words(size) for size in (3, 4, 5, 20, 20, 45, 150)]
    match = decontamination.Matcher(tuple((i, " ".join(item)) for i, item in enumerate(items)))
    apart = [word for item in items[3:] for word in [*item[:6], *words(60)]]  # shares with all, too little with any
    whole = [[*words(40), *item, *words(40)] for item in items[3:]]
    texts = [" ".join(text).encode() for text in ([], words(300), apart, *whole, items[4][2:], words(3))]
    asked, votes = [], decontamination.vote_sums
    monkeypatch.setattr(decontamination, "vote_sums", lambda hashes, size: asked.append(size) or votes(hashes, size))
    assert match(texts[:3]) == [[], [], []] and not asked
    found = match(texts)
    assert asked and [[m["item_id"] for m in ms] for ms in found] == [[], [], [], [3], [4], [5], [6], [4], []]
    monkeypatch.setattr(match, "likely_texts", lambda *_: range(len(texts)))
    assert match(texts) == found


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(prose(20 + i, 12) for i in range(6))
    texts = [prose(30, 30) + "\n" + passage, passage + "\n" + prose(31, 30), prose(32, 30), passage, None, "", prose(33, 5) + "\n" + prose(33, 5)]
    rows = line_dedup.remove_repeated_passages(spark, table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], prose(31, 30), texts[2], "", None, "", texts[6]]
    assert [r.lines_removed for r in rows] == [0, 6, 0, 6, 0, 0, 0]
    assert rows[1].source == "s1"


def test_passages_go_whose_lines_stand_alone_before(spark):
    lines = [prose(40 + i, 12) for i in range(5)]
    passage = "\n".join(lines)
    start, longer = "\n".join(lines[:2]), "\n".join([prose(50, 25), prose(51, 3)])
    texts = [*lines, passage, passage, longer.split("\n")[0], longer, longer, start]
    rows = line_dedup.remove_repeated_passages(spark, table(spark, texts)).orderBy("doc_id").collect()
    assert [r.lines_removed for r in rows] == [0] * 6 + [5, 0, 1, 2, 2]
    assert [r.text for r in rows[5:]] == [passage, "", texts[7], prose(51, 3), "", ""]


def test_repeated_passages_match_brute_force(spark):
    random = np.random.default_rng(60)
    pool = [prose(600 + i, int(random.integers(1, 16))) for i in range(40)]
    texts = []
    for _ in range(120):
        at = int(random.integers(0, 36))
        texts.append("\n".join([*(pool[i] for i in random.integers(0, 40, 3)), *pool[at : at + int(random.integers(0, 6))], pool[random.integers(0, 40)]]))
    seen, expected = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if len(" ".join(run).split()) >= line_dedup.LEAST_WORDS:
                    if run in seen:
                        gone |= {*range(a, b)}
                    seen.add(run)
        expected.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    docs = table(spark, texts, _id=lambda i: i, row=lambda i: i, gone=lambda i: i)
    rows = line_dedup.remove_repeated_passages(spark, docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected and sum(r.lines_removed > 0 for r in rows) > 60
    assert all(r._id == r.row == r.gone == r.doc_id for r in rows)
    assert line_dedup.remove_repeated_passages(spark, docs.limit(0)).count() == 0


def test_archives_give_every_page_back(spark):
    big = "".join(prose(i, 3000) for i in range(4))  # several segments and chunks
    pages = ["<p>é</p>", "<p>é</p>", None, "", big, big, "WARC/1.1\r\n\r\n\r\n0\r\n\r\n"]
    source = spark.createDataFrame([(i, f"http://a/{i} b", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    path = new_folder(spark, "archives")
    warc.write_archives(source.repartition(3), path)
    rows = {int(re.search(r"\d+", r.id)[0]): r for r in warc.read_archives(spark, path).collect()}
    assert [rows[i].type for i in range(7)] == ["response", "revisit", "response", "revisit", "response", "revisit", "response"]
    assert all(r.complete for r in rows.values())
    assert all(bytes(rows[i].payload) == (pages[i] or "").encode() for i in (0, 2, 4, 6))
    assert rows[5].refers_to == "<urn:page:4>"


def test_digest_is_base32(spark):
    import base64

    found = spark.range(1).select(warc.base32_sha1(F.lit(b"text"))).first()[0]
    assert found == base64.b32encode(hashlib.sha1(b"text").digest()).decode()


def test_toxicity_on_held_out_labels(spark):
    # Made-up insults mark the toxic half.
    texts = [prose(i, 30) + (" grubling snorfled" if i % 2 else "") for i in range(120)] + ["", None]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(200, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score("text", model)).collect()]
    assert all((score >= 0.5) == bool(i % 2) for i, score in enumerate(scores[80:120]))
    assert scores[120] < 0.5 and scores[121] < 0.5
    empty = toxicity.fit_toxicity(spark, docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_score("text", empty)).first()[0] < 0.01


def test_toxicity_from_few_labels(spark):
    # Made-up insults mark the toxic half; the second model has capital letters only to go by.
    texts = [prose(i, 30) + (" grubling snorfled" if i % 2 else "") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id long, toxic int")
    letters = ["".join(np.random.default_rng(i).choice([*"abcdefghijklmnopqrstuvwxyz   "], 200)) for i in range(40)]
    for rows in (texts, [text.upper() if i % 2 else text for i, text in enumerate(letters)]):
        docs = table(spark, rows)
        model = toxicity.fit_toxicity(spark, docs, labels)
        scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score("text", model)).collect()]
        assert [score >= 0.5 for score in scores[14:]] == [bool(i % 2) for i in range(14, 40)], scores
