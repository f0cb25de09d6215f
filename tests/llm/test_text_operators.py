"""Corpus operators against plain restatements. All texts, credentials and labels are made up."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm import fingerprints, hashing, language_model, mixing, near_texts, near_vectors, pieces, secrets, sharding, toxicity, url_filter
from platewise.llm.components import components
from platewise.llm.queries import URL_RULES, piece_model_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("aeiou") + "".join(rng.choice("bcdfglmnprst") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(200, 1)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "!!!", " ".join(words(4000, 2)), "  two  spaces ", "é ü 漢字\n😀"]
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_assignments_resolve_constants():
    text = 'BASE = "q8Zr" + "T4kLw9"\ndb_password = BASE\nname: "plain words here"\napi_token => \'<your token>\''
    found = {name: value for name, value, *_ in secrets.assignments(text)}
    assert found["db_password"] == "q8ZrT4kLw9"
    named = [text[s:e] for s, e, kind, *_ in secrets.find_secrets(text) if kind == "literal"]
    assert named == ["q8Zr", "T4kLw9"]
    assert secrets.redact("token=abc123def x") == "[SECRET] x"


@pytest.mark.parametrize(
    "declaration",
    [
        "api_secret: str", "api_secret: Optional[Dict[str, str]]", "api_secret: str | None", "var apiSecret string", "apiSecret string",
        "const apiSecret: &'static str", "private apiToken: string", "apiToken?: string", "Dim apiSecret As String", "var apiSecret Masked",
        "def f(user: str, api_secret: str", "DECLARE @api_secret varchar(64)", "String apiSecret", "const apiSecret",
    ],
)
def test_secrets_of_typed_declarations(declaration):
    text = f'{declaration} = "q8ZrT4kLw9"'  # made up for the test
    assert "q8ZrT4kLw9" in [text[s:e] for s, e, kind, *_ in secrets.find_secrets(text) if kind == "literal"]
    assert "q8ZrT4kLw9" not in secrets.redact(text)


def test_all_parts_of_joined_secrets_are_redacted():
    text = 'HEAD = "q8Zr"\nTAIL = "T4kLw9"\nnote = "q8 plain"\ndb_password = HEAD + prefix + "Mx3" + TAIL'  # made up for the test
    assert secrets.redact(text) == 'HEAD = "[SECRET]"\nTAIL = "[SECRET]"\nnote = "q8 plain"\ndb_password = HEAD + prefix + "[SECRET]" + TAIL'


def test_types_are_no_secrets():
    for text in ("apiToken: string", 'private apiId = "q8ZrT4kLw9"', 'if token: page = "q8ZrT4kLw9"', 'f(token: str, page: str = "q8ZrT4kLw9")'):
        assert not [f for f in secrets.find_secrets(text) if f[2] == "literal"]


def test_secrets_of_odd_rows(docs, none):
    assert all(r["secrets"] == [] for r in secrets.scan_secrets(docs).collect())
    assert secrets.scan_secrets(none).count() == 0
    assert sorted(map(str, secrets.redact_secrets(docs).drop("n_chars").collect())) == sorted(map(str, docs.drop("n_chars").collect()))


def test_severity_rises_with_toxic_terms(spark, docs, none):
    rows = [(i, " ".join(words(30, i) + (["vilest"] * (i % 3 + 1) + ["vileness", "grubby"][: i % 3] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_severity(table, table)
    fresh = spark.createDataFrame([(1, "so vilest"), (2, "vilest vileness grubby"), (3, "a calm day"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(fresh, model).collect()}
    assert [got[i]["toxic"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2]["severity"] > got[1]["severity"]
    empty = toxicity.train_severity(none, table.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("toxic").count() == 0


def test_fingerprints_of_each_next_text(docs, none):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        q, after = len(text) // 4, texts[(i + 1) % len(texts)]
        assert got[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - q] + after[:q]).encode()).hexdigest()
    assert got[0]["fingerprint"] == got[2]["fingerprint"] and got[0]["near_next"] > 0.9 and 0.6 < got[2]["near_edited"]
    # The next text is tiny, so the edited version is little more than a part of the original.
    assert got[6]["near_edited"] > 0.99
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_mixture_reaches_its_weights(spark, docs, none):
    rows = [(i, "x" * 99, "en", "big" if i % 10 else "small", 99, 0) for i in range(20_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 600 for n in counts.values())
    assert mixing.mix_sources(none).count() == 0 and mixing.mix_sources(docs).columns == docs.columns


def test_pieces_equal_the_library(docs, none):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    for row in pieces.encode_documents(docs, piece_model_path()).join(docs, "doc_id").collect():
        text = row["text"] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        assert row["ends"][-1:] == ([len(text.encode())] if text else [])
    assert pieces.encode_documents(none, piece_model_path()).count() == 0


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    chars = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("ﬁ", "Ａ", "①", "㌔"):
        length, new = chars.longest_prefix(text.encode(), 0)
        assert length == len(text.encode()) and new.decode() == library.normalize(text)


def test_near_texts_group(docs, none):
    got = {r["doc_id"]: (r["class_id"], r["kept"]) for r in near_texts.near_duplicates(docs).collect()}
    assert got[0] == (0, True) and got[1] == (0, False) and got[2] == (0, False)
    assert got[3] == (3, True) and got[4] == (3, False) and got[5] == (5, True) and got[6] == (6, True)
    assert near_texts.near_duplicates(none).count() == 0


def test_texts_that_share_an_id_are_judged_separately(spark):
    one, two, three = (" ".join(words(100, seed)) for seed in (11, 12, 13))
    rows = [(1, one), (2, one), (2, two), (2, two), (3, three), (3, None), (None, one)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0) for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert sorted(t or "" for i, t in got if i is not None) == sorted([one, two, three, ""]) and (None, one) in got and len(got) == 5


def test_signature_estimates_probability_jaccard():
    a = (np.arange(1, 401, dtype=np.uint64), np.ones(400))
    b = (np.arange(101, 501, dtype=np.uint64), np.ones(400))
    assert near_texts.probability_jaccard(a, b) == pytest.approx(0.6)
    agree = (near_texts.signature(*a, registers=4096) == near_texts.signature(*b, registers=4096)).mean()
    assert agree == pytest.approx(0.6, abs=0.04)


def test_likely_pairs_hold_all_similar_ones():
    rng, sets = np.random.default_rng(3), []
    for k in range(60):
        items = np.unique(np.concatenate([rng.permutation(200)[: 200 - k], rng.integers(200, 5000, k // 2)])).astype(np.uint64)
        row = np.zeros(len(items), [("item", "<u8"), ("weight", "<u4")])
        row["item"], row["weight"] = items, rng.integers(1, 2 + k % 3, len(items))
        sets.append(row)
    likely = set(map(tuple, near_texts.likely_pairs(sets[:30], sets[30:], 0.6).tolist()))
    exact = [[near_texts.probability_jaccard((a["item"], a["weight"]), (b["item"], b["weight"])) for b in sets[30:]] for a in sets[:30]]
    similar = {(i, j) for i in range(30) for j in range(30) if exact[i][j] >= 0.6}
    assert similar and similar <= likely and len(likely) < 900


def test_near_texts_equal_comparison_of_all_pairs(spark):
    rng, texts = np.random.default_rng(5), []
    words = [f"w{k}" for k in range(120)]
    for k in range(150):  # copies of one text with more and more words changed
        changed = {int(at): f"x{k}n{at}" for at in rng.integers(0, 120, k // 40)}
        texts.append(" ".join(changed.get(at, word) for at, word in enumerate(words)))
    sets = [near_texts.shingles(np.array([hash(w) % 2**63 for w in t.split()], np.uint64)) for t in texts]
    root = list(range(len(texts)))
    for _ in range(5):
        for i in range(len(texts)):
            for j in range(i):
                if near_texts.probability_jaccard(sets[i], sets[j]) >= 0.8:
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_texts.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41)], "a long, b long")
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {40: 40, 41: 40}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[200:] = x[:100] + 0.1 * rng.normal(size=(100, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, x[0].tolist())]
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack((x, np.zeros((3, 16)), x[:1]))
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    true = (unit @ unit.T >= 0.9).sum(1) - (np.linalg.norm(unit, axis=1) > 0)
    found = np.array([got[i]["n_links"] for i in range(304)])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert got[303]["component_id"] == 0 and got[301]["kept"]
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_different_vectors_under_one_id_keep_their_links(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (3, [1.0, 0.0]), (4, [0.01, 1.0])]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 1, 1), (1, 1, 1), (3, 1, 1), (4, 1, 1)]


def test_small_and_large_tables_are_searched_by_graphs(spark, monkeypatch):
    """Groups of all sizes are found without a comparison of all vectors."""
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 200)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 50)
    monkeypatch.setattr(near_vectors, "_link_all", None)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1200, 32))
    x[300:500] = x[0] + 0.1 * rng.normal(size=(200, 32))
    x[500:700] = x[1:201] + 0.1 * rng.normal(size=(200, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = np.array([r["n_links"] for r in near_vectors.near_vectors(table).orderBy("vec_id").collect()])
    assert (found <= true).all() and (found[true > 0] == true[true > 0]).mean() >= 0.95


def test_vectors_with_rare_links_are_all_linked(spark, monkeypatch):
    """Small clusters part many of the few pairs, so that only a comparison of all vectors finds them."""
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 4)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1600, 24))
    x[:30] = x[30:60] + 0.42 * rng.normal(size=(30, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.9).sum(1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1600, x[0].tolist())]
    true[x @ x[0] >= 0.9] += 1
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    found = np.array([r["n_links"] for r in got])
    assert 20 < (true > 0).sum() < 70 and (found[:1600] <= true).all() and found[:1600].sum() >= 0.9 * true.sum()
    assert all(r["recall"] >= 0.9 for r in got)


def test_comparison_of_all_vectors_is_exact(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 8))
    x[100:] = x[rng.integers(0, 100, 200)] + 0.15 * rng.normal(size=(200, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near, copies = x @ x.T >= 0.9, np.arange(300) % 3 + 1
    points = spark.createDataFrame([(i, int(copies[i]), bytearray(v.tobytes())) for i, v in enumerate(x)], "id long, copies long, unit binary")
    counts, links = near_vectors._link_all(points, 300, 0.9)
    assert {r["id"]: r["links"] for r in counts.collect()} == dict(enumerate((near @ copies - copies).tolist()))
    group = np.arange(300)
    for _ in range(300):
        group = np.where(near, group, 300).min(1)
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert [got.get(i, i) for i in range(300)] == group.tolist()


def test_urls_follow_the_longest_rule(spark):
    urls = ["https://A.example.com/en/1?x", "http://www.example.com/en/2", "http://b.net/fr/3#t", "http://c.org/", None, "no address", "http://com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/") and got[1][2] == "www.example.com/en/" and got[2][2] == "net/fr/"
    assert got[3] == ("c.org", "/", None) and got[4] == got[5] == ("", "", None) and got[6] == ("com", "", None)


def test_urls_are_blocked_only_on_evidence(spark):
    urls = [f"http://a.net/{part}/{i}" for part in ("es", "fr", "de", "en") for i in range(20)] + ["http://a.net/es", "http://b.org/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["verdict"], r["blocked_share"]) for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert all(got[i][0] == "block" for i in range(40)) and all(got[i] == ("allow", None) for i in range(40, 80))
    assert got[80][0] == "block" and got[81] == ("allow", None)


def test_language_model_prefers_seen_order(spark, none):
    line = "The small dog runs home"
    rows = [(i, line, False) for i in range(50)] + [(50, line, True), (51, "home runs dog small the", True), (52, None, True)]
    got = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    base = 6 * math.log10(50.1 / (300 + 0.1 * 7))
    assert got[50]["base_score"] == pytest.approx(base) and got[51]["base_score"] == pytest.approx(base)
    assert got[50]["score"] > got[51]["score"] and got[52]["n_tokens"] == 1 and got[50]["train_tokens"] == 300


def test_language_model_equals_a_plain_one(spark, none):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"W{int(w)}" for w in rng.zipf(1.4, rng.integers(0, 60)) % 40) for _ in range(300)]
    rows = [(i, t, i % 5 == 0) for i, t in enumerate(texts)] + [(300, texts[7], False), (301, None, None), (302, "new words", True), (302, "W1", True)]
    tokens = [[*(t or "").lower().split(), None] for _, t, _ in rows]
    train = [t for t, r in zip(tokens, rows) if not r[2]]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["", *t], t))
    runs = Counter(r for t in train for r in zip(["", *t], t, t[1:]))
    normaliser, m = sum(words.values()) + 0.1 * (len(words) + 1), language_model.CONTEXT_WEIGHT
    base, score = Counter(), Counter()
    for (i, _, _), text in zip(rows, tokens):
        for u, v, w in zip([None, "", *text], ["", *text], text):
            share = (words[w] + 0.1) / normaliser
            base[i] += math.log10(share)
            share = (pairs[v, w] + m * share) / ((words[v] if v else len(train)) + m)
            score[i] += math.log10((runs[u, v, w] + m * share) / (pairs[u, v] + m) if v else share)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = language_model.score_texts(docs, tokens_per_shard=100).collect()
    assert len(got) == len(base)
    for r in got:
        assert r["base_score"] == pytest.approx(base[r["doc_id"]])
        assert r["score"] == pytest.approx(score[r["doc_id"]], abs=0.01 * r["n_tokens"])
    assert language_model.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_hash_tables_are_kept_once_whatever_the_length_of_texts():
    long, short = hashing._powers(700_000), hashing._powers(10)
    assert short[0] is long[0] and short[1] is long[1]
    assert (long[0][:1000] * long[1][:1000] == 1).all()


def test_trie_finds_every_pair():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 1 << 40, 5000, dtype=np.uint64))
    sequence = language_model.MonotoneSequence(values, 1 << 40)
    asked = np.concatenate((values, rng.integers(0, 1 << 40, 5000, dtype=np.uint64)))
    index, found = sequence.successor(asked)
    assert (index == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()


def test_shards_are_even_and_gapless(spark, none):
    rows = [(i, "same text" if i % 3 == 0 else "y" * (i % 90), "en", f"s{i % 5}", 0, 0) for i in range(3000)] + [(None, None, None, None, None, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and len(got) == 3001 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shard_documents(none).count() == 0


def test_equal_vectors_are_equal_points_whatever_rows_surround_them():
    made_up = [[3.0, 4.0], None, [], [0.0, 0.0], [None, 1.0], [float("inf"), 1.0], *np.random.default_rng(0).normal(size=(300, 64)).tolist()]
    vectors = pa.array(made_up, pa.list_(pa.float64()))
    units = near_vectors._units(vectors)
    assert np.frombuffer(units[0]).tolist() == [0.6, 0.8] and units[1:6] == [None] * 5
    assert units == [near_vectors._units(vectors[i : i + 1])[0] for i in range(len(vectors))]
