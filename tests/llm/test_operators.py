"""Each operator against a plain version of itself, on small rows with odd ones among them.

Texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tavola.llm import (components, decontamination, jaccard_join, language, language_model, line_templates, nearest_vectors, packing,
                        personal_data, quality, subwords, text_likelihood, token_records)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, class int, row string, size int"
PIECES = ["the", "of", "ing", "er", "Tha", "ON", "né", "ß", "re", "st", "a", "漢", "7", "li"]


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")


def made_up(count, seed=1):
    """Random texts, near and exact copies, odd white space, null, empty and a very long one."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(PIECES, k=draw.randint(1, 3))) + draw.choice(["", "", ".", ","])
    texts = [" ".join(word() for _ in range(draw.randint(1, 90))) for _ in range(count)]
    for k in range(0, count // 2, 3):
        words = texts[k].split(" ")
        words[draw.randrange(len(words))] = word()
        texts += [texts[k], " ".join(words)]
    return [*texts, None, "", " \t\n", "one", "ONE\ttwo\x0bthree", " ".join(texts[:40]) * 3]


def frame(spark, texts, schema=SCHEMA):
    """Rows with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i + 10, text, 1, "x", 2) for i, text in enumerate(texts)], schema).repartition(3)


def rows(result, key="doc_id"):
    return {row[key]: row for row in result.collect()}


@pytest.fixture(scope="module")
def texts():
    return made_up(60)


def test_contamination_equals_a_plain_scan(spark, texts):
    items = [" ".join(texts[3].split(" ")[:30] + ["end"]), texts[5], None, "", "ONE two", texts[5]]
    benchmark = spark.createDataFrame([(i, text, 1) for i, text in enumerate(items)], "item_id long, text string, length int")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        own = words(text)
        for k in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[k:k + 10])].add(str(item))
    found = rows(decontamination.contamination_report(frame(spark, texts), benchmark))
    for i, text in enumerate(texts):
        own, hit, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held |= windows[tuple(own[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert tuple(found[i + 10])[1:] == (len(own), len(hit), len(held), digest, bool(hit))
    kept = decontamination.without_contaminated(frame(spark, texts), benchmark)
    assert {row["doc_id"] for row in kept.collect()} == {i for i, row in found.items() if not row["contaminated"]}
    cut = decontamination.without_passages(frame(spark, texts), benchmark)
    assert cut.count() == len(texts)
    assert not any(row["contaminated"] for row in rows(decontamination.contamination_report(cut, benchmark.where("item_id = 5"))).values())


def test_similarity_join_equals_all_pairs(spark):
    texts = made_up(80, seed=3)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    lowest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if lowest == [lowest[k] for k in lowest]:
            break
    found = rows(jaccard_join.similar_documents(frame(spark, texts)))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {
        i + 10: (len(own), lowest[i] + 10) for i, own in enumerate(sets)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = rows(components.connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {node: row["component"] for node, row in found.items()} == {
        **{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 120)}}


def test_recurring_lines_stay_in_their_first_document(spark):
    line = "to all who read this line it is the same everywhere 2024"
    own = ["only here %d we say something that nobody else says" % k + " x" * k for k in range(4)]
    texts = [line + "\n" + own[0], own[1] + "\n" + line.replace("2024", "1999"), None, "", "short line\n" + own[2], "short line",
             own[3] + "\n" + line.replace("same", "SAME")]
    found = rows(line_templates.without_recurring_lines(frame(spark, texts)))
    assert [found[i + 10]["text"] for i in range(7)] == [texts[0], own[1], None, "", texts[4], "", own[3]]


def test_short_lines_recur_only_with_the_same_tokens(spark):
    texts = ["All rights reserved.\n\nfirst", "second\n\nAll  rights reserved.", "Page 12\n\t\nthird", "Page 13\n\t\nAll rights reserved!",
             "All rights reserved.\nPage 12", "twice\ntwice"]
    found = rows(line_templates.without_recurring_lines(frame(spark, texts)))
    assert [found[i + 10]["text"] for i in range(6)] == [texts[0], "second\n", texts[2], texts[3], "", texts[5]]


def test_subword_ids_equal_the_tokenizer(spark, texts):
    encoder = subwords.encoder(subwords.vocabulary_path())
    odd = ["It's DON'T <|endoftext|> a<|ENDOFTEXT|>b", "İstanbul ΑΣ. Å ...a,b ''s x y\x1cz 漢字。 12ab 3.5% _a_", "ñ..;' \U0001f600!?"]
    for text in [*texts, *odd]:
        expected = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_packing_is_whole_gapless_and_tight(spark, texts):
    path = subwords.vocabulary_path()
    found = packing.pack(packing.document_pieces(frame(spark, texts), path, capacity=64, with_ids=True), capacity=64).toPandas()
    for doc_id, own in found.sort_values("piece").groupby("doc_id"):
        ids = subwords.encoder(path).encode(texts[doc_id - 10]) + np.array([1], "<u4").tobytes()
        assert b"".join(own["ids"]) == ids and (own["length"].iloc[:-1] == 64).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(part) for part in own["ids"]]
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().iloc[:-1]] and own["length"].sum() <= 64
    rooms = []  # best fit, piece by piece, longest first
    for length in sorted(found["length"], reverse=True):
        room = min((room for room in rooms if room >= length), default=None)
        if room is None:
            room = 64
        else:
            rooms.remove(room)
        rooms.append(room - length)
    assert found["sequence_id"].nunique() == len(rooms)
    assert packing.pack(packing.document_pieces(frame(spark, []), path)).count() == 0


def test_token_records_round_trip(spark, texts, scratch):
    path = subwords.vocabulary_path()
    files = token_records.write_records(frame(spark, texts), "file://" + scratch, path)
    found, before = rows(token_records.read_records(files, "file://" + scratch)), 0
    for i, text in enumerate(texts):
        ids = subwords.encoder(path).encode(text) + np.array([2], "<u4").tobytes()
        assert tuple(found[i + 10]) == (i + 10, before, len(ids) // 4, ids)
        before += len(ids) // 4
    file = files.first()["file"]
    entry = token_records.read_index("file://" + scratch, file)[-1]
    assert token_records.read_at("file://" + scratch, file, int(entry["offset"])).astype("<u4").tobytes() == found[entry["doc_id"]]["ids"]
    with open(f"{scratch}/{file}", "r+b") as data:
        data.seek(14)
        data.write(b"\xff\xff")
    with pytest.raises(ValueError), open(f"{scratch}/{file}", "rb") as data:
        token_records.read_record(data)


def test_word_baseline_equals_plain_counts(spark, texts):
    documents = frame(spark, texts)
    found = rows(text_likelihood.text_likelihood(documents, documents.where("doc_id % 3 > 0")))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None] for text in texts]
    counts = collections.Counter(token for i, own in enumerate(tokens) if (i + 10) % 3 for token in own)
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in own)
        row = found[i + 10]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_model_learns_from_every_neighbour_once(spark, texts):
    path = subwords.vocabulary_path()
    gathered = text_likelihood.gather(frame(spark, texts).select("doc_id", "text"), path)
    vocabulary = language_model.Vocabulary(np.arange(language_model.IDS)[::-1].astype(float))
    expected = collections.Counter()
    for text in texts:
        ids = [language_model.START_ID, *np.frombuffer(subwords.encoder(path).encode(text), "<u4").tolist(), language_model.END_ID]
        expected.update(min(a, language_model.INPUTS - 1) * (language_model.TOLD_APART + 1) + min(b, language_model.TOLD_APART) for a, b in zip(ids, ids[1:]))
    counts = text_likelihood._neighbours(gathered.where("ids is not null").select("ids"), vocabulary)
    assert {int(place): counts[place] for place in np.flatnonzero(counts)} == expected


def test_padding_changes_no_gradient():
    draw = np.random.default_rng(6)
    vocabulary = language_model.Vocabulary(draw.integers(0, 50, language_model.IDS).astype(float))
    window = draw.integers(0, language_model.IDS, (1, language_model.WINDOW + 1))
    window[0, 9:] = language_model.PADDING
    empty = np.full_like(window, language_model.PADDING)
    alone = language_model.gradients(language_model.random_weights(), vocabulary, window)
    beside = language_model.gradients(language_model.random_weights(), vocabulary, np.concatenate([window, empty]))
    assert beside[0] == pytest.approx(alone[0])
    for name, slope in alone[1].items():
        assert beside[1][name] == pytest.approx(slope, abs=1e-6)


def test_model_scores_each_id_once_and_its_gradients_are_right():
    draw = np.random.default_rng(3)
    vocabulary = language_model.Vocabulary(draw.integers(0, 50, language_model.IDS).astype(float))
    weights = {name: value.astype(np.float64) for name, value in language_model.random_weights().items()}
    windows = draw.integers(0, language_model.IDS, (3, language_model.WINDOW + 1))
    loss, slopes = language_model.gradients(weights, vocabulary, windows)
    for name in ("embedding", "query", "value", "hidden", "output"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        moved = {**weights, name: weights[name].copy()}
        moved[name][place] += 1e-4
        assert (language_model.gradients(moved, vocabulary, windows)[0] - loss) / 1e-4 == pytest.approx(slopes[name][place], rel=0.02)
    long = [draw.integers(0, 2000, size) for size in (1, 31, 32, 33, 200)]
    together = language_model.score_texts(weights, vocabulary, long)
    assert together == pytest.approx(np.concatenate([language_model.score_texts(weights, vocabulary, [ids]) for ids in long]), rel=1e-5)


def test_words_are_encoded_once_and_ids_equal_whole_texts(texts):
    own = subwords.encoder(subwords.vocabulary_path(), "<u2")
    asked = collections.Counter()

    class Counting:
        encode = staticmethod(own.encode)

        def __getitem__(self, word):
            asked[word] += 1
            return own[word]

    odd = [*texts, "a <|endoftext|> b", None, "a A\na"]
    found = list(text_likelihood._read(pa.array(odd), Counting()))
    assert [ids.tolist() for _, ids in found] == [[*np.frombuffer(own.encode(text), "<u2").tolist(), language_model.END_ID] for text in odd]
    assert [len(words) for words, _ in found] == [len((text or "").encode().split()) for text in odd]
    assert set(asked.values()) == {1}


def test_gradients_of_biases_keys_positions_and_groups_are_right():
    draw = np.random.default_rng(4)
    vocabulary = language_model.Vocabulary(draw.integers(0, 50, language_model.IDS).astype(float))
    weights = {name: value.astype(np.float64) for name, value in language_model.random_weights().items()}
    windows = draw.integers(0, language_model.IDS, (3, language_model.WINDOW + 1))
    loss, slopes = language_model.gradients(weights, vocabulary, windows)
    for name in ("key", "position", "group", "group_bias", "hidden_bias", "output_bias"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        moved = {**weights, name: weights[name].copy()}
        moved[name][place] += 1e-4
        assert (language_model.gradients(moved, vocabulary, windows)[0] - loss) / 1e-4 == pytest.approx(slopes[name][place], rel=0.02)


def test_personal_data_rules_and_additions(spark):
    sample = ["Call +1 (443) 555-5793 now", "x 4556737586899855 y", "at 10.2.3.4 or 300.1.1.1", "a.b@mail.example.com, c@d", None, "", "id 12 and 2021-06-15"]
    found = rows(personal_data.personal_data(frame(spark, sample)))
    assert [found[i + 10]["spans"] for i in range(7)] == [
        "phone:5:22", "card:2:18", "ip:3:11", "email:0:20", "", "", ""]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(2)
    for _ in range(5000):
        text = "".join(draw.choices("ab1.@@-+ ", k=draw.randint(1, 25)))
        assert [(a, b) for _, a, b in personal_data._emails(text)] == [match.span() for match in plain.finditer(text)]


def test_classifiers_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    told = language.document_languages_at(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert told.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = quality.document_quality_at(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert judged.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_classifiers_on_odd_rows(spark, texts):
    documents = frame(spark, [*texts, "1 2 3"]).withColumn("lang", F.lit("xx"))
    found = rows(language.predict(documents, *language.train(documents)))
    assert [found[i + 10]["lang_pred"] for i, text in enumerate([*texts, "1 2 3"]) if not re.search(r"[^\W\d_]", text or "")] == ["und"] * 4
    assert {row["lang_pred"] for row in rows(language.predict(documents, *language.train(documents.limit(0)))).values()} == {"und"}
    scores = [row["score"] for row in quality.score(quality.with_statistics(documents), {}).collect()]
    assert scores == [0.5] * (len(texts) + 1)


def test_nearest_vectors_find_nearly_all(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(1500, 16)).astype(np.float32)
    values[40:80] = values[40]
    table = [(k, row.tolist()) for k, row in enumerate(values)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    found = nearest_vectors.nearest(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).toPandas()
    scores = (values[::20, None].astype(float) * values[None].astype(float)).sum(axis=2)
    scores[np.arange(75), np.arange(75) * 20] = -np.inf
    hits = 0
    for query, own in found.groupby("query_id"):
        best = np.lexsort((np.arange(1500), -scores[query // 20]))[:20]
        hits += len(set(best) & set(own["vec_id"]))
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and len(own) == 20
    assert hits >= 0.9 * 75 * 20


def test_only_the_best_candidates_of_each_query_leave_a_share():
    draw = np.random.default_rng(8)
    values = draw.normal(size=(3000, 24)).astype(np.float32)
    values[100:160] = values[100]
    ids, centres = draw.permutation(3000), values[:12]
    asked = np.arange(0, 3000, 50)
    rotation = np.linalg.qr(draw.normal(size=(24, 24)))[0].astype(np.float32)
    lists = (values @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
    rows, found, scores = nearest_vectors.best_in_share(ids[asked], values[asked], lists, ids, values, centres, rotation, len(centres), 20)
    assert len(rows) == len(asked) * 20
    products = values[asked].astype(float) @ values.astype(float).T
    products[np.arange(len(asked)), asked] = -np.inf
    for k, own in enumerate(asked):
        best = np.sort(products[k])[::-1][:20]
        assert np.isin(scores[rows == k].round(9), best.round(9)).mean() >= 0.9
        assert ids[own] not in found[rows == k]
    tied = np.sort(np.delete(ids[100:160], 0))[:20]
    assert found[rows == 2].tolist() == tied.tolist()


def test_language_of_a_text_is_its_own(spark):
    known = {"en": "the cat sat on the mat and looked at them", "fr": "le chat est assis sur le tapis où il était né"}
    known = {lang: " ".join([text] * 500) for lang, text in known.items()}
    labelled = spark.createDataFrame([(text, lang, 1) for lang, text in known.items() for _ in range(20)], "text string, lang string, class int")
    model = language.train(labelled)
    texts = ["a", "the mat", "é", "½", "²①Ⅷ", None, "", "le tapis", "7 !"]
    together = rows(language.predict(frame(spark, texts).coalesce(1), *model))
    for i, text in enumerate(texts):
        assert together[i + 10] == language.predict(frame(spark, texts).where(f"doc_id = {i + 10}"), *model).first()
        assert (together[i + 10]["lang_pred"] == "und") == (not any(letter.isalpha() for letter in text or ""))
    assert [together[k]["lang_pred"] for k in (11, 17)] == ["en", "fr"]
    documents = labelled.select("text", "lang").union(spark.createDataFrame([("Добрый день, как дела", None), ("½", None)], "text string, lang string"))
    assert {row["text"] for row in language.known_language_only(documents).collect()} == set(known.values())


def test_greek_passages_are_found_whatever_stands_between_the_words(spark):
    text = "ΝΟΜΟΣ.ΑΘΗΝΑ ΛΟΓΟΣ.ΠΟΛΗ " * 6
    report = decontamination.contamination_report(frame(spark, [text]), spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert report.first()["n_hit"] == 24


def test_columns_named_like_results_survive(spark, texts):
    documents = frame(spark, texts, "doc_id long, text string, spans int, lines string, document int")
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    for kept in (decontamination.without_passages(documents, benchmark), line_templates.without_recurring_lines(documents)):
        assert kept.columns == documents.columns and kept.select("spans", "lines", "document").distinct().count() == 1
