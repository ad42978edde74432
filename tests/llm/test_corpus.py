"""Corpus operators against plain Python on small, made-up documents with odd rows among them."""

import collections
import hashlib
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm import contamination, extraction, fingerprint, language, lines, packed, pieces, repeats, warc
from tripmart.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id long, text string, lang string, spans string, found string"


def made_up_texts():
    """Random words: copies, near copies, shared lines, periodic text, NULL, empty and wordless texts."""
    draw = random.Random(4)

    def words(count):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(count))

    texts = ["\n".join([words(30), "Shared line. ", words(draw.randint(1, 80))]) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5].replace(" a", " b", 1), texts[6] + " one more", "", None, "...", "\n\n", "x", "ab" * 150,
              "A b\tc d ▁ é 字 🙂", "  SHARED LINE.\t", words(3000)]
    texts += ["".join(draw.choices("abcdefgh", k=period)) * 5 for period in range(59, 63)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "aa", "clashing", "clashing") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_strings_match_brute_force(docs, texts):
    found = {row.doc_id: row for row in repeats.without_repeats(docs).collect()}
    seen = set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            window = data[at:at + repeats.LENGTH]
            gone[at:at + repeats.LENGTH] |= window in seen
            seen.add(window)
        assert bytes(found[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone]), i
        assert sum(span.end - span.first for span in found[i].spans) == gone.sum()


def test_pieces_decode_to_the_text(docs, texts):
    encoded = pieces.encode_documents(docs)
    back = {row.doc_id: row.text for row in pieces.decode_documents(encoded).collect()}
    assert back == {i: text and text.replace("▁", " ") for i, text in texts.items()}


def test_pieces_have_the_best_score():
    coder = pieces.coder_of(pieces.read_model(pieces.default_model()))
    scores = {piece: coder.automaton.score[state] for piece, state in
              ((bytes(coder.surface[number]), state) for state, number in enumerate(coder.automaton.number)
               if coder.automaton.length[state])}
    for word in ("theses", "unbelievable", "été", "字x", "aaaaaaa"):
        data = word.encode()
        best = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            best[end] = max(best[start] + scores.get(data[start:end], -np.inf) for start in range(end))
        ids = np.frombuffer(coder.automaton.segment([data])[0], np.int32)
        assert b"".join(coder.surface[i] for i in ids) == data
        assert sum(scores[bytes(coder.surface[i])] for i in ids) == pytest.approx(best[-1])


def test_languages_of_held_out_texts():
    draw = random.Random(1)
    words = {"aa": ["the", "and", "with", "thing"], "bb": ["für", "und", "schön", "nicht"]}
    samples = [(lang, " ".join(draw.choices(words[lang], k=draw.randint(5, 60)))) for lang in words for _ in range(150)]
    draw.shuffle(samples)
    network = language.ByteNetwork(sorted(words))
    rows = np.concatenate([language.windows_of(text)[:1] for _, text in samples])
    labels = np.array([network.languages.index(lang) for lang, _ in samples])
    network.train(rows[:200], labels[:200])
    assert (network.probabilities(rows[200:]).argmax(axis=1) == labels[200:]).mean() > 0.97


def test_languages_are_learnt_from_different_texts(spark, monkeypatch):
    texts = [" ".join(["word", *(chr(97 + int(digit)) for digit in str(number))]) for number in range(100, 140)]
    rows = [(text, "aa") for number, text in enumerate(texts) for _ in range(1 if number % 4 else 50)]
    learnt = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda network, rows, labels: learnt.extend(map(bytes, rows)))
    language.train_network(spark.createDataFrame(rows, "text string, lang string"), per_language=30)
    assert len(learnt) == len(set(learnt)) == 30


def test_texts_without_letters_have_no_language(docs, texts):
    network = language.ByteNetwork(["aa", "bb"])
    found = {row.doc_id: row for row in language.identify(docs, network).collect()}
    for i, text in texts.items():
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), i
        assert 0 <= found[i].score <= 1


def test_no_language_is_known_without_labelled_texts(docs):
    for unlabelled in (docs.limit(0), docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang != ''"), docs.where("text IS NULL")):
        network = language.train_network(unlabelled)
        assert {(row.lang_pred, row.score) for row in language.identify(docs, network).collect()} == {("und", 0.0)}
        assert language.identify(docs.limit(0), network).count() == 0


def test_recognised_texts_keep_their_columns(spark):
    """Prose stays, texts without letters go, and short texts stay whatever their score; the texts are made up."""
    draw = random.Random(3)
    words = {"aa": ["the", "and", "with", "thing"], "bb": ["für", "und", "schön", "nicht"]}
    rows = [(lang, " ".join(draw.choices(words[lang], k=90)), "own") for lang in words for _ in range(150)]
    docs = spark.createDataFrame(rows + [(None, "...", "own"), (None, None, "own"), (None, "x", "own")], "lang string, text string, score string")
    network = language.train_network(docs)
    kept = language.recognised(docs, network).collect()
    assert len(kept) == 301 and {row.score for row in kept} == {"own"}
    assert language.recognised(docs, network, least=1.1).count() == 1


def kept_lines(texts, least):
    def key(line):
        return re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).encode().lower()

    counts = collections.Counter(k for text in texts.values() for k in {key(line) for line in (text or "").split("\n")} if k)
    return {i: "\n".join(line for line in (text or "").split("\n") if counts[key(line)] < least) for i, text in texts.items()}


def test_line_index_drops_frequent_lines_and_can_be_undone(spark, docs, texts, tmp_path):
    index = lines.LineIndex(spark, str(tmp_path / "index"), min_documents=5).add(docs)
    assert {row.doc_id: row.text for row in index.kept(docs).collect()} == kept_lines(texts, 5)
    index.remove(docs.where("doc_id >= 4"))
    first = {i: text for i, text in texts.items() if i < 4}
    assert {row.doc_id: row.text for row in index.kept(docs.where("doc_id < 4")).collect()} == kept_lines(first, 5)
    index.add(docs.where("doc_id >= 4"))
    assert {row.doc_id: row.text for row in index.kept(docs).collect()} == kept_lines(texts, 5)


def test_lines_sent_to_large_filters_give_the_same(spark, docs, texts, tmp_path):
    index = lines.LineIndex(spark, str(tmp_path / "index"), min_documents=2, shard_lines=2, broadcast_bytes=0).add(docs)
    assert index.shards > 1
    kept = index.kept(docs.withColumn("n_lines", docs.found), with_counts=False)
    assert {row.doc_id: (row.text, row.n_lines) for row in kept.collect()} == {
        i: (text, "clashing") for i, text in kept_lines(texts, 2).items()}


def test_cuckoo_filter_keeps_all_but_deleted_keys():
    keys = [hashlib.md5(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    held = lines.filled(keys[:2000])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01


def test_packed_ids_survive_and_can_be_read_at_random():
    draw = np.random.default_rng(2)
    for bits in (1, 7, 16, 17, 31):
        ids = draw.integers(0, 1 << bits, 1000)
        assert (packed.unpack(packed.pack(ids, bits), len(ids), bits) == ids).all()


def test_packed_files_hold_the_tokenizers_ids(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed.write_packed(docs, str(tmp_path / "ids"), path, end_id=2, shard_text_bytes=5000)
    found = packed.read_packed(spark, str(tmp_path / "ids")).orderBy("shard", "shard_start").collect()
    assert [row.doc_id for row in found] == list(texts)
    tokenizer = Tokenizer.from_file(path)
    for row in found:
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, row.doc_id


def test_plain_words_skip_the_splitter():
    """Only words with other characters than small letters are normalized and split; ids are the tokenizer's own."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packed.word_tokens.__wrapped__(file.read(), "H")
    full, split = words.tokenizer, []
    words.tokenizer = SimpleNamespace(
        model=full.model, normalizer=full.normalizer, encode=full.encode,
        pre_tokenizer=SimpleNamespace(pre_tokenize_str=lambda text: split.append(text) or full.pre_tokenizer.pre_tokenize_str(text)))
    texts = ["plain words, plain words", "It's 12 o\u0308fen\u00a0(caf\u00e9)  it's", "an <|endoftext|> inside", "", None, "x" * 50 + " plain", "\u0130 \u00c9T\u00c9"]
    for _ in range(2):
        got = [list(np.frombuffer(ids, "<u2")) for ids in words.encode(pa.array(texts))]
        assert got == [full.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert split and not any(word in " ".join(split).split() for word in ("plain", "words", "inside"))


def test_packed_files_stay_small_however_much_a_task_writes(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(packed, "FILE_BYTES", 1000)
    packed.write_packed(docs, str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    found = packed.read_packed(spark, str(tmp_path / "ids")).orderBy("shard", "shard_start").collect()
    assert [row.doc_id for row in found] == list(texts)
    sizes = collections.Counter()
    for row in found:
        sizes[row.shard] += 2 * row.n_tokens
    assert len(sizes) > 1 and max(sizes.values()) <= 2000 + 2 * max(row.n_tokens for row in found)


def test_benchmark_windows_match_brute_force(spark, docs, texts):
    items = [(1, " ".join((texts[0] or "").split()[5:25])), (2, "x"), (3, None), (4, "..."), (5, texts[10])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in contamination.contamination(docs, benchmark).collect()}
    windows = collections.defaultdict(set)
    for item, text in items:
        words = contamination.words_of(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at:at + 13])].add(str(item))
    for i, text in texts.items():
        words, hit, named = contamination.words_of(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if here := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    named |= here
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(named)), i


def test_main_text_of_unseen_layouts():
    field = extraction.train_field(400)
    right = total = 0
    for page, wanted in labelled_pages(100, seed=50):
        blocks = extraction.blocks_of(page)
        labels = field.decode(field.emissions(blocks))
        right += sum((text in wanted) == bool(label) for (text, _, _), label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.97
    assert extraction.main_text(field, None) == extraction.main_text(field, "<p") * 0 == ""


def test_head_may_lack_its_end_tag():
    page = "<html><head><title>Title</title><style>p {{}}</style>{}<body><p>Some text.</p></body></html>"
    found = extraction.blocks_of(page.format(""))
    assert [text for text, _, _ in found] == ["Some text."] and found == extraction.blocks_of(page.format("</head>"))


def test_fingerprints_tell_the_share_of_common_paragraphs(spark, texts):
    named = [(i, text or "") for i, text in texts.items()]
    rows = [(i, "p", text, named[i - 1][1]) for i, text in named]
    pairs = spark.createDataFrame(rows, "doc_id long, pair string, a string, b string").selectExpr("doc_id", "pair", "a", "b")
    pairs = pairs.select("doc_id", "pair", fingerprint.paragraphs(pairs.a).alias("left"), fingerprint.paragraphs(pairs.b).alias("right"))
    found = {row.doc_id: row.likeness for row in fingerprint.likeness(pairs).collect()}
    for i, _, a, b in rows:
        a, b = set(a.split("\n")), set(b.split("\n"))
        assert found[i] == pytest.approx(len(a & b) / len(a | b)), i


def test_next_document_goes_round(docs, texts):
    found = {row.doc_id: row.next_text for row in fingerprint.with_next(docs).collect()}
    assert found == {i: texts[(i + 1) % len(texts)] for i in texts}


def test_archives_keep_pages_and_point_to_shared_payloads(spark, tmp_path):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a/", long), (2, "http://b/", long), (3, "http://c/\r\nX: y", "short"), (4, None, "short"), (5, "http://d/", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    records = warc.read_records(spark, str(tmp_path / "warc"))
    assert records.count() == 15
    found = {row.response.record_id.split(":")[2]: row for row in warc.transactions(records).collect()}
    assert [found[str(i)].response.record_type for i in range(1, 6)] == ["revisit", *["response"] * 4]
    assert found["1"].response.refers_to == found["2"].response.record_id
    assert bytes(found["2"].response.content).endswith(long.encode())
    assert all(found[str(i)].request and found[str(i)].metadata for i in range(1, 6))
