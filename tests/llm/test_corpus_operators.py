"""The corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import chat, decontamination, language_id, line_dedup, lm_scoring, packing, pii, quality, simhash, token_files, tokens
from tillroll.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, h1 string, _gone int, key string, block int"


def prose(n: int, seed: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('bdfgklmnprst')}{rng.randrange(vocabulary)}" for _ in range(n))


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x", 1, None, i) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, tied, repeated and long texts."""
    base = prose(300, 1)
    texts = [None, "", "  \n\t ", "word", "Two words", base, base, base + " more", base.upper(), prose(60_000, 2), "Zażółć GĘŚLĄ\nİ ß\x0b x"]
    texts += [prose(80, s) + "\nThis line is shared by many\n" + prose(5, s) for s in range(10, 22)]
    return list(enumerate(texts))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    vocabulary = tokens.vocabulary("byte_bpe_50k.json")
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(none, path, vocabulary, 2)
    results = [
        decontamination.leaked_items(none, items), decontamination.without_leaks(none, items), line_dedup.drop_shared_lines(none),
        chat.chat_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        lm_scoring.score_documents(none), pii.replace_personal_data(none, "k"), language_id.label_languages(none, language_id.learn(none)),
        quality.judge(none), quality.keep_good(none), packing.pack_documents(none, vocabulary, 1),
        simhash.near_duplicates(none), simhash.keep_one_of_each_group(none), token_files.read_token_files(spark, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_shared_lines_match_brute_force(spark, odd_texts):
    df = make_docs(spark, odd_texts)
    out = line_dedup.drop_shared_lines(df, counts=("n", "dropped"))
    assert out.columns == [*df.columns, "n", "dropped"]

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in odd_texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for row in out.collect():
        lines = (dict(odd_texts)[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == row.doc_id]
        assert (row.text or "") == "\n".join(kept) and (row.n, row.dropped) == (len(lines), len(lines) - len(kept))
        dropped += row.dropped
    assert dropped == 11 + 2  # the shared line, the copy of a text and its upper-case form


def components(prints: dict, bits: int) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rows = simhash.near_duplicates(make_docs(spark, odd_texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert {r.doc_id: r.component_id for r in rows} == components(prints, 2)
    assert prints[0] == prints[1] == prints[2] == 0 and prints[5] == prints[6] == prints[8]
    kept = simhash.keep_one_of_each_group(make_docs(spark, odd_texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(prints, 2).values()))


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("large_block", [1, 1000])
def test_close_pairs_connect_the_same_either_way(spark, bits, large_block):
    rng = random.Random(3)
    prints = {}
    for _ in range(6):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.setdefault(base, len(prints))
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for p, i in prints.items()]
    pairs = simhash.close_pairs(spark.createDataFrame(signed, "id long, fp long"), bits, large_block).collect()
    wanted = components({i: p for p, i in prints.items()}, bits)
    found = {i: i for i in wanted}
    for _ in found:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    assert found == wanted


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [(i, prose(rng.randint(15, 90), 100 + i)) for i in range(60)] + [(900, None), (901, "too short"), (902, "")]
    texts, wanted = [(0, None), (1, ""), (2, prose(500, 77))], set()
    for i, item in items[:60]:
        words = item.split()
        for w in rng.sample(range(len(words)), len(words) // 20):
            words[w] = words[w] + "x"
        texts.append((10 + i, prose(50, 500 + i) + " " + " ,\n".join(words).upper() + " " + prose(30, 700 + i)))
        wanted.add((10 + i, i, 50))
    docs, bench = make_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in decontamination.leaked_items(docs, bench).collect()}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)
    clean = decontamination.without_leaks(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, _ in texts} - {f[0] for f in found}


def test_short_items_are_found_as_whole_copies(spark):
    items = [(1, "What is the capital of France?"), (2, "Yes"), (3, prose(20, 5))]
    texts = [(0, prose(30, 1) + " what is THE capital, of France " + prose(9, 2)), (1, "What is the capital of Spain?"), (2, "capital of France"),
             (3, "what is the capital of"), (4, "France yes"), (5, "What is the capital of France")]
    docs, bench = make_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(r) for r in decontamination.leaked_items(docs, bench).collect()}
    assert found == {(0, 1, 30, 0), (5, 1, 0, 0), (4, 2, 1, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {1, 2, 3, 4}


def test_edits_match_brute_force(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(8)
    items = [(i, prose(12 + i, 300 + i)) for i in range(8)]
    texts = []
    for i, item in items:
        words = item.split()
        words[rng.randrange(len(words))] += "xy"
        texts.append((i, prose(15, 900 + i) + " " + " ".join(words) + " " + prose(5, 950 + i)))
    found = decontamination.leaked_items(make_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == 8
    for row in found:
        words, item = dict(texts)[row.doc_id].lower().split(), dict(items)[row.item_id].lower()
        n = len(item.split())
        tries = [(edits(" ".join(words[a : a + n]), item), a) for a in range(len(words) - n + 1)]
        assert (row.edits, row.start) == min(tries)


@pytest.mark.parametrize("pick", ["every fifth", "random"])
def test_heavily_edited_items_of_any_length_are_found(spark, pick):
    rng = random.Random(4)
    items = [(i, prose(n, 2000 + i)) for i, n in enumerate([8, 10, 15, 20, 50, 110, 300] * 20)]
    texts = []
    for i, item in items:
        words = item.split()
        for w in range(4, len(words), 5) if pick == "every fifth" else rng.sample(range(len(words)), len(words) // 5):
            words[w] += "x"
        texts.append((i, prose(40, 4000 + i) + " " + " ".join(words) + " " + prose(30, 6000 + i)))
    # every copy is within the limit, as one letter is added to at most a fifth of the words
    found = decontamination.leaked_items(make_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} <= {(i, i, 40) for i, _ in items}
    for kind in range(7):
        assert sum(r.doc_id % 7 == kind for r in found) >= 19
    assert len(found) >= decontamination.RECALL * len(items) - 1


def test_quality_measures_match_brute_force(spark, odd_texts):
    texts = [*odd_texts, (100, "a b c d e f g h " * 5 + "\nx #\nx #\n\n\n"), (101, "same " * 30)]
    for row in quality.judge(make_docs(spark, texts)).collect():
        text = dict(texts)[row.doc_id] or ""
        words = text.encode().split()
        at = defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(words), len(repeated), failed)
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_hosts_with_one_document_are_not_rejected_for_a_host_sign(spark):
    signs = prose(60, 1) + " " + "#$%" * 40
    rows = [(i, signs if i % 10 == 0 else prose(60, 2), f"h{i}") for i in range(300)] + [(1000 + i, signs, "bad") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.judge(docs).where("kept").collect()} == set(range(300))
    alone = docs.where("source <> 'bad'")
    assert quality.judge(alone).where("kept").count() == 300


def test_hosts_are_rejected_by_shrunk_rates(spark):
    good, bad = prose(60, 1), "bad"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(200)] + [(1000 + i, bad if i % 10 else good, "junk") for i in range(200)]
    rows += [(2000 + i, good, f"h{i % 20}") for i in range(400)] + [(5000, bad, "single"), (5001, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert kept == {i for i, t, s in rows if t == good and s != "junk"}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 6000), max_size=60))
def test_packing_plan_covers_every_token_once(lengths):
    places, padding = defaultdict(list), 0
    for context, pieces in packing.plan_sequences(lengths):
        used = sum(n for *_, n in pieces)
        assert 0 < used <= context and min(n for *_, n in pieces) > 0
        padding += context - used
        for doc, start, n in pieces:
            places[doc].append((start, n))
    for doc, length in enumerate(lengths):
        end = 0
        for start, n in sorted(places[doc]):
            assert start == end
            end += n
        assert end == length
    assert padding < 2048  # at most the last sequence has any


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_encode_like_whole_texts(name):
    vocabulary = tokens.vocabulary(name)
    encoder, tokenizer = tokens.TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet="aB éÈß.,!'\n\t  sİΣ\u0301|#_9²µ\0\x85क़ñ<>", max_size=40))
    def same_ids(text):
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode([text]) == [expected]

    same_ids()


def test_packed_and_stored_ids_equal_the_tokenizers(spark, odd_texts):
    extra = ["a  b", " lead", "tail ", "x \n y", "it's 12,345.6 ...,", "\n\n a", "<|endoftext|> b", "nul\0 c"]
    texts = odd_texts + [(100 + i, t) for i, t in enumerate(extra)]
    docs = make_docs(spark, texts)
    for name, end in (("byte_bpe_50k.json", 1), ("word_bpe_49k.json", 2)):
        vocabulary = tokens.vocabulary(name)
        plain = Tokenizer.from_str(vocabulary)
        plain.encode_special_tokens = True
        wanted = {i: plain.encode(t or "", add_special_tokens=False).ids + [end] for i, t in texts}
        pieces = defaultdict(bytes)
        for r in sorted(packing.pack_documents(docs, vocabulary, end).collect(), key=lambda r: r.start):
            assert r.start == len(pieces[r.doc_id]) // 4 and r.doc_tokens == len(wanted[r.doc_id])
            pieces[r.doc_id] += r.ids
        assert {i: np.frombuffer(p, "<u4").tolist() for i, p in pieces.items()} == wanted
        path = work_dir(spark, "test-token-files")
        token_files.write_token_files(docs, path, vocabulary, end)
        before = 0
        read = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_checksum("ids"))
        for r in read.orderBy("doc_id").collect():
            assert (r.start, r.n_tokens, r.ids) == (before, len(r.ids), wanted[r.doc_id])
            assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            before += r.n_tokens


def test_chats_read_back(spark):
    # made-up turns with control strings of chat templates and escapes
    tricky = "\\### Assistant: </turn> ok\\l\\b<turn user>\n>"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 1, "assistant", "b"), (2, 0, "system", None), (2, 0, "user", "a"),
            (3, 0, "assistant", "first"), (4, None, None, ""), (4, 0, "user", "twice"), (4, 0, "user", "twice")]
    got = {r.conv_id: r for r in chat.chat_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: r.state for i, r in got.items()} == {1: "assistant", 2: "assistant", 3: "invalid", 4: "invalid"}
    for conv, row in got.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_backoff_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_CHARS", 500)  # several blocks and buckets
    texts = [(0, None), (1, ""), (2, "one")] + [(i, prose(40, i % 17, vocabulary=2)) for i in range(3, 40)]
    counts, own = Counter(), {}
    for i, t in texts:
        words = (t or "").split()
        own[i] = Counter([()] * len(words) + [tuple(words[a : a + n]) for n in (1, 2, 3) for a in range(len(words) - n + 1)])
        counts += own[i]
    for row in lm_scoring.score_documents(make_docs(spark, texts), order=3).collect():
        words, total = (dict(texts)[row.doc_id] or "").split(), 0.0

        def seen(gram):
            return counts[gram] - own[row.doc_id][gram]

        def score(gram):
            if len(gram) == 1:
                return (seen(gram) or 0.4) / max(seen(()), 1)
            return seen(gram) / seen(gram[:-1]) if seen(gram) else 0.4 * score(gram[1:])

        for i in range(len(words)):
            total += log(score(tuple(words[max(0, i - 2) : i + 1])))
        assert row.n_words == len(words) and abs(row.log_score - total) < 1e-6


def test_scores_tell_known_phrases_from_known_pairs(spark):
    texts = [(0, "a b c"), (1, "x b d"), (2, "a b c"), (3, "a b d")]
    scores = {r.doc_id: r.log_score for r in lm_scoring.score_documents(make_docs(spark, texts)).collect()}
    # both end in a pair that others have, but only the first is a phrase that another text has
    assert scores[0] == pytest.approx(log(2 / 9) + log(2 / 2) + log(1 / 2))
    assert scores[3] == pytest.approx(log(2 / 9) + log(2 / 2) + log(0.4 * 1 / 3))


def test_personal_data_gets_consistent_surrogates(spark):
    # made-up addresses and numbers
    texts = [(0, None), (1, "nothing here 12 34"), (2, "Mail Ann.B@mail.example.com or +1 (555) 010-1234, card 4111 1111 1111 1111."),
             (3, "ann.b@MAIL.example.com, 1 555-010-1234? 4111111111111111 10.1.2.3 078-05-1120"), (4, "Mr. John Smith met Frau Anna Weber and Госпожа Анна Орлова")]
    texts += [(10 + i, f"user{i}@x.example.com at 10.0.{i // 250}.{i % 250}") for i in range(600)]
    docs = make_docs(spark, texts)
    out = {r.doc_id: r for r in pii.replace_personal_data(docs, "k", count="n").collect()}
    assert out[0].text is None and out[1].text == texts[1][1] and len(out) == len(texts)
    found = {i: [m for p in pii.PATTERNS.values() for m in regex.findall(p, out[i].text or "")] for i in (2, 3)}
    assert found[2][0] == found[3][0] and found[2][1].replace(" ", "") in found[3]
    assert "4111" not in out[2].text + out[3].text and "example.com" not in out[2].text + out[3].text
    assert out[4].text.startswith("Mr. ") and out[4].text.split(" met Frau ")[1].split(" ")[0] in pii.NAMES["woman", "latin"]
    assert out[4].text.split("Госпожа ")[1].split(" ")[0] in pii.NAMES["woman", "cyrillic"]
    assert len({out[10 + i].text.split(" at ")[0] for i in range(600)}) == 600  # distinct stays distinct
    assert len({out[10 + i].text.split(" at ")[1] for i in range(600)}) == 600


def test_addresses_end_sentences_and_cards_have_check_digits(spark):
    # made-up numbers; only the first card number has a right check digit
    texts = [(0, "It came from 10.1.2.3. Then 4111111111111111 paid."), (1, "Order 4111111111111112, version 1.2.3.4.5, host 10.1.2.3"), (2, "Part 4111 1111 1111 1112.")]
    out = {r.doc_id: r for r in pii.replace_personal_data(make_docs(spark, texts), "k", count="n").collect()}
    assert "10.1.2.3" not in out[0].text + out[1].text and "4111111111111111" not in out[0].text and out[0].n == 2
    assert out[1].text.startswith("Order 4111111111111112, version 1.2.3.4.5, host ") and out[1].n == 1
    assert (out[2].text, out[2].n) == (texts[2][1], 0)
    assert out[0].text.split("from ")[1].split(". ")[0] == out[1].text.split("host ")[1]


def test_people_keep_one_name_within_a_text(spark):
    # made-up people
    texts = [(0, "Mr. John Smith came. Mr. Smith sat. John Smith spoke, and Smith left the Smithy. Frau Weber saw Weber."),
             (1, "Mr. Smith met Mrs. Mary Smith and Mr. John Smith; Mrs. Smith left."), (2, "Smith and John Smith have no title here.")]
    out = {r.doc_id: r for r in pii.replace_personal_data(make_docs(spark, texts), "k", count="n").collect()}
    given, surname = out[0].text.removeprefix("Mr. ").split(" came")[0].split(" ")
    weber = out[0].text.split("Frau ")[1].split(" ")[0]
    assert out[0].text == f"Mr. {given} {surname} came. Mr. {surname} sat. {given} {surname} spoke, and {surname} left the Smithy. Frau {weber} saw {weber}."
    assert out[0].n == 6 and len({"Smith", "Weber", surname, weber}) == 4
    mary = out[1].text.split("met Mrs. ")[1].split(" and ")[0]
    assert out[1].text == f"Mr. {surname} met Mrs. {mary} and Mr. {given} {surname}; Mrs. {mary.split(' ')[1]} left."
    assert (out[2].text, out[2].n) == (texts[2][1], 0)


def test_short_addresses_get_different_surrogates(spark):
    # made-up addresses whose own shape has at most a hundred others
    texts = [(i, f"{i % 10}@{i // 10 % 10}.c{i // 100}m") for i in range(200)] + [(300, "_@-.com"), (301, "_@-.net")]
    docs = make_docs(spark, texts).withColumnRenamed("source", "the.source")
    out = pii.replace_personal_data(docs, "k").collect()
    assert len({r.text for r in out}) == len(texts) and not {r.text for r in out} & {t for _, t in texts}


def test_markers_may_hold_special_characters(spark):
    # made-up chat
    turns = spark.createDataFrame([(1, 0, "user", "a|b <|end|>"), (1, 1, "assistant", "c")], "conv_id long, turn long, role string, text string")
    template = chat.ChatTemplate(opening="<|{role}|>\n", closing="<|end|>\n")
    read = chat.format_chats(turns, template).select(chat.parse_turns(F.col("text"), template).alias("t")).first().t
    assert [tuple(t) for t in read] == [("user", "a|b <|end|>"), ("assistant", "c")]


def test_colliding_surrogates_are_drawn_again(spark):
    people = spark.createDataFrame([("woman", f"Name{chr(97 + i // 26)}{chr(97 + i % 26)}") for i in range(300)], "kind string, entity string")
    rows = pii.assign_surrogates(people, "k").collect()
    assert len({r.surrogate for r in rows}) == len({r.entity for r in rows}) == 300


def test_mixed_languages_are_told_apart(spark):
    words = {"xx": ["shath", "whing", "thorn", "wheth"], "yy": ["ñola", "quejo", "llano", "ñaque"], "ру": ["слово", "дело", "время"]}
    rng = random.Random(1)
    texts = {lang: [" ".join(rng.choices(own, k=30)) for _ in range(60)] for lang, own in words.items()}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, own in texts.items() for t in own)]
    model = language_id.learn(spark.createDataFrame(rows + [(998, None, "xx"), (999, "x", None)], "doc_id long, text string, lang string"))
    mixed = [(0, texts["xx"][0] + " " + texts["yy"][0]), (1, None), (2, "123 ***"), (3, texts["ру"][0]), (4, "漢字"), (5, texts["yy"][1] + " wheth")]
    got = {r.doc_id: r for r in language_id.label_languages(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert [(s.lang, s.first_word, s.n_words) for s in got[0].spans] == [("xx", 0, 30), ("yy", 30, 30)] and got[0].score == 0.5
    assert got[1].lang_pred == got[2].lang_pred == "und" and got[3].lang_pred == "ру" and got[4].lang_pred in model
    assert got[5].lang_pred == "yy" and [s.n_words for s in got[5].spans] == [30, 1]
    steady = language_id.label_languages(spark.createDataFrame(mixed[5:], "doc_id long, text string"), model, penalty=1000.0)
    assert [s.n_words for s in steady.first().spans] == [31]  # a change must be worth its penalty


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3))
    labels = language_id.best_labels(scores, lengths, 0.7)
    at = 0
    for n in lengths:
        def value(path):
            return sum(scores[at + i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        if n:
            assert value(labels[at : at + n]) == pytest.approx(max(value(p) for p in np.ndindex(*[3] * n)))
        at += n
