"""Each operator against a brute-force version or an exact round trip, on small tables with odd rows.

All texts are made up for the tests.
"""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparklens.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    page_text,
    piece_codec,
    repeated_text,
    sentence_spans,
    token_counts,
)
from sparklens.llm.byte_bpe import read_vocabulary, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, first string, starts string"
ODD = ["", None, " ", "a", "a", "don't  we've\n\n 12½ <|endoftext|> x <|endo", "日本語 🎉🎉 é", "\t\n", "word " * 3000]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + ("." if rng.random() < 0.12 else "") for w in made)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 600)
    shared = prose(2, 60)
    near = long.split(" ")
    near[300] = "changed"
    return [*ODD, long, long, " ".join(near), prose(3, 80) + " " + shared, prose(4, 90) + " " + shared + " " + prose(5, 70), prose(6, 300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = {
    "copies": exact_dedup.copy_groups,
    "drop_copies": exact_dedup.drop_copies,
    "tokens": lambda d: token_counts.prefix_token_counts(d, vocabulary_path(), [5]),
    "passages": sentence_spans.remove_repeated_passages,
    "languages": lambda d: language_id.identify(d, language_id.train(d)),
    "repeats": repeated_text.remove_repeats,
    "drop_repeats": repeated_text.drop_repeats,
    "pack": lambda d: packing.pack(d, vocabulary_path(), keep_ids=True),
    "pieces": lambda d: piece_codec.encode_pieces(d, piece_codec.model_path()),
    "near": near_duplicates.near_duplicate_groups,
    "prints": lambda d: fingerprints.fingerprints(d, ["doc_id"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_null_ids_and_repeated_rows_are_accepted(spark, name):
    rows = [(None, "a b. c", None, None, None), (None, None, None, None, None), (1, "a b. c", "en", "", ""), (1, "a b. c", "en", "", "")]
    assert OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).count() >= 1


@pytest.mark.parametrize("counters", [1, 1024])
def test_largest_id_of_equal_texts_stays(docs, texts, counters):
    found = by_id(exact_dedup.copy_groups(docs, counters))
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, t in enumerate(plain) if t == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_copies(docs, counters)
    assert left.columns == docs.columns
    assert set(by_id(left)) == {i for i, r in found.items() if r.kept}


def test_every_prefix_has_the_tokenizer_s_count(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    counter = token_counts.PrefixCounter(read_vocabulary(vocabulary_path()))
    rng = random.Random(5)
    parts = [*" \n\tab'sé1!½", "<|endoftext|>", "the", "'ll", "  ", "日"]
    for text in [*(t for t in texts if t and len(t) < 80), *("".join(rng.choices(parts, k=9)) for _ in range(200))]:
        wanted = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert next(counter.counts([text])).tolist() == wanted


def test_repeated_strings_go_as_by_brute_force(docs, texts, monkeypatch):
    span, data = 200, [(t or "").encode() for t in texts]
    starts = Counter(d[s : s + span] for d in data for s in range(len(d) - span + 1))
    for common_seed in (5000, 1):
        monkeypatch.setattr(repeated_text.repeated_starts, "__defaults__", (span, common_seed))
        found = by_id(repeated_text.remove_repeats(docs, span))
        for i, d in enumerate(data):
            gone = np.zeros(len(d) + 1, bool)
            for s in range(len(d) - span + 1):
                if starts[d[s : s + span]] > 1:
                    gone[s : s + span] = True
            left = bytes(b for b, g in zip(d, gone) if not g)
            runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
            assert (found[i].kept, found[i].n_removed, found[i].n_spans) == (left, int(gone.sum()), runs)


def test_sequences_hold_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = packing.pack(docs, vocabulary_path(), window=64, keep_ids=True, rests_per_shelf=5).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_tightest_open_window_is_found():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    windows, _ = packing.best_fit_decreasing(lengths, 50)
    rooms: list[int] = []
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 50) - lengths[i])
    assert max(windows) + 1 == len(rooms)


def test_pieces_equal_the_library_s(docs, texts):
    library = SentencePieceProcessor(model_file=piece_codec.model_path())
    found = by_id(piece_codec.encode_pieces(docs, piece_codec.model_path()))
    assert all(found[i].ids == library.encode(t or "") and found[i].lossless for i, t in enumerate(texts))


def test_long_text_without_spaces_is_cut_where_no_piece_crosses():
    library = SentencePieceProcessor(model_file=piece_codec.model_path())
    with open(piece_codec.model_path(), "rb") as f:
        codec = piece_codec.PieceCodec(f.read())
    rng = random.Random(9)
    texts = ["".join(rng.choices("的一是不了人我在有他这为之大来以个龘🎉é", k=n)) for n in (40, 20_000)]
    texts += ["".join(rng.choices("abcdehiñß的龘ſ▁ .", k=rng.randint(1, 150))) for _ in range(300)]
    assert [i.tolist() for i in codec.encode(texts)] == library.encode(texts)


def test_near_duplicates_form_one_group(docs, texts):
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    long = texts.index(prose(1, 600))
    assert {found[i].group_id for i in range(long, long + 3)} == {long}
    assert found[long].group_size == 3 and found[long].n_texts == 2
    assert all(found[i].group_size == 1 for i in range(long + 3, len(texts)))


@pytest.mark.parametrize("block_runs", [near_duplicates.BLOCK_RUNS, 20_000])
def test_edited_copies_join_the_group_of_their_original(spark, block_runs):
    # Each copy has its own edits: near to the original, but not to the other copies.
    original = prose(8, 400).split(" ")
    edited = [list(original) for _ in range(300)]
    for i, copy in enumerate(edited):
        for place in random.Random(i).sample(range(5, 395, 10), 7):
            copy[place] = f"edit{i}x{place}"
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate([*edited, original])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), block_runs=block_runs).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(0, 301)}


def test_a_line_repeated_in_one_text_does_not_hide_a_near_duplicate(spark):
    rows = []
    for i in range(10):
        text, line = prose(20 + i, 200), " " + prose(40 + i, 10)
        rows += [(2 * i, text + line, None, None, None), (2 * i + 1, text + line * 300, None, None, None)]
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)))
    assert all(r.group_id == i - i % 2 and r.group_size == 2 for i, r in found.items())


def test_links_connect_what_all_comparisons_connect():
    rng = np.random.default_rng(4)
    bases = [rng.integers(0, 5000, 60) for _ in range(6)]
    sets = [np.unique(np.concatenate([rng.permutation(bases[i % 6])[: rng.integers(48, 61)], rng.integers(0, 5000, 4)])) for i in range(150)]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == h) for h in group}

    near = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    every = [(i, j) for i in range(len(sets)) for j in range(i) if near(sets[i], sets[j])]
    assert 6 < len(groups(every)) < 150
    assert groups(near_duplicates.near_links(sets, range(len(sets)), 0.8)) == groups(every)


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 60, 900).astype(np.uint64)
    a, b = near_duplicates.signatures([elements[:600], elements[300:]], [np.ones(600), np.ones(600)], 2000)
    assert abs((a == b).mean() - 1 / 3) < 0.05


def test_later_occurrence_of_a_passage_goes(docs, texts):
    found = by_id(sentence_spans.remove_repeated_passages(docs))
    first, second = len(texts) - 3, len(texts) - 2
    assert found[first].kept == texts[first]
    assert len(found[second].kept) < len(texts[second]) - 200 and found[second].kept.startswith(prose(4, 90)[:150])
    assert found[len(texts) - 1].kept == texts[-1]
    split = by_id(sentence_spans.remove_repeated_passages(docs, task_rows=1))
    assert all(split[i].kept == row.kept for i, row in found.items())


def test_every_shared_passage_of_fifty_words_holds_a_whole_run():
    rng = random.Random(6)
    plain = lambda n: prose(rng.random(), n).replace(".", "").split(" ")
    signs = lambda n: [w + rng.choice(["", "", "", "", "", "", ",", ".", "。"]) for w in plain(n)]
    letters = lambda n: [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2 * n)]
    for made, space in ((plain, " "), (signs, " "), (letters, "")):
        for _ in range(200):
            shared = made(50)
            one, other = (space.join([*made(rng.randrange(40)), *shared, *made(rng.randrange(40))]) for _ in range(2))
            assert "".join(sentence_spans.sentences(one)) == one
            found = [set(sentence_spans.runs(t, list(map(len, sentence_spans.sentences(t))), 3, 15).high.tolist()) for t in (one, other)]
            assert found[0] & found[1]


def test_languages_of_texts_not_seen(spark):
    made = [(prose(n, 40) if n % 2 else " ".join(w[::-1].replace("a", "å").replace("e", "ø") for w in prose(n, 40).split()), "xy"[n % 2]) for n in range(200)]
    model = language_id.train(spark.createDataFrame(made[:140], "text string, lang string"))
    rows = [(i, t, None, "x", None) for i, (t, _) in enumerate(made[140:])] + [(900, "12 !", None, None, None), (901, None, None, None, None)]
    found = by_id(language_id.identify(spark.createDataFrame(rows, SCHEMA), model))
    assert np.mean([found[i].lang_pred == lang for i, (_, lang) in enumerate(made[140:])]) > 0.9
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].score == 0


def test_texts_stay_when_no_language_can_be_learnt(spark):
    rows = [(i, t, None, "x", None) for i, t in enumerate([prose(1, 30), "日本語", "12 !", "", None])]
    left = language_id.keep_identified(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "lang", "first", "starts"] and set(by_id(left)) == {0, 1}


def test_near_fingerprints_are_all_found(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(40)]
    rows = [([b, b >> 1],) for b in base] + [([b ^ (1 << rng.randrange(63)) ^ 1, b >> 1],) for b in base]
    prints = spark.createDataFrame(rows, "fingerprint array<long>")
    apart = lambda a, b: sum(bin((x ^ y) & (2**64 - 1)).count("1") for x, y in zip(a, b))
    values = sorted({tuple(r[0]) for r in rows})
    wanted = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if apart(a, b) <= 2}
    assert {(tuple(r.a), tuple(r.b)) for r in fingerprints.within_radius(prints, 2).collect()} == wanted


def test_each_document_meets_the_next_lower_one(docs, texts):
    found = by_id(fingerprints.with_next(docs, ranges=4))
    assert {i: r.next_id for i, r in found.items()} == {i: (i - 1) % len(texts) for i in range(len(texts))}


def test_page_text_without_template_and_declared_parts(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Top</header><nav><a>Menu</a></nav><div>Always here</div>"
        "<div class='cookie notice'>Accept</div><article><h1>Head {0}</h1><p>One &amp;  <b>two</b> {0}<p>Three<br>four {0}</article>"
        "<section id=comments><p>Nice</p></section><form><p>Mail</p></form><script>x<p></script><footer>End</footer></body></html>"
    )
    rows = [(i, "http://h.example/a", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "", "plain &lt; text")]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head 3\nOne & two 3\nThree four 3"
    assert (found[7], found[8], found[9]) == ("", "", "plain < text")
