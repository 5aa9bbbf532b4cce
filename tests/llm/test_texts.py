"""Token counts, encodings, token files, personal data, toxicity and main texts on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import bpe, html, personal, token_files, tokens, toxicity

ODD = [None, "", " ", "  two  spaces ", "it's\n\n a line\tend \n", "ÉÀ ß 漢字 Σας 12345", "<|endoftext|> x<|startoftext|>", "a\x01b \x00 c", "word " * 3000, "x" * 5000, "it's", "it's", "   x 　y"]


def table(spark, texts):
    return spark.createDataFrame([(k * 3, t, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids int, n_tokens string")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    file = tokenizer_file("word_bpe_49k.json")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(table(spark, ODD), file).collect()}
    library = Tokenizer.from_file(file)
    assert got == {3 * k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(ODD)}


def test_bpe_equals_the_library_and_comes_back(spark):
    file = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = bpe.read_ranks(lines)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode(bpe.encode(table(spark, ODD), file), file, block=3).collect()}
    assert got == {3 * k: (library.encode_ordinary(t or ""), t or "") for k, t in enumerate(ODD)}
    transducer, rng = bpe.Transducer(ranks, limit=2000), random.Random(2)
    for _ in range(3000):
        piece = "".join(rng.choice("aeinorst hé1!") for _ in range(rng.randint(1, 25))).encode()
        assert transducer(piece) == library._encode_single_piece(piece)


def test_ids_are_stored_before_they_are_decoded(spark, tmp_path):
    table(spark, ODD).write.parquet(f"{tmp_path}/documents.parquet")
    for found in (corpus_pipeline.to_token_ids(spark, table(spark, ODD), ""), bpe.bpe_round_trip(spark, str(tmp_path))):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
        assert found.count() == len(ODD)


def test_pieces_read_side_by_side_equal_the_library():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = bpe.read_ranks(lines)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    transducer, rng = bpe.Transducer(ranks), random.Random(4)
    transducer.PLACES = 64  # so that pairs of tokens share places
    pieces = ["a", " the", "\u00e9\u4e2d\U0001f600", "ab" * 32, "ab" * 33, *("".join(rng.choices(" aeinrstéñ中.\n", k=rng.randint(1, 40))) for _ in range(3000))]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in transducer.read_all(pieces)] == [library._encode_single_piece(p.encode()) for p in pieces]
    assert len(transducer.steps) + len(transducer.seen) <= 66  # only the piece of 66 bytes is read by itself


def test_words_of_a_text_are_parted_and_split_alike():
    texts = [*ODD, " a", "a  b", "a \u2003b", "a\xa0 b ", "x\0 y", "don't we'll", "Él 12½ ×÷ ǅ", "\n\n a\n\nb\t c", " "]
    parted = [[w.decode() for w in words if w] for words in bpe.part_words(pa.array(texts, pa.string())).to_pylist()]
    assert parted == [bpe.spaced_words(t) for t in texts]
    assert [[p for w in words for p in bpe.split_word(w)] for words in parted] == [regex.findall(bpe.SPLIT, t or "") for t in texts]


def test_word_ids_equal_the_library():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    words = ["", " plain", "Éclair", " a<|endoftext|>b", " it's.\n\nNow", " \x00", "中文", " ½", "  two  spaces ", " naïve!?", "\x7f"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.word_ids(library)(words)]
    assert got == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_token_files_come_back_in_order(spark, tmp_path):
    file = tokenizer_file("byte_bpe_50k.json")
    library, at, expected = Tokenizer.from_file(file), 0, []
    for k, t in enumerate(ODD):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((3 * k, at, ids))
        at += len(ids)
    token_files.write_token_files(token_files.token_ids(table(spark, ODD).repartition(3), file, 2), f"{tmp_path}/files")
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == expected


def test_code_lengths_are_limited_and_decodable():
    counts = np.array([1 << k for k in range(30)] + [0, 5])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST and lengths[30] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    codes, ids = token_files.Codes(lengths), np.random.default_rng(1).integers(0, 30, 5000)
    data, starts = codes.pack(ids)
    assert (codes.unpack(data, starts, np.array([512] * 9 + [392])) == ids).all()


def test_personal_data_of_known_form():
    text = "mail a.b@x.org, 10.0.0.300 or 10.0.0.3; card 4111 1111 1111 1111, +44 (0)20 7946 0958 @ x@y"  # made-up values
    assert [(kind, text[a:b]) for a, kind, b in personal.known_entities(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946 0958"),
    ]


def test_contexts_find_unseen_identifiers(spark):
    # Made-up card numbers; the last one fails the checksum.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "6011111111111117", "4111111111111112"]
    texts = [f"the card {c} expires soon" for c in cards] + [None, "", "in 2024 it was 12345 units"]
    got = {r["doc_id"]: r for r in personal.find_personal_data(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [(s["kind"], s["start"], s["end"]) for s in got[15]["found"]] == [("card", 9, 25)]
    assert not got[15]["known"] and not got[24]["found"] and not got[18]["known"]


def test_contexts_find_identifiers_of_another_form(spark):
    # Made-up phone numbers; the known ones have a country code, the others don't.
    texts = [f"please call +44 20 7946 {n} after lunch" for n in range(1000, 1012)]
    unseen = ["555-123-4567", "(555) 123-4568", "K7781234"]
    texts += [f"You can call {x} after work" for x in unseen] + [f"in {year} we sold {year * 7} of them" for year in range(1990, 2020)] + ["please call 2031 after lunch"]
    got = {r["doc_id"] // 3: r["found"] for r in personal.find_personal_data(table(spark, texts)).collect()}
    assert {k: [(s["kind"], texts[k][s["start"] : s["end"]]) for s in found] for k, found in got.items() if found} == {12 + k: [("phone", x)] for k, x in enumerate(unseen)}


def test_term_automaton_allows_one_error():
    T, M, S, N = toxicity.TERM, toxicity.MISSPELT, toxicity.STEM, toxicity.NONE
    for limit in (500_000, 3):  # the second one forgets its steps inside words
        automaton = toxicity.TermAutomaton(["stupid", "scum"], ["moro"], limit)
        kinds = {w: automaton(w) for w in ["stupid", "stupd", "stuupid", "stopid", "stpd", "scum", "scam", "moronic", "moral", ""]}
        assert list(kinds.values()) == [T, M, M, M, N, T, N, S, N, N]


def test_quotation_is_told_from_abuse():
    words = 'he said "you are stupid" and left'.split(" ")
    assert toxicity.is_quoted(words, 4) and not toxicity.is_quoted("you are stupid and left".split(" "), 2)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    texts, toxic = [], []
    for k in range(300):
        words = [rng.choice("sun moon star tree leaf road bird".split()) for _ in range(40)]
        if k % 4 == 0:
            words[rng.randint(0, 39)] = rng.choice(["stupid", "idiot,", "Moron"])
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(3 * k, t) for k, t in enumerate(toxic)] + [(3, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id < 600"))
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[3 * k] >= 0.5) == bool(toxic[k]) for k in range(200, 300))
    assert len(scored) == 302 and scored[900] < 0.5 and scored[903] < 0.5
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == 302


def test_lexicon_does_not_depend_on_partitions(spark):
    # Made-up texts: "river" is as common in toxic documents as in others, "stupid" isn't.
    texts = [f"sun moon {'river' if k % 5 == 0 else 'leaf'} {'stupid' if k % 4 == 0 else 'tree'}" for k in range(200)]
    labels = spark.createDataFrame([(3 * k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    for partitions in (1, 100):
        model = toxicity.fit_toxicity(table(spark, texts).repartitionByRange(partitions, "doc_id"), labels)
        assert (model.terms, model.stems) == (["stupid"], [])


def test_terms_with_most_evidence_come_first():
    counts = {"aaa$": (10, 1), "bbb$": (90, 0), "ccc$": (30, 1)}
    assert toxicity.choose_terms(counts, 100, 100) == (["bbb", "ccc", "aaa"], [])


def test_main_text_leaves_boilerplate():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="ad">Buy this now, it is a good thing to have in the house.</div><article><h1>A &amp; B</h1><p>First <b>part<br>goes&nbsp;on
      here.<p>Yes.</p><form><p>Your name</p></form><script>var x = "</p>";</script></article><div id="comments"><p>I think that this is all wrong, dear sir.</p></div><footer>&copy; us</footer>"""
    assert html.main_text(page) == "A & B\n\nFirst part goes on here.\n\nYes."
    assert [html.main_text(x) for x in (None, "", "<nav>only a menu</nav>", "<", "<p")][:3] == ["", "", ""]


def test_names_around_the_article_do_not_count():
    text = "<h1>Title</h1><p>The first part of the story is here, and it is long enough.</p><p>So is the other part of it.</p>"
    story = html.main_text(f"<body><article>{text}</article></body>")
    assert story.startswith("Title") and story.endswith("of it.")
    comments = '<div id="comments"><article class="comment"><p>I do not agree.</p></article></div>'
    for page in (
        f'<html class="no-banner"><body class="right-sidebar overflow-hidden"><article>{text}</article></body>',
        f'<body><article class="post comments-open">{text}</article>{comments}</body>',
        f'<body><div class="has-sidebar"><main id="content"><article>{text}</article></main><div class="sidebar">Buy this now, it is good.</div></div>{comments}</body>',
        f'<body><article><svg width="5" height="5"/>{text}</article></body>',
    ):
        assert html.main_text(page) == story
    assert html.main_text(f'<body><article style="display: none">{text}</article></body>') == ""


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(100):
        n = rng.randint(1, 7)
        content, other = ([rng.randint(0, 5) for _ in range(n)] for _ in range(2))
        links = [(rng.randrange(n), rng.randrange(n), rng.randint(1, 3)) for _ in range(n)]
        links = [x for x in links if x[0] != x[1]]
        cost = lambda labels: sum(content[k] if labels[k] else other[k] for k in range(n)) + sum(w for a, b, w in links if labels[a] != labels[b])
        assert abs(cost(html.min_cut(content, other, links)) - min(cost([m >> k & 1 for k in range(n)]) for m in range(1 << n))) < 1e-6


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = table(spark, [])
    file = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(token_files.token_ids(none, file, 2), f"{tmp_path}/none")
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    assert tokens.count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert personal.find_personal_data(none).count() == 0
    assert [r["text"] for r in html.extract_main_text(pages).collect()] == [""] and html.extract_main_text(pages.limit(0)).count() == 0
