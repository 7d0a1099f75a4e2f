"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

from marketflow.llm import (
    byte_pairs, document_mix, fingerprints, main_text, near_duplicates, quality, secrets, similar_vectors, toxicity,
    web_archive,
)
from marketflow.llm.common import WORD_PATTERN
from marketflow.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, node long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "su", "ti") for b in ("ban", "dor", "fel", "gim", "hus")]


def made_text(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: plain, copied, edited, null, empty, blank and long texts, with clashing column names."""
    texts = {i: made_text(i) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3].replace(" ", "\n", 1), 42: texts[5] + " more", 43: None, 44: "", 45: " \t\n", 46: "one"}
    texts |= {47: "ONE", 48: made_text(48, 30_000), 49: "é ½ 😀 <|endoftext|> \x1c\x85 " * 3}
    return spark.createDataFrame(
        [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "x", 1) for i, t in texts.items()], DOCS)


def test_near_duplicates_match_brute_force(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()}
    sets = {}
    for row in docs.collect():
        words = re.findall(WORD_PATTERN, (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.deduplicate(docs, shingle_words=2)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_blocks_link_what_pairwise_comparison_links():
    import pandas as pd

    base = made_text(1, 100).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 5)]
    block = pd.DataFrame({"node": range(len(texts)), "component": range(len(texts)), "text": texts})
    both = pd.concat([block.assign(outside=True), block.assign(outside=False)], ignore_index=True)
    links = near_duplicates.links_in_block(both, 2, 80)
    assert len(links) == len(texts) - 1


def test_tokens_equal_the_reference_tokenizer_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect():
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_repeated_letters_merge_as_in_single_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as lines:
        ranks = byte_pairs.read_ranks(lines.read())
    own = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    pieces = ["a" * n for n in range(2, 40)] + ["ha" * 50, "ooohhhooo", "-" * 77, "mississippi" * 3]
    packed = byte_pairs.replay_merges([p.encode() for p in pieces], byte_pairs.MergeTable(ranks))
    for piece, ids in zip(pieces, packed, strict=True):
        if piece.encode() not in ranks:
            assert np.frombuffer(ids, np.int32).tolist() == own.encode_ordinary(piece)


def test_fingerprints_estimate_similarity(docs):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = sorted(texts)
    for place, i in enumerate(ids):
        text, following = texts[i], texts[ids[(place + 1) % len(ids)]]
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].fingerprint == rows[40].fingerprint
    assert abs(rows[48].near_edited - 0.6) < 0.15 and rows[1].near_next < 0.1


def test_mix_reaches_targets(docs):
    rows = document_mix.mixed_copies(docs).collect()
    assert len(rows) == 50 and all(0 <= r.copies <= 2 for r in rows)
    targets = {r.source: r.target for r in rows if r.size}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, target in targets.items():
        taken = sum(r.size * r.copies for r in rows if r.source == source)
        assert abs(taken - target) <= max(60, 0.02 * target) or source == "s0"
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in document_mix.mixed_copies(docs).collect()}


def test_grades_are_ordered_and_learned(spark):
    """Made-up ratings: the share of shouted words sets the grade."""
    rows = []
    for i in range(600):
        grade = i % 3
        words = made_text(i, 40).split()
        rows.append((i, " ".join(w.upper() + "!!" if k % 4 < 2 - grade else w for k, w in enumerate(words)), grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = quality.grade_documents(rated, rated.where("doc_id % 2 = 0"), good=2).collect()
    held = [(r.expected_grade, r.doc_id % 3) for r in graded if r.doc_id % 2]
    assert np.mean([round(e) == g for e, g in held]) > 0.9
    assert quality.keep_good(rated, rated.limit(0)).count() == 600


def test_lexicon_automaton_finds_misspelled_terms():
    automaton = toxicity.LexiconAutomaton({"loser": False, "disgusting": False, "scum": False, "lowei": True}, frozenset(["closer"]))
    found = {w: automaton.edits(w) for w in ("loser", "losr", "looser", "closer", "disgustin", "disqustng", "scam", "loweichen", "")}
    assert found == {"loser": 0, "losr": 1, "looser": 1, "closer": -1, "disgustin": 1, "disqustng": 2, "scam": -1, "loweichen": 0, "": -1}


def test_lexicon_automaton_edits_first_letters_and_stems():
    automaton = toxicity.LexiconAutomaton({"idiot": False, "bomentec": True})
    found = {w: automaton.edits(w) for w in ("ldiot", "diot", "xidiot", "bomentechs", "bomemtechs", "domentec", "bamemtec")}
    assert found == {"ldiot": 1, "diot": 1, "xidiot": 1, "bomentechs": 0, "bomemtechs": 1, "domentec": 1, "bamemtec": -1}


def test_long_terms_are_learned_whole(spark):
    """Made-up insult of 17 letters in every fifth text."""
    rows = [(made_text(i, 30) + " you snarglefuxbottler " * (i % 5 == 0) + made_text(i + 5000, 30), int(i % 5 == 0)) for i in range(500)]
    terms, _ = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert terms == {"snarglefuxbottler": False}


def test_toxicity_on_held_out_labels(spark):
    """Made-up insults in every fifth text."""
    rows = [(i, made_text(i, 30) + (f" you {('blorft', 'snargle')[i % 2]} " if i % 5 == 0 else " ") + made_text(i + 5000, 30), int(i % 5 == 0))
            for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs.where("doc_id % 4 <> 2")).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows) and scores[900] == scores[901] < 0.3


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 8)), base[:1], base[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] + [1.0] * 7), (103, [1.0]), (104, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in similar_vectors.similar_groups(df).collect()}
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_vectors_link_with_others_of_their_length(spark):
    rows = [(i, [1.0, 2.0, 3.0, float(i)]) for i in range(6)] + [(10, [1.0, 0.5]), (11, [2.0, 1.0]), (12, [-1.0, 3.0])]
    found = {r.vec_id: r for r in similar_vectors.similar_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found[10].n_links == found[11].n_links == 1 and found[11].component_id == 10 and not found[11].kept
    assert found[12].n_links == 0 and found[1].n_links > 0


def test_main_text_keeps_what_the_host_does_not_repeat(spark):
    """Made-up pages: some with an article, some with only plain blocks."""
    shared = "Sign up for our letter and get ten stories every single week"
    rows = [(i, f"http://a.example/{i}", f"<div>{shared}</div><div>{made_text(i, 20)}</div>") for i in range(5)]
    rows += [(8, None, None), (9, "http://a.example/9",
              "<nav>menu</nav><article><h1>T &amp; U</h1><p>one<br>two <b>three<p>" + shared + "<div class='comments'>no</div></article><footer>f")]
    found = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == made_text(i, 20) for i in range(5))
    assert found[8] == "" and found[9] == "T & U\n\none two three"


def test_main_text_drops_site_wide_notices_inside_articles(spark):
    """Made-up articles: a notice on every page, a passage on every fifth, and a host of copies."""
    notice, passage = "Sign up for our letter and get ten stories every single week", made_text(900, 15)
    rows = [(i, f"http://b.example/{i}", f"<article><p>{made_text(i, 20)}</p><p>{notice}</p>{f'<p>{passage}</p>' * (i % 5 == 0)}</article>")
            for i in range(1200)]
    rows += [(i, f"http://c.example/{i}", f"<article>{passage}</article>") for i in range(2000, 2006)]
    found = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == made_text(i, 20) + f"\n\n{passage}" * (i % 5 == 0) for i in range(1200))
    assert len(found) == 1206 and all(found[i] == passage for i in range(2000, 2006))


def test_main_text_counts_repeats_over_the_whole_host(spark):
    """Made-up pages of one large host: a line on four of 3,000 pages goes as it would on a small host."""
    line = "All offers end on the last day of this month at noon"
    rows = [(i, f"http://d.example/{i}", f"<div>{made_text(i, 20)}</div>" + f"<div>{line}</div>" * (i % 750 == 0)) for i in range(3000)]
    found = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == made_text(i, 20) for i in range(3000))


def test_main_text_of_a_large_host_whose_articles_share_nothing(spark):
    """Made-up pages: only their menus repeat, so the parts of the host have runs in common but no page left to settle."""
    menu = "Home News Sport Weather Travel Money Culture Science About"
    rows = [(i, f"http://e.example/{i}", f"<nav>{menu}</nav><article><p>{made_text(i, 20)}</p></article>") for i in range(1200)]
    found = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: made_text(i, 20) for i in range(1200)}


def test_articles_survive_ordinary_class_names():
    """Made-up markup: class names that only resemble those of menus, and real ones inside and outside articles."""
    def text(page):
        return main_text.text_left(main_text.page_blocks(page))

    assert text('<div class="content has-sidebar"><article><p>told</p></article></div>') == "told"
    assert text('<article><header class="entry-header"><h1>Head</h1></header><p class="legal">law</p></article>') == "Head\n\nlaw"
    assert text('<article><div class="share-price">5</div><div class="comments-area"><article>no</article></div></article>') == "5"
    assert text('<div class="widget"><main>only</main></div>') == "only"
    assert text('<main>story</main><div class="sidebar"><article>teaser</article></div>') == "story"


def test_covered_blocks_equal_a_search_for_repeated_runs():
    """Made-up pages of one host: a block goes if runs of 8 words on enough other pages cover half of it."""
    import pandas as pd

    lines = [made_text(500 + k, 12) for k in range(4)]
    html = [f"<div>{made_text(i, 15)}</div>" + "".join(f"<p>{line} {made_text(i, 4)}</p>" for k, line in enumerate(lines) if i % (k + 2) == 0)
            for i in range(12)]
    group = next(main_text.hashed_blocks([pd.DataFrame({"host": "h", "part": 0, "host_pages": None, "page": range(12), "html": html})]))
    found = {r.page: set(r.covered) for r in main_text.first_look(group).itertuples()}
    runs = {}
    words = [[t.split() for _, t in main_text.page_blocks(h)] for h in html]
    joined = [[w for block in page for w in block] for page in words]
    for i, page in enumerate(joined):
        for at in range(len(page) - 7):
            runs.setdefault(tuple(page[at : at + 8]), set()).add(i)
    for i, page in enumerate(words):
        marks = [any(len(runs[tuple(joined[i][b : b + 8])]) >= 3 for b in range(max(0, at - 7), min(at, len(joined[i]) - 8) + 1))
                 for at in range(len(joined[i]))]
        expected, at = set(), 0
        for k, block in enumerate(page):
            if sum(marks[at : at + len(block)]) >= len(block) / 2:
                expected.add(k)
            at += len(block)
        assert found.get(i, set()) == expected


def test_archive_round_trip(spark):
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 5000), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [new_run_dir(spark, "archive_test") for _ in range(2)]
    manifests = [web_archive.write_archive(pages, f, file_bytes=400).orderBy("file").collect() for f in folders]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    found = {r.page_id: r for r in web_archive.read_archive(spark, folders[0]).collect()}
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    assert found[3].refers_to == 4 and bytes(found[5].payload).decode() == "é" * 5000
    assert len(found) == 6


def test_secrets_are_found_and_blanked(spark):
    """Made-up credentials beside digests, card numbers and names."""
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    texts = [f'so token = "{key}" here', f"commit {key[::-1]} done", "card 4929963689861572 paid", None, "", "plain words"] * 5
    docs = spark.createDataFrame([(i, t, "src", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[0] == 'so token = "[SECRET]" here' and all(clean[i] == t for i, t in enumerate(texts) if i % 6)


def test_copied_secrets_are_blanked(spark):
    """Made-up key of mixed case that many texts share, one of them in several copies, beside digests and names."""
    key, digest = "kQzWvbTrmPlxHgdNsYcf7JwqRtz", hashlib.sha256(b"made up").hexdigest()[:40]
    texts = [f'so token = "{key}" here', f'so token = "{key}" here', f'now secret: "{key}" there {made_text(1)}',
             f"commit {digest} done", "auth = readHeaderValueFromRequest", "read header value from request"] * 5
    texts = [f"{t} {i}" if i % 6 == 5 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean == {i: t.replace(key, "[SECRET]") for i, t in enumerate(texts)}
    words = spark.createDataFrame([(f"{w} words {key}",) for w in ("one", "two", "six", "six", "six")], "text string")
    assert [r.piece for r in secrets.dictionary(words).collect()] == ["words"]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert document_mix.mixed_copies(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == 0
    assert secrets.redact(none).count() == 0
    assert similar_vectors.similar_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_texts(pages).count() == 0
    folder = new_run_dir(spark, "archive_test")
    web_archive.write_archive(pages, folder)
    assert web_archive.read_archive(spark, folder).count() == 0
