"""Text operators on small made-up rows, against plain Python or an exact round trip."""

import hashlib
import itertools
import os
import re
import zlib
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecastry.llm import archive, bpe, common, fingerprints, licenses, line_templates, ngram_join, packing, passages, pii, quality

# Made-up texts with odd characters, special tokens, runs, nulls and repeats.
ODD = [None, "", " ", "a", "a b", "aaaa aaaaaa aaab", "<|endoftext|> hi<|startoftext|>there", "  a  b\n\n c\t\td \n",
       "ΟΔΟΣ İstanbul ǅ é \x1c x\x1dy \x85z　q", "日本語 テキスト ²³½", "don't I'LL we've 's", "🎉👩‍👧 ok", "x" * 5000,
       "one two three four five six", "one two three four five six"]


def frame(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizers_library(spark, name):
    from tokenizers import Tokenizer

    spec = vocabulary(name)
    theirs = Tokenizer.from_str(spec)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(frame(spark, ODD), spec), spec).collect()}
    for i, text in enumerate(ODD):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == theirs.decode(ids, skip_special_tokens=False)


def test_packed_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    spec = vocabulary("byte_bpe_50k.json")
    ours, theirs = packing.ByteTokenizer(spec), Tokenizer.from_str(spec)
    for text in [t or "" for t in ODD] + ["\n " * 600_000 + "b", "".join(map(chr, range(0x3000)))]:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once_without_gaps(spark):
    spec = vocabulary("byte_bpe_50k.json")
    texts = ODD + [f"word {i} " * (i * 7) for i in range(80)]
    rows = packing.pack_documents(frame(spark, texts), spec, capacity=64, keep_ids=True).toPandas()
    whole = {r.doc_id: r.ids for r in bpe.encode(frame(spark, texts), spec).collect()}
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(own["ids"]) == whole[doc] + b"\0\0\0\0"
        assert (own["length"].iloc[1:] == 64).all() and own["piece"].tolist() == list(range(len(own)))
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) * 1.02 + 1
    assert packing.pack_documents(frame(spark, texts).limit(0), spec).count() == 0


def test_license_templates():
    a = licenses.Automaton(["licensed under [the] mit license", "copy {1-3} notice"])
    assert a.matches("licensed under mit license".split()) == [(0, 0, 4, 1.0)]
    assert a.matches("x licensed under the mit license".split()) == [(0, 1, 6, 1.0)]
    assert a.matches("licensed under a mit license".split()) == []
    assert a.matches("copy of this notice".split()) == [(1, 0, 4, 0.5)]
    assert a.matches("copy notice".split()) == [] and a.matches([]) == []
    with pytest.raises(ValueError):
        licenses.Automaton(["[all optional]"])


def test_license_report(spark):
    texts = [None, "", "Released UNDER the-MIT license. Under the MIT License!", "CC BY-NC 4.0", "under the mit"]
    got = {r.doc_id: r for r in licenses.license_report(frame(spark, texts)).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (9, 2, 1, 5, "mit")
    assert (got[3].base_labels, got[3].score) == ("cc-by-nc", 1.0)
    assert all((got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0.0) for i in (0, 1, 4))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 50)])
def test_ngram_join_equals_all_pairs(spark, n, percent):
    rng = np.random.default_rng(n)
    base = [" ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 60)) for _ in range(6)]
    texts = list(ODD)
    for b in base:  # made-up near copies: a few words replaced
        for k in range(8):
            words = b.split()
            for at in rng.integers(0, 60, k // 2):
                words[at] = "new"
            texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    up = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(up[i], up[j]), min(up[i], up[j])
            up = [new if u == old else u for u in up]
    # Small sides, so that blocks are cut and their cells meet.
    for side in (4000, 3):
        got = ngram_join.link_near_copies(frame(spark, texts), n, percent, rows_per_side=side).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), up[i]) for i in range(len(texts))}


def test_recurring_lines_stay_once(spark):
    note = "this page was printed on day {} of the year"
    passage = " ".join(f"w{c}" for c in map(chr, range(97, 123))) + " and" * 30
    texts = [f"own text {chr(97 + i)} of this very document\n{note.format(i)}\nshort" for i in range(8)]
    texts += [f"{passage}\nfirst holder of the passage here", f"second holder of the passage there\n{passage}", None, ""]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(frame(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[8].text == texts[8]
    assert all(got[i].text == texts[i].replace(note.format(i) + "\n", "") for i in range(1, 8))
    assert got[9].text == "second holder of the passage there" and got[9].lines_dropped == 1
    assert got[10].text is None and got[11].text == "" and got[0].ids == "clash"


def test_a_line_with_the_lowest_hash_is_counted(spark):
    """Whichever line has a document's lowest hash, it recurs in as many documents."""
    notes = [" ".join(f"{w}{c}" for w in ("this", "footer", "stands", "below", "every", "text")) for c in "abcdefgh"]
    texts = [f"{n}\n" + " ".join(f"{w}{n[4]}{i}" for w in ("own", "words", "here")) for n in notes for i in "abcdef"] + [notes[0]] * 2
    got = line_templates.drop_recurring_lines(frame(spark, texts)).toPandas().set_index("doc_id")["lines_dropped"]
    assert [got[i] for i in range(len(texts))] == [int(i % 6 > 0) for i in range(48)] + [1, 1]


def test_short_lines_go_when_they_recur_more_often(spark):
    texts = [f"own words {chr(97 + i // 26)}{chr(97 + i % 26)} of this text\nAll rights reserved." + "\nMore." * (i < 30)
             + f"\n{i % 2}" for i in range(50)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(frame(spark, texts)).collect()}
    assert got[0] == texts[0]
    assert all(got[i] == texts[i].replace("\nAll rights reserved.", "") for i in range(1, 50))


def test_passages_go_from_inside_lines_and_across_them(spark):
    rng = np.random.default_rng(5)

    def words(n):
        return [f"w{''.join(rng.choice(list('abcdefghij'), 5))}" for _ in range(n)]

    inside, across, short = words(52), words(59), words(49)
    wrapped = " ".join(across[:20]) + "\n" + " ".join(across[20:40]) + "\n" + " ".join(across[40:])
    own = [" ".join(words(60)) for _ in range(12)]
    texts = [f"{own[0]} {' '.join(inside)} {own[1]}", f"é {own[2]} {' '.join(inside)} {own[3]}",
             f"{own[4]} {wrapped} {own[5]}", f"{own[6]} {' '.join(across)}\n{own[7]}", f"{own[6]} {wrapped}\n\n{own[7]} end",
             f"{own[8]} {' '.join(short)} {own[9]}", f"{own[10]} {' '.join(short)} {own[11]}"]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(frame(spark, texts)).collect()}
    assert got[1] == f"é {own[2]} {own[3]}"
    assert got[3] == f"{own[6]} \n{own[7]}" and got[4] == f"{own[6]} \n\n{own[7]} end"
    assert all(got[i] == texts[i] for i in (0, 2, 5, 6))


def test_anchors_tell_passages_from_phrases():
    """Texts that share 50 words share an anchor with its surroundings, texts that share 30 only the anchor."""
    rng = np.random.default_rng(9)
    for shared, sides in ((50, True), (30, False)):
        for _ in range(50):
            texts = [rng.integers(1, 1 << 63, rng.integers(60, 200)).astype(np.uint64) for _ in range(3)]
            at = [rng.integers(0, len(t) - shared + 1) for t in texts]
            for text, start in zip(texts[1:], at[1:], strict=True):
                text[start:start + shared] = texts[0][at[0]:at[0] + shared]
            text, _, anchor, before, after = passages.anchors(np.concatenate(texts), list(map(len, texts)), 50)
            named = [{*zip(anchor[text == i], before[text == i])} | {*zip(anchor[text == i], after[text == i])} for i in range(3)]
            assert bool(named[0] & named[1] & named[2]) == sides


@pytest.mark.parametrize("max_leaf", [1000, 12])
def test_lines_that_differ_in_a_word_share_a_template(spark, max_leaf):
    names = [f"{a}{b}" for a in ("Mar", "Jul", "Ro", "Ste", "Ka", "Lu") for b in ("ia", "ian", "sa", "fan", "rin", "cas")]
    texts = [" ".join(f"{n}{c}" for c in "abcdefghijklmnopqrst") + f"\nThis photo was taken at the lake by {n}"
             + f"\nThis photo was {n}a {n}b {n}c {n}d {n}e {n}f" for n in names]
    dropped = line_templates.recurring_lines(frame(spark, texts), max_leaf=max_leaf).collect()
    assert {(r.doc_id, r.line) for r in dropped} == {(i, 1) for i in range(1, len(names))}


def test_rare_templates_are_found_in_crowded_leaves(spark):
    """Lines merge as in one piece, however many share their length and first tokens."""
    rng = np.random.default_rng(3)

    def words(n):
        return ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n)]

    # Made-up notes: two templates of six lines with early fields, one of forty lines, and lines of their own.
    notes = [f"We met {a} {b} by the {place} road near town again" for place in ("north", "south") for a, b in zip(words(6), words(6))]
    notes += [f"We met at noon and {a} paid for lunch that {b}" for a, b in zip(words(40), words(40))]
    notes += [f"We met {' '.join(words(9))}" for _ in range(60)]
    order = rng.permutation(len(notes))
    rows = frame(spark, [" ".join(words(20)) + "\n" + notes[i] for i in order])
    group = [int(i >= 6) + int(i >= 12) for i in order]
    firsts = {group.index(0), group.index(1), next(at for at, i in enumerate(order) if 12 <= i < 52)}
    expected = {(at, 1) for at, i in enumerate(order) if i < 52} - {(at, 1) for at in firsts}
    for max_leaf in (1000, 15):
        got = line_templates.recurring_lines(rows, max_leaf=max_leaf).collect()
        assert {(r.doc_id, r.line) for r in got} == expected


def test_strict_personal_data_equals_the_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        d = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 13 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]

    # Made-up addresses and numbers, among them malformed ones.
    texts = ODD + ["a@b.c_d@e.f x@y..z a@b", "1.2.3.4.5.6.7.8 256.1.1.1 01.2.3.0000255", "🎉 +1 (555) 123-4567 a@b.co",
                   "4111 1111 1111 1111 4111-1111-1111-1112", "1" * 20000, 'token = "0123456789abcdef0123456789abcdef01234567"']
    got = {r.doc_id: r for r in pii.span_report(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, text or "") if valid(k, m[0]))
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(got[i].spans.split(","))
    clean = {r.doc_id: r.text for r in pii.redact(frame(spark, texts)).collect()}
    assert clean[0] is None and clean[17] == "🎉 [phone] [email]" and clean[3] == "a"


def test_fingerprints_locate_edits(spark):
    texts = ["same\ntext", "same\ntext", None, "a" * 400, "".join(f"line {i}\n" for i in range(50))]
    rows = spark.createDataFrame([(i * 700, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id // 700: r for r in fingerprints.edit_report(rows).collect()}
    for i, text in enumerate(texts):
        text, other = text or "", texts[(i + 1) % 5] or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[0].fingerprint == got[1].fingerprint and got[0].near_next == 1 and got[4].near_edited > 0.5
    a, b = "".join(f"line {i}\n" for i in range(50)), "".join(f"line {i}\n" for i in range(50)).replace("line 7\n", "edit\n")
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.changed_leaves(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("at")).first()
    assert row["at"] == [7]


def test_an_insertion_changes_only_its_sentence(spark):
    text = " ".join(f"Sentence {i} of one long line has {'rather ' * (i % 9)}many words." for i in range(60))
    row = spark.createDataFrame([(text, "x" + text)], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = row.select(fingerprints.changed_leaves(a, b).alias("at"), fingerprints.likeness(a, b).alias("near"),
                     F.array_join(F.regexp_extract_all("a", F.lit(fingerprints.LEAF), F.lit(0)), "").alias("whole")).first()
    assert got["at"] == [0] and got["near"] > 0.95 and got["whole"] == text


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    words = ["river", "stone", "house", "green", "walks", "sings"]
    texts = [" ".join(rng.choice(words, 40)) + ("." if i % 3 else " $$$ %%%" * 10) for i in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    got = quality.score_quality(frame(spark, texts), labels).toPandas().set_index("doc_id")["score"]
    assert len(got) == 602 and got.between(0, 1).all()
    assert np.mean([(got[i] >= 0.7) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert set(quality.score_quality(frame(spark, texts), labels.limit(0)).toPandas()["score"]) == {0.5}


def test_archive_gives_back_every_record(spark, work_dir):
    big = "<p>é</p>" * 40
    pages = [(5, "http://a.example/x", big), (2, None, big), (9, "http://b.example/\r\nX: y", big), (1, "u", "hi"), (3, "u", "hi"), (4, "u", None)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), work_dir + "/new")
    back = archive.read_archive(spark, work_dir + "/new")
    got = {r.page_id: r for r in archive.record_report(back).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 2), 1: ("response", None), 3: ("response", None), 4: ("response", None)}
    assert all(got[k].payload_digest == hashlib.sha256((html or "").encode()).hexdigest() for k, _, html in pages)
    assert spark.read.parquet(work_dir + "/new/payloads").count() == 3


def test_archived_records_are_rebuilt_byte_by_byte(spark, work_dir):
    page = "<p>é</p>" * 20
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, "http://b.example/", page)], "page_id long, url string, html string")
    archive.write_archive(pages, work_dir + "/new", captured=datetime(2024, 5, 6, 7, 8, 9))
    digest = hashlib.sha256(page.encode()).hexdigest()
    response = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
                f"WARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha256:{digest}\r\nContent-Length: 180\r\n\r\n{page}\r\n\r\n")
    revisit = ("WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
               "WARC-Target-URI: http://b.example/\r\n"
               "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
               f"WARC-Refers-To: <urn:page:1>\r\nWARC-Payload-Digest: sha256:{digest}\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    found = archive.warc_records(archive.read_archive(spark, work_dir + "/new")).collect()
    assert sorted(bytes(r.record) for r in found) == sorted([response.encode(), revisit.encode()])


def test_operators_take_empty_tables(spark):
    none = frame(spark, ODD).limit(0)
    for result in (licenses.license_report(none), ngram_join.link_near_copies(none), line_templates.drop_recurring_lines(none),
                   pii.span_report(none), pii.redact(none), fingerprints.edit_report(none)):
        assert result.count() == 0


def test_parts_met_in_a_task_connect_the_same_texts():
    """Fewer rows, but the same groups of texts as through all of their parts."""
    def groups(rows):
        links, holder = ngram_join.Links(40), {}
        for doc, part in rows:
            links.join(doc, holder.setdefault(part, doc))
        return {frozenset(d for d in range(40) if links.root(d) == links.root(r)) for r in range(40)}

    rng = np.random.default_rng(3)
    for _ in range(50):
        held = [np.unique(rng.integers(-60, 60, rng.integers(0, 5))) for _ in range(40)]
        met = ngram_join.met_parts(np.arange(40), held)
        assert groups(met.itertuples(index=False)) == groups((i, p) for i, parts in enumerate(held) for p in parts)


def test_packing_sends_no_token_ids_to_python(spark, capsys):
    pieces = spark.range(50).selectExpr("id as doc_id", "0 as piece", "id + 1 as length", "cast('ids' as binary) as ids")
    packing.pack(pieces, capacity=64).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython [place(length" in plan and "InPandas" not in plan


def test_packing_leaves_token_ids_in_place(spark, capsys):
    rows = packing.pack_documents(frame(spark, ODD), vocabulary("byte_bpe_50k.json"), keep_ids=True)
    rows.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Window" not in plan


def test_batches_are_bounded_within_and_as_before_after(spark):
    def sizes(frames):
        yield from (pd.DataFrame({"n": [len(f)]}) for f in frames)

    def largest():
        return spark.range(0, 500, 1, 1).mapInPandas(sizes, "n long").agg(F.max("n")).first()[0]

    with common.rows_per_batch(spark, 100):
        assert largest() == 100
    assert largest() == 500
