"""Text operators against brute-force versions and the tokenizer libraries, on made-up rows."""

import base64
import hashlib
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeprep.llm import (
    decontamination,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    personal_data,
    repetition,
    sentence_pieces,
    token_counts,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
LONG = "lorem ipsum dolor sit amet " * 20_000
ODD = [None, "", " \n\t ", "a", "▁ \x00 é́ 😀", "same text", "same text", LONG, "x" * 50_000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}") for i, t in enumerate(texts)], SCHEMA)


def random_texts(alphabet, count, length, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(length))) for _ in range(count)]


def test_piece_ids_and_decoding_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = ODD + random_texts([*" \n\t▁abthe éñΣ中😀\r'019", "  ", "</s>", "tion"], 400, 40, 1)
    found = sentence_pieces.encode_and_decode(docs_of(spark, texts), vocabulary("piece_bpe_32k.model"))
    assert found.columns == ["doc_id", "text", "lang", "source", "token_ids", "decoded"]
    for row in found.collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert memoryview(bytes(row["token_ids"])).cast("I").tolist() == ids
        assert row["decoded"] == library.decode(ids)


def test_both_agendas_merge_alike():
    codec = sentence_pieces.PieceCodec(sentence_pieces.read_model(vocabulary("piece_bpe_32k.model")))
    for unit in random_texts("▁thealiongsrn", 500, 60, 2):
        assert sentence_pieces.merge_from_list(unit, codec.cost) == sentence_pieces.merge_from_heap(unit, codec.cost)


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = ODD + random_texts([*" \n\x1c\x85\xa0aBthe É'019<|", "<|endoftext|>", "'s", " ́"], 400, 40, 3)
    for row in token_counts.with_token_counts(docs_of(spark, texts), vocabulary("word_bpe_49k.json")).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def brute_repetition(text):
    words, seen, repeated = WORD.findall(text or ""), {}, set()
    for i in range(len(words) - 7):
        window = tuple(words[i : i + 8])
        if window in seen:
            repeated |= {*range(i, i + 8), *range(seen[window], seen[window] + 8)}
        seen.setdefault(window, i)
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_repetition_measures(spark):
    texts = ODD + random_texts(["a ", "b ", "c\n", "# ", "é "], 300, 80, 4)
    for row in repetition.score_repetition(docs_of(spark, texts)).collect():
        expected = brute_repetition(texts[row["doc_id"]])
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row["kept"] and row["base_failed"])


def luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def brute_personal_data(text):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text or ""):
            if valid(match[0], re.sub("[^0-9]", "", match[0])):
                found.append((match.start(), rank, match.end(), kind))
    return sorted(found)


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    parts = ["a@b.c", "4111 1111 1111 1111", "+49 (0)30 123456", "1.2.3.4", "0.1.02.256", *" é😀-.@+019_\n", "x.y@z-", "%", "12345"]
    texts = [t for t in ODD if t != LONG] + random_texts(parts, 2000, 25, 5)
    for row in personal_data.find_personal_data(docs_of(spark, texts)).collect():
        base = [(s["start"], s["rank"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] in personal_data.BASE_KINDS]
        assert base == brute_personal_data(row["text"])


def test_checksums_and_context_decide_on_other_personal_data(spark):
    # A public example account number, the same with a wrong digit, and a made-up identity number.
    texts = ["to GB82 WEST 1234 5698 7654 32.", "to GB82 WEST 1234 5698 7654 33.", "number 219-09-9999", "her SSN is 219-09-9999"]
    found = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [[s["kind"] for s in row["spans"]] for row in found] == [["iban"], [], [], ["ssn"]]


def test_account_numbers_before_other_words_and_numbers(spark):
    # Public example account numbers.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"IBAN {german} BIC COBADEFFXXX", f"{german} 12 {british} AND", f"{british} {german}", f"{german}1", "NO93 8601 1117 947 2024"]
    found = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    got = [[s["value"] for s in row["spans"] if s["kind"] == "iban"] for row in found]
    assert got == [[german], [german, british], [british, german], [], ["NO93 8601 1117 947"]]


GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public
License as published by the Free Software Foundation{} either
version {} of the License, or (at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""


def test_published_licence_notices_plain_and_in_comments(spark):
    gpl2, gpl3 = GNU.format("program", ";", "", ";", "2"), GNU.format("program", ":", "", ",", "3")
    notices = {
        gpl2: ["GPL-2.0-or-later"],
        gpl3: ["GPL-3.0-or-later"],
        f"{gpl2}\n\n{gpl3}": ["GPL-2.0-or-later", "GPL-3.0-or-later"],
        GNU.format("library", ";", "Lesser ", ";", "2.1"): ["LGPL-2.1-or-later"],
        MPL: ["MPL-2.0"],
        BSD: ["BSD-2-Clause"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Apache-2.0)": ["GPL-2.0-or-later", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    }
    cases = []
    for notice, expected in notices.items():
        lines = notice.split("\n")
        cases += [(notice, expected), ("/*\n" + "".join(f" * {line}\n" for line in lines) + " */\nint main() {}", expected)]
        cases += [("import os\n" + "".join(f"{sign} {line}\n" for line in lines) + "run()", expected) for sign in ("#", "//", "--")]
    cases += [("* a list\n* released under the MIT License\n* more", ["MIT"]), ("some text\n# released under the MIT License\n\nmore", ["MIT"])]
    found = {r["doc_id"]: r["licences"] for r in licenses.scan_licences(docs_of(spark, [text for text, _ in cases])).collect()}
    wrong = [(text, found[i]) for i, (text, expected) in enumerate(cases) if found[i] != expected]
    assert not wrong


def test_licences(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the '
        "rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit "
        "persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n"
    )
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    cases = {
        "Some text\nReleased under the MIT License.": ["MIT"],
        mit + notice: ["MIT"],
        notice + "\n\n" + mit: [],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": ["CC-BY-NC-4.0", "LicenseRef-all-rights-reserved"],
        "He held an MIT License in his hand.": [],
    }
    texts = [*cases, *ODD]
    found = {r["doc_id"]: r["licences"] for r in licenses.scan_licences(docs_of(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [*cases.values(), *([] for _ in ODD)]


def test_pages_survive_the_archives_at_any_split(spark):
    payloads = [None, "", "a", "same " * 50, "same " * 50, "é" * 3000, "\x1f\x08 WARC/1.1\r\n\r\n", *random_texts("ab<>\r\n", 60, 900, 6)]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    archives = warc.write_archives(pages.repartition(3), "page_id", "url", "html")
    first = {}
    for i, payload in enumerate(payloads):
        first.setdefault(payload or "", i)
    expected = set()
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        refers = first[payload or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.add((str(i), len(data), digest, *(("response", None) if refers == i else ("revisit", str(refers)))))
    for split in (700, 5000, 1 << 20):
        records = warc.read_archives(archives, split)
        rows = records.select(
            warc.page_of_urn(F.col("record_id")), "payload_bytes", "payload_digest", "record_type", warc.page_of_urn(F.col("refers_to"))
        ).collect()
        assert len(rows) == len(payloads) and set(map(tuple, rows)) == expected
    assert warc.read_archives(warc.write_archives(pages.limit(0), "page_id", "url", "html")).count() == 0


def test_lines_on_several_sites_stay_once(spark):
    common = "this line of words stands on many sites"
    rows = [
        (1, f"own text of one\n{common}", "en", "s1"),
        (2, f"{common}\nown text of two is here", "en", "s2"),
        (3, f" {common}\r\nshort\n{common}", "en", "s3"),
        (4, "short\nseen twice on only two sites here", "en", "s1"),
        (5, "short\nseen twice on only two sites here", "en", "s2"),
        (6, None, None, None),
        (7, common, "en", None),
        (7, common, "en", None),
        *((n, f"未经许可不得转载本网站的任何内容\n短行\n{n}", "zh", f"s{n}") for n in (8, 9, 10)),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = line_dedup.remove_spread_lines(docs, removed="n").select("doc_id", "text", "n").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (1, rows[0][1], 0),
        (2, "own text of two is here", 1),
        (3, "short", 2),
        (4, rows[3][1], 0),
        (5, rows[4][1], 0),
        (6, None, 0),
        (7, "", 1),
        (7, "", 1),
        (8, rows[8][1], 0),
        (9, "短行\n9", 1),
        (10, "短行\n10", 1),
    ]


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from small word lists.
    words = {
        "en": "the of and that with this from have which there their would about".split(),
        "de": "der die und das nicht mit sich auf eine werden können über schon".split(),
        "fr": "les des une dans pour que avec sont être cette leur après mais".split(),
    }
    rng = random.Random(7)
    rows = []
    for i in range(600):
        true = rng.choice([*words])
        told = true if i % 3 else None
        rows.append((i, " ".join(rng.choice(words[true]) for _ in range(12)), told, f"http://www.site-{true}{i % 5}.{true}/x"))
    truth = {i: next(k for k, v in words.items() if t.split()[0] in v) for i, t, _, _ in rows}
    odd = [(1000, None, "de", None), (1001, "", None, "http://www.site-fr1.fr/"), (1002, "Съешь ещё этих мягких французских булок " * 5, None, None)]
    found = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    held_out = [i for i, _, told, _ in rows if told is None]
    assert sum(found[i]["language"] == truth[i] for i in held_out) >= 0.98 * len(held_out)
    assert found[1000]["language"] == "de" and found[1001]["language"] == "fr"
    assert not found[1002]["accepted"]


def test_address_suffix_and_copies_in_language_evidence(spark):
    """Made-up texts that two languages write alike are told apart by what is usual under the suffix of
    their address; one text on most rows neither takes over the training rows nor the verdicts."""
    rng = random.Random(11)
    words = {"da": "alle ikke hvad meget efter ogsaa nogen".split(), "nb": "alle ikkje kva mykje etter nokon korleis".split()}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(12)), k, f"http://h{i}.{k}/") for i, k in enumerate(["da", "nb"] * 150)]
    rows += [(i, "hvad meget efter ogsaa", "da", f"http://copy{i % 50}.example/") for i in range(1000, 2000)]
    unclear = [(5000, "alle", None, "http://new.da/"), (5001, "alle", None, "http://new.nb/")]
    docs = spark.createDataFrame(rows + unclear, SCHEMA)
    found = {r["doc_id"]: r["language"] for r in language.identify_languages(docs, training_rows=200).collect()}
    assert (found[5000], found[5001]) == ("da", "nb")
    assert all(found[i] == k for i, _, k, _ in rows)
    model = language.train(docs, "text", "lang", rows=10**6)
    once = language.train(docs.dropDuplicates(["text", "lang"]), "text", "lang", rows=10**6)
    assert (model.table == once.table).all()


def brute_components(rows, size, percent):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    sets, group = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, size, percent):
    rng, texts = random.Random(8), [None, "", " \n", "A b", "a B", "É x", "é x", "one"]
    for copies in (2, 3, 60, 30):
        base = [f"w{rng.randrange(40)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 15)):
                words[rng.randrange(len(words))] = f"z{rng.randrange(9)}"
            texts.append(" ".join(words))
    docs = docs_of(spark, texts)
    found = {tuple(r) for r in jaccard_join.near_duplicates(docs, shingle_words=size, min_percent=percent).collect()}
    expected = brute_components(list(enumerate(texts)), size, percent)
    assert found == expected
    if size == 5:
        kept = jaccard_join.keep_one_of_each(docs.unionByName(docs.where("doc_id = 20")))
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _, component in expected if i == component)


@pytest.mark.parametrize("changed", [0, 8])
def test_pages_of_one_template_against_all_pairs(spark, changed):
    """Pages with much text in common, some near enough to link and some just not."""
    rng, template = random.Random(changed), [f"t{i}" for i in range(120)]
    texts = []
    for n in range(240):
        page = list(template)
        for _ in range(changed and rng.randrange(changed)):
            page[rng.randrange(len(page))] = f"c{rng.randrange(6)}"
        texts.append(" ".join(page + [f"o{n}x{i}" for i in range(rng.choice([1, 6, 9, 12, 16, 20, 40]))]))
    found = {tuple(r) for r in jaccard_join.near_duplicates(docs_of(spark, texts), shingle_words=4, min_percent=85).collect()}
    assert found == brute_components(list(enumerate(texts)), 4, 85)


def test_leaked_items_are_found_after_edits(spark):
    rng = random.Random(9)
    pool = [f"word{i}" for i in range(400)]
    items = [(i, " ".join(rng.choice(pool) for _ in range(rng.randrange(12, 60)))) for i in range(40)]
    texts, expected = [*ODD], [set() for _ in ODD]
    for n in range(300):
        words = [rng.choice(pool) for _ in range(150)]
        if n % 2:
            number, text = rng.choice(items)
            leaked = text.upper().split()
            for _ in range(len(leaked) // 10):
                leaked[rng.randrange(len(leaked))] = "edited"
            words[70:70] = leaked
        texts.append(" ".join(words))
        expected.append({str(number)} if n % 2 else set())
    table = spark.createDataFrame([*items, (98, "too short"), (99, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts), table).orderBy("doc_id").collect()
    got = [{leak["item_id"] for leak in row["leaks"]} for row in found]
    assert all(g <= e for g, e in zip(got, expected, strict=True))
    assert sum(map(len, got)) >= 0.95 * sum(map(len, expected))


@pytest.mark.parametrize("size", [7, 8, 23, 60, 100, 200, 400, 800])
def test_items_of_any_size_are_found_with_the_most_edits(size):
    rng = random.Random(size)
    pool = [f"word{i}" for i in range(3000)]
    items = [(str(i), [rng.choice(pool) for _ in range(size)]) for i in range(100)]
    texts = []
    for _, words in items:
        leaked = list(words)
        for _ in range(size * 15 // 100):
            at, kind = rng.randrange(len(leaked)), rng.randrange(3)
            leaked[at : at + (kind != 0)] = [] if kind == 1 else [rng.choice(pool)]
        around = [rng.choice(pool) for _ in range(100)]
        texts.append(" ".join(around[:50] + leaked + around[50:]))
    found = decontamination.ItemIndex(items).leaks(texts)
    assert sum([leak["item_id"] for leak in leaks] == [i] for (i, _), leaks in zip(items, found, strict=True)) >= 95


def test_short_items_and_scripts_without_spaces():
    # Made-up benchmark questions.
    items = ["What is the capital city of Australia?", "city of", "澳大利亚的首都是哪个城市？", "เมืองหลวงของออสเตรเลียคือเมืองใด", "首都"]
    texts = [
        "Quiz: what is the capital city of Australia? Of the city of Perth?",
        "What is the capital town of Australia?",
        "问题一：澳大利亚的首都是哪个城市？请回答。",
        "问题一：澳大利亚的首都是哪座城市？请回答。",
        "ถามว่าเมืองหลวงของออสเตรเลียคือเมืองใดครับ",
        "city",
        "of",
    ]
    index = decontamination.ItemIndex([(str(n), decontamination.words_of(item)) for n, item in enumerate(items)])
    found = [[(leak["item_id"], leak["distance"], leak["first_word"]) for leak in leaks] for leaks in index.leaks(texts)]
    assert found == [[("0", 0, 1), ("1", 0, 5)], [("0", 1, 0)], [("2", 0, 3), ("4", 0, 8)], [("2", 1, 3), ("4", 0, 8)], [("3", 0, 6)], [], []]
    only_short = decontamination.ItemIndex([("0", ["city", "of"])])
    assert [len(leaks) for leaks in only_short.leaks(texts)] == [1, 0, 0, 0, 0, 0, 0]


def test_short_items_are_sought_in_tables(spark):
    items = spark.createDataFrame([(1, "What is the capital city of Australia?"), (2, "?"), (3, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, ["So: what is the capital city of Australia?", "none"]), items)
    assert [[leak["item_id"] for leak in row["leaks"]] for row in found.orderBy("doc_id").collect()] == [["1"], []]


def test_closest_passage_against_all_passages():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                row[j], before = min(before + (x != y), row[j] + 1, row[j - 1] + 1), row[j]
        return row

    rng = random.Random(4)
    for _ in range(300):
        item, text = ([rng.randrange(1, 5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        masks = {w: sum(1 << i for i, x in enumerate(reversed(item)) if x == w) for w in item}
        expected = min((min(edits(item, text[first:])), first) for first in range(len(text)))
        found = decontamination.closest_passage(masks, len(item), text)
        assert found[0] == expected[0] and (found == expected or found[0] == len(item))


def test_empty_tables_and_clashing_columns(spark):
    names = ["token_ids", "decoded", "n_tokens", "spans", "licences", "sentence_ids", "leaks", "language", "class", "n", "component", "line", "site"]
    clash = docs_of(spark, ["a text of six words here", None]).select("*", *(F.lit(1).alias(n) for n in names))
    items = spark.createDataFrame([], "item_id long, text string")
    steps = [
        lambda d: sentence_pieces.encode_and_decode(d, vocabulary("piece_bpe_32k.model")),
        lambda d: token_counts.with_token_counts(d, vocabulary("word_bpe_49k.json")),
        repetition.score_repetition,
        personal_data.find_personal_data,
        licenses.scan_licences,
        line_dedup.remove_spread_lines,
        language.identify_languages,
        jaccard_join.near_duplicates,
        jaccard_join.keep_one_of_each,
        lambda d: decontamination.find_leaks(d, items),
    ]
    for step in steps:
        assert step(clash).count() == 2
        assert step(clash.limit(0)).count() == 0
